"""Tab-separated exports: reading and writing without quoting.

Rental exports are tab-separated text with no quoting or escaping: a '"' is
an ordinary character and an empty field is the empty string, not null.
Lines are read as text and split on tabs with native expressions, so every
quote survives, every line is checked for its field count (a ragged line
fails the run instead of being padded or dropped) and the work splits across
tasks like any text file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import tsv_field

SEPARATOR = "\t"


def _checked_fields(lines: DataFrame, width: int) -> DataFrame:
    """Split lines into a ``fields`` array, failing on a wrong field count."""
    fields = F.split(F.col("value"), SEPARATOR, -1)
    checked = F.when(F.size(fields) == width, fields).otherwise(
        F.raise_error(F.concat(
            F.lit(f"expected {width} tab-separated fields, found "), F.size(fields).cast("string"),
            F.lit(" in line: "), F.substring(F.col("value"), 1, 200),
        ))
    )
    return lines.select(checked.alias("fields"))


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """String columns named by the file's first line.

    Only lines equal to the header are removed (a data line that merely
    mentions a column name stays); '' stays ''; quotes are plain text.
    All files under ``path`` share the header.
    """
    lines = spark.read.text(path)
    # The header is the first line of the first file in name order (Spark
    # orders splits by size, so the first row read may come from any file).
    files = sorted(lines.inputFiles())
    first = spark.read.text(files[0]).first() if files else None
    if first is None:
        raise ValueError(f"no header line in {path}")
    header = first["value"]
    names = header.split(SEPARATOR)
    body = lines.where(F.col("value") != F.lit(header))
    fields = _checked_fields(body, len(names))
    return fields.select([F.col("fields")[i].alias(name) for i, name in enumerate(names)])


def read_tsv_with_schema(
    spark: SparkSession, path: str, columns: Sequence[tuple[str, str]], header: bool = False
) -> DataFrame:
    """Columns named and typed by the caller.

    Each field is converted with ``try_cast``: text that does not parse as
    its type becomes null, and string fields stay exactly as written ('' is
    not null).  With ``header`` a line equal to the column names joined by
    tabs is removed; without it every line is data.
    """
    lines = spark.read.text(path)
    if header:
        lines = lines.where(F.col("value") != F.lit(SEPARATOR.join(name for name, _ in columns)))
    fields = _checked_fields(lines, len(columns))

    def typed(i: int, dtype: str) -> Column:
        raw = F.col("fields")[i]
        if dtype == "date":  # a cast alone would read '2016-12' as a day
            return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), raw.try_cast(dtype))
        return raw if dtype == "string" else F.when(raw != "", raw.try_cast(dtype))

    return fields.select([typed(i, dtype).alias(name) for i, (name, dtype) in enumerate(columns)])


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row: fields joined by tabs, null as '', tabs
    and line breaks inside values replaced by spaces."""
    return df.select(F.concat_ws(SEPARATOR, *[tsv_field(F.col(c)) for c in df.columns]).alias("value"))


def write_tsv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Write ``df`` as UTF-8 tab-separated text under a new folder ``path``.

    The header line lands in the first part file, ahead of the rows, and a
    sorted frame keeps its order across part files.  ``single_file``
    funnels everything through one task and is meant for small outputs.
    The folder must not exist yet: earlier outputs are never overwritten.
    """
    lines = tsv_lines(df)
    if header:
        head = df.sparkSession.range(0, 1, 1, 1).select(F.lit(SEPARATOR.join(df.columns)).alias("value"))
        lines = head.unionByName(lines)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)
