"""Top-k per group with a deterministic order.

Rankings keep the best ``k`` rows of every group under a total order, so ties
at the cut-off never depend on row order.  ``row_number`` over a window with
a literal ``k`` lets Catalyst insert a ``WindowGroupLimit`` before the
shuffle, so each task forwards at most ``k`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.session import saved


def ranked(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    k: int | Column | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank`` per group and keep ranks up to ``k``.

    ``k`` may be a literal, a column (a per-row limit such as a request's
    ``n``) or None for a full ranking.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    out = df.withColumn(rank_col, F.row_number().over(window))
    if k is None:
        return out
    limit = k if isinstance(k, Column) else F.lit(k)
    return out.where(F.col(rank_col) <= limit)


def ranked_across_tasks(
    df: DataFrame,
    group: str,
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Full 1-based ranking per ``group`` that never puts a whole group in
    one task.

    ``row_number`` over a window partitioned by the group sends every row of
    a group to one task; a group holding a third of all rows would rank a
    third of the data in one place.  Instead the rows are range-partitioned
    and sorted on (group, order), numbered where they lie, and written once.
    Every later use reads the same numbers.  A group's rows in earlier
    partitions are added from a small table with one row per (partition,
    group).  The result equals the windowed ranking.
    """
    keys = [F.col(group).asc_nulls_last(), *order_by]
    # The row number holds the partition in its upper bits and counts up within it.
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "__row", F.monotonically_increasing_id())
    spread = saved(laid_out, "ranking").withColumn("__part", F.shiftright("__row", 33))
    slices = spread.groupBy("__part", group).agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("__part").alias("__opart"), F.col(group).alias("__ogroup"),
        (F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first") + 1).alias("__offset"),
    )
    # Null is a group of its own, so the group key is matched null-safely.
    on = (F.col("__part") == F.col("__opart")) & F.col(group).eqNullSafe(F.col("__ogroup"))
    joined = spread.join(offsets, on, "left")
    return joined.withColumn(rank_col, F.col("__offset") + F.col("__row")).select(*df.columns, rank_col)
