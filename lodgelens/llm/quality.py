"""Quality rules: counts within a text, and lines that many documents share.

Lines that recur in many documents of a host are boilerplate: menus, notices,
footers.  ``judge_by_line_frequency`` hashes every normalised line, counts in
how many distinct documents of its host each line stands, and removes the lines
above the limit.  It rejects documents that consist mostly of such lines, or
keep too few words without them.  Copies of a whole
document count as one document, so a text that was merely fetched often is not
taken for boilerplate.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.session import saved
from lodgelens.llm.words import SPACES, WORD

# A line is boilerplate if it stands in more than this share of a host's
# distinct documents, and in more than this number of them.
LINE_SHARE = 0.01
LINE_DOCUMENTS = 20
# A document is depleted if boilerplate lines hold more than this share of its words.
DEPLETED_SHARE = 0.5
# And also if fewer words than this are left without them.
LEFT_WORDS = 50
# Repeated windows up to which looking them up costs less than sorting all.
FEW_REPEATS = 24


def split_words(text: Column | str) -> Column:
    """The words of ``text`` in order; none for a null text.

    With every other white space character made a blank, splitting needs no
    regular expression."""
    blanks = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        blanks = F.replace(blanks, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(blanks, " "), "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used:
    the only element of an array is a variable that can be named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_in_repeats(words: Column) -> Column:
    """Words of the array ``words`` (a column, not an expression) that lie in a three-word window found at
    least twice, the first finding included.

    Windows are compared by a 64-bit hash.  A few repeated windows are looked
    up one by one; where there are many, sorting the windows with their places
    keeps the work in proportion to the text.
    """

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def starts_by_look_up(h: Column, again: Column) -> Column:
        return F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(again, x), i)), lambda i: i.isNotNull())

    def starts_by_sorting(h: Column) -> Column:
        places = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.array_sort(F.transform(
            _with(places, lambda p: F.filter(
                p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]))),
            lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        # Each window adds its three words, less those that an earlier window covers too.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"])

    def counted(h: Column) -> Column:
        again = _with(F.sort_array(h), lambda x: F.array_distinct(F.filter(x, lambda y, k: (k > 0) & (F.get(x, k - 1) == y))))
        return _with(again, lambda found: (
            F.when(F.size(found) == 0, F.lit(0))
            .when(F.size(found) <= FEW_REPEATS, covered(starts_by_look_up(h, found)))
            .otherwise(covered(starts_by_sorting(h)))))

    return F.when(F.size(words) >= 4, _with(hashes(words), counted)).otherwise(F.lit(0)).cast("bigint")


def repeated_lines(text: Column | str) -> Column:
    """Lines of ``text`` that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))
    return _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def text_counts(text: str) -> Column:
    """The counts that simple quality rules use, as one map from name to count.

    The optimiser would take a struct apart and compute its fields one by one,
    each splitting the text anew; a map stays whole.
    """
    return _with(split_words(text), lambda words: F.create_map(
        F.lit("n_words"), F.size(words).cast("bigint"),
        F.lit("word_chars"), F.length(F.array_join(words, "")).cast("bigint"),
        F.lit("n_symbols"), F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("bigint"),
        F.lit("n_dup_lines"), repeated_lines(text),
        F.lit("n_repeat_words"), words_in_repeats(words),
    ))


def normalised_lines(text: Column | str) -> Column:
    """Lines as they are compared: lower case, outer blanks cut off, each
    number written as 0."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", "0")
    return F.transform(F.split(plain, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")))


def judge_by_line_frequency(docs: DataFrame, text: str = "text", host: str = "source",
                            line_share: float = LINE_SHARE, line_documents: int = LINE_DOCUMENTS,
                            depleted_share: float = DEPLETED_SHARE, left_words: int = LEFT_WORDS) -> DataFrame:
    """Add ``boilerplate_lines`` (hashes of the document's lines above the
    limit), ``boilerplate_words`` and ``depleted`` to ``docs``.

    Only documents that lose lines can be depleted.  A null text has none; a
    null host is a host of its own.  Rows with equal host and text get equal results.  Columns of
    the added names are replaced.  An empty table gives no rows.
    """
    docs = docs.drop("boilerplate_lines", "boilerplate_words", "depleted")
    hashed = F.filter(
        F.transform(normalised_lines(text), lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"))),
        lambda x: x["words"] > 0)
    keyed = docs.select(
        F.col(host).alias("_host"), F.xxhash64(text).alias("_text_hash"), hashed.alias("_lines"))
    texts = saved(keyed.dropDuplicates(["_host", "_text_hash"]), "line-hashes")

    per_host = texts.groupBy(F.col("_host").alias("_counted_host")).agg(F.count(F.lit(1)).alias("_host_texts"))
    standing = texts.select("_host", F.explode(F.array_distinct(F.transform("_lines", lambda x: x["line"]))).alias("_line"))
    often = standing.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_texts")).where(
        F.col("_texts") > line_documents)
    frequent = often.join(per_host, often["_host"].eqNullSafe(per_host["_counted_host"])).where(
        F.col("_texts") > F.col("_host_texts") * line_share).select(
        F.col("_host").alias("_frequent_host"), F.col("_line").alias("_frequent_line"))

    total = F.aggregate("_lines", F.lit(0), lambda n, x: n + x["words"])
    lines = texts.select("_host", "_text_hash", total.alias("_total"), F.explode("_lines").alias("_at"))
    found = (
        lines.join(frequent, lines["_host"].eqNullSafe(frequent["_frequent_host"])
                   & (lines["_at"]["line"] == frequent["_frequent_line"]))
        .groupBy(F.col("_host").alias("_found_host"), F.col("_text_hash").alias("_found_text"))
        .agg(F.collect_set(F.col("_at")["line"]).alias("boilerplate_lines"),
             F.sum(F.col("_at")["words"]).alias("boilerplate_words"), F.max("_total").alias("_total"))
    )
    judged = docs.withColumn("_text_hash", F.xxhash64(text))
    return (
        judged.join(found, judged[host].eqNullSafe(found["_found_host"])
                    & (judged["_text_hash"] == found["_found_text"]), "left")
        .withColumn("boilerplate_lines", F.coalesce("boilerplate_lines", F.array().cast("array<bigint>")))
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)).cast("bigint"))
        .withColumn("depleted", F.coalesce(
            (F.col("boilerplate_words") > F.col("_total") * depleted_share)
            | (F.col("_total") - F.col("boilerplate_words") < left_words), F.lit(False)))
        .select(*docs.columns, "boilerplate_lines", "boilerplate_words", "depleted")
    )


def without_boilerplate(text: str, boilerplate_lines: str) -> Column:
    """``text`` without the lines whose hashes stand in ``boilerplate_lines``."""
    paired = F.arrays_zip(F.split(text, "\n").alias("line"), normalised_lines(text).alias("plain"))
    left = F.filter(paired, lambda x: ~F.array_contains(F.col(boilerplate_lines), F.xxhash64(x["plain"])))
    return F.array_join(F.transform(left, lambda x: x["line"]), "\n")
