"""How the filters of a cleaning run depend on one another.

Every document is reduced to a mask with one bit for each filter that it fails.
What a filter removes in any order of application then follows from the number
of documents of each mask, so texts are read only to find the masks.

The costly filter is the one for texts that repeat an earlier one.  A counting
Bloom filter clears most texts first: every text raises COUNTERS_PER_TEXT
counters of its bucket by one, and a text with a counter that stands at one is
surely unique.  Only the others move, to find the least id of each full text.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.words import SPACES
from lodgelens.session import saved

FILTERS = "ABCDE"
BITS = {letter: 1 << i for i, letter in enumerate(FILTERS)}
ALL = sum(BITS.values())
ORDERS = ["".join(order) for order in permutations(FILTERS)]

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = r"[#$%&*|]"

COUNTERS_PER_TEXT = 2
# Counters that the filter holds for each text, and its most buckets.  Executors
# get one bit a counter, so 256 MB at most.  A fuller filter clears fewer texts
# and more of them move; the result stays the same.
ROOM_PER_TEXT = 8
BUCKET_COUNTERS = 1 << 15  # what Spark's bitmaps hold
MOST_BUCKETS = 1 << 16


def failed_by_text(text: Column) -> Column:
    """The mask of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, SPACES), "")
    fails = {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }
    return reduce(add, [F.when(failed, BITS[letter]).otherwise(0) for letter, failed in fails.items()])


def _counters(text_hash: Column) -> list[Column]:
    """The places of a text's counters within its bucket."""
    return [F.shiftrightunsigned(text_hash, 16 * i).bitwiseAND(BUCKET_COUNTERS - 1) for i in range(COUNTERS_PER_TEXT)]


def mark_possible(rows: DataFrame, hashes: DataFrame, column: str, least: int, mark: str) -> DataFrame:
    """``rows`` with the boolean column ``mark``: whether their hash may stand in
    at least ``least`` rows of ``hashes``.  It is true for every hash that does.
    Both tables have the hash in ``column``."""
    buckets = max(1, min(MOST_BUCKETS, hashes.count() * ROOM_PER_TEXT // BUCKET_COUNTERS))
    bucket = F.pmod(F.shiftrightunsigned(F.col(column), 32), F.lit(buckets))
    places = _counters(F.col(column))
    counters = hashes.select(bucket.alias("_bucket"), F.explode(F.array(*places)).alias("_place")).groupBy(
        "_bucket", "_place").agg(F.count(F.lit(1)).alias("_count"))
    raised = counters.where(F.col("_count") >= least).groupBy("_bucket").agg(
        F.bitmap_construct_agg("_place").alias("_raised"))

    def is_raised(place: Column) -> Column:
        byte = F.substring("_raised", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(7).cast("int")) == 1

    found = rows.withColumn("_bucket", bucket).join(F.broadcast(raised), "_bucket", "left")
    possible = F.coalesce(reduce(Column.__and__, map(is_raised, places)), F.lit(False))
    return found.select(*rows.columns, possible.alias(mark))


def possible_repeats(rows: DataFrame, hashes: DataFrame, text_hash: str) -> DataFrame:
    """Those of ``rows`` whose text may stand in several rows of ``hashes``, by
    the column ``text_hash`` of both.  Every text that does is among them."""
    return mark_possible(rows, hashes, text_hash, 2, "_possible").where("_possible").drop("_possible")


def failed_filters(docs: DataFrame, part: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the mask of failed filters, for every row of ``docs``.

    A null text is empty, and a null part is the empty string.  A text fails
    as a repeat if a smaller id has the same one; so a row without an id never
    does, nor do rows that are equal in both.  Other columns are ignored.
    """
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    marked = saved(texts.select("doc_id", "part", "text_hash", failed_by_text(F.col("text")).alias("failed")), "masks")
    hashes = marked.select("text_hash")
    firsts = possible_repeats(texts.select("doc_id", "text_hash", "text"), hashes, "text_hash").groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"))
    suspects = possible_repeats(marked.where("doc_id IS NOT NULL").select("doc_id", "text_hash").distinct(), hashes,
                                "text_hash")
    repeats = saved(suspects.join(firsts.select("doc_id", "text_hash"), ["doc_id", "text_hash"], "left_anti"), "repeats")
    known = marked.join(repeats.withColumn("repeated", F.lit(BITS["E"])), ["doc_id", "text_hash"], "left")
    return known.select("doc_id", "part", (F.col("failed") + F.coalesce("repeated", F.lit(0))).alias("failed"))


def _mask(letters: Column) -> Column:
    return reduce(add, [F.when(letters.contains(letter), bit).otherwise(0) for letter, bit in BITS.items()])


def audit_filters(failed: DataFrame) -> DataFrame:
    """What each filter does at each step of each order of application.

    ``failed`` has ``part``, ``failed`` (a mask), ``good`` and ``toxic``
    (booleans, null: not known).  Result: ``part``, ``filter_order``, ``step``,
    and the part's documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed earlier), ``unique_fails``
    (failing no other filter), ``good_lost``, ``toxic_lost``, and ``shapley``,
    the filter's removals summed over all orders.  No rows give no parts.
    """
    one = F.lit(1)
    counts = failed.groupBy("part", "failed").agg(
        F.count(one).alias("every"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def left_after(documents: str) -> Column:
        """Documents that no filter of a mask removes, by mask."""
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(mask) == 0, F.col(documents)).otherwise(0))
                         for mask in range(ALL + 1)]).alias(documents)

    # Of the orders, a document's failed filters each come first in an equal share.
    share = F.expr(f"{len(ORDERS)} div greatest(bit_count(failed), 1)") * F.col("every")
    shapley = F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(bit) > 0, share).otherwise(0)) for bit in BITS.values()])
    parts = counts.groupBy("part").agg(left_after("every"), left_after("good"), left_after("toxic"), shapley.alias("by_filter"))
    steps = parts.withColumn("filter_order", F.explode(F.lit(ORDERS))).withColumn(
        "step", F.explode(F.sequence(one, F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), one)
    steps = steps.withColumns({
        "own": _mask(letter), "before": _mask(F.substring("filter_order", one, F.col("step") - 1)),
        "shapley": F.element_at("by_filter", F.instr(F.lit(FILTERS), letter))})
    after = F.col("before") + F.col("own")

    def lost(documents: str) -> Column:
        return F.col(documents)[F.col("before")] - F.col(documents)[after]

    every = F.col("every")
    return steps.select(
        "part", "filter_order", "step", every[after].alias("kept"), lost("every").alias("removed"),
        (every[F.lit(0)] - every[F.col("own")] - lost("every")).alias("redundant"),
        (every[F.lit(ALL) - F.col("own")] - every[F.lit(ALL)]).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), "shapley")
