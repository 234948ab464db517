"""Mixing the sources of a corpus to target weights.

Every document gets a random but repeatable key from a hash of its contents.
Within a source, documents are taken in key order until the source's budget
is used up; a budget above the source's size takes the whole source once or
more and then starts over.

Finding the point where the budget ends needs no full sort.  Keys are spread
evenly, so equal key ranges hold nearly equal shares of a source.  The sizes
are summed per source and range, prefix sums over the ranges show which range
holds the cut, and only that range is sorted.  The result is one cut key per
source, and each document is judged against it where it lies: texts are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.session import saved

# Documents that one key range should hold; one range per source is sorted.
ROWS_PER_RANGE = 200_000
KEY_BITS = 62


def _matches(left: DataFrame, right: DataFrame) -> Column:
    return left["_source"].eqNullSafe(right["_source_name"])


def repeating_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the rows of a table of sources (column ``source``) the weights in
    turn, in code point order of the source, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(choices, place % len(weights)).alias("weight"))


def source_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """``target`` words for each source (``source``, ``source_size``,
    ``weight``): ``share`` times the corpus by weight, none above
    ``max_epochs`` times its source.

    What a full source can't take goes to the others by weight.  That ends
    with one level L such that each target is the smaller of L times the
    weight and the source's limit; L is found by going through the sources in
    the order in which they fill up.
    """
    limited = sources.withColumn("_limit", F.col("source_size") * float(max_epochs)).withColumn(
        "_full_at", F.col("_limit") / F.col("weight"))
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(share)
    tried = limited.withColumn(
        "_level", (budget - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)
    return tried.select(
        "source", "source_size",
        F.least(F.col("_limit"), F.coalesce(level["_level"], F.lit(float("inf"))) * F.col("weight")).alias("target"),
        *[c for c in sources.columns if c not in ("source", "source_size", "weight")],
    )


def _cuts(items: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, the whole epochs its target holds and the key up to
    which documents are taken once more."""
    plan = targets.select(
        F.col("source").alias("_source_name"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("_epochs"),
        F.ceil(F.col("_rows") / F.lit(ROWS_PER_RANGE)).cast("bigint").alias("_ranges"),
    ).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    half = KEY_BITS // 2
    ranged = items.join(plan, _matches(items, plan)).withColumn(
        "_range", F.shiftright(F.shiftright("_key", half) * F.col("_ranges"), half))
    sums = ranged.groupBy("_source_name", "_range", "_rest").agg(F.sum("_size").alias("_range_size"))
    earlier = Window.partitionBy("_source_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    holding = (
        sums.withColumn("_range_before", F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)))
        .where((F.col("_range_before") <= F.col("_rest"))
               & (F.col("_rest") < F.col("_range_before") + F.col("_range_size")))
        .select(F.col("_source_name").alias("_held_source"), F.col("_range").alias("_held_range"), "_range_before")
    )
    near = ranged.join(holding, ranged["_source_name"].eqNullSafe(holding["_held_source"])
                       & (ranged["_range"] == holding["_held_range"]))
    up_to = Window.partitionBy("_source_name").orderBy("_key").rangeBetween(Window.unboundedPreceding, 0)
    # A document is in if the cut doesn't fall into its first half.
    end = F.col("_range_before") + F.sum("_size").over(up_to)
    cut = near.select("_source_name", "_key", (end - F.col("_size") / 2 <= F.col("_rest")).alias("_in")).groupBy(
        "_source_name").agg(F.coalesce(F.max(F.when(F.col("_in"), F.col("_key"))), F.min("_key") - 1).alias("_cut"))
    cut = cut.withColumnRenamed("_source_name", "_cut_source")
    return plan.join(cut, plan["_source_name"].eqNullSafe(cut["_cut_source"]), "left").select(
        "_source_name", "source_size", "target", "_epochs", "_cut")


def mix_sources(docs: DataFrame, source: str, size: Column, key_columns: Sequence[str], weights: Sequence[float],
                share: float, max_epochs: int, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``docs``:
    how often the mix repeats each document (0: left out).

    Each source's taken size ends within half a document of its target.
    Documents are chosen by a hash of ``key_columns`` and ``seed``, so reruns
    agree; rows equal in all of them are taken or left together.  A null
    source is a source of its own.  Null sizes count as 0; a source without
    any size gives no document.  An empty table gives no rows.
    """
    marked = docs.withColumn("size", F.coalesce(size.cast("bigint"), F.lit(0))).withColumn(
        "_key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 64 - KEY_BITS))
    items = saved(marked.select(F.col(source).alias("_source"), F.col("size").alias("_size"), "_key"), "mix-sizes")
    sources = items.groupBy(F.col("_source").alias("source")).agg(
        F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    # As many rows as there are sources; written once, since windows over all of them follow.
    sources = saved(sources, "mix-sources")
    by_source = repeating_weights(sources, weights).withColumnRenamed("source", "_weighted")
    weighted = sources.join(by_source, sources["source"].eqNullSafe(by_source["_weighted"])).drop("_weighted")
    plan = saved(_cuts(items, source_targets(weighted, share, max_epochs)), "mix-plan")
    once_more = F.coalesce((F.col("_key") <= F.col("_cut")).cast("bigint"), F.lit(0))
    return (
        marked.join(plan, marked[source].eqNullSafe(plan["_source_name"]))
        .withColumn("copies", F.when(F.col("source_size") > 0, F.col("_epochs") + once_more).otherwise(0))
        .select(*docs.columns, "size", "source_size", "target", "copies")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for every copy the mix takes of a document."""
    return mixed.where(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
