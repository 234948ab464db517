"""Connected components of a large graph, by joins and aggregations.

Two steps alternate until nothing changes.  The large step links every
greater neighbour of a node to the least node the node knows; the small step
does the same for lesser neighbours and the node itself.  Both keep components
connected, and they end in stars around each component's least node after
about log(n) squared rounds.  Every round is written to the shared folder, so
lineage stays short and no part of the graph passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.session import saved


def _large_step(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))  # a: node, b: neighbour
    least = both.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))
    return (
        both.where("b > a").join(least, F.col("a") == F.col("_node"))
        .select(F.col("b").alias("a"), F.least("a", "_least").alias("b"))
        .where("a != b").distinct()
    )


def _small_step(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))
    others = down.join(least, F.col("a") == F.col("_node")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return others.union(least.select("_node", "_least")).where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    """Two tables of links with equal counts and hash sums are the same."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's least node) for every node
    of ``links`` (columns ``a`` and ``b``, longs) that isn't its component's
    least.  Nodes without links, links from a node to itself and links with a
    null give no rows."""
    current = saved(links.select("a", "b").where("a != b").distinct(), "links")
    state = _state(current)
    while state[0]:
        after = saved(_small_step(_large_step(current)), "links")
        new_state = _state(after)
        current = after
        if new_state == state:
            break
        state = new_state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
