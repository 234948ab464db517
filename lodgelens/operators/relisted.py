"""Properties that were offered under several listing ids.

Two listings are linked if they lie close together and their descriptions share
at least half of their word triples; links chain.  Neighbours meet in a grid cell
with short sketches of their triples.  A sketch tells for each of its bits whether
an odd number of triples falls on it, so two sketches never differ in more bits
than their texts do in triples.  That rules out nearly all pairs, and only the
triples of the others are compared.  Copies of a text at one place are linked to
one of them first.

Triples are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import description_tokens, normalized_description
from lodgelens.functions.components import connected_components
from lodgelens.functions.geo import haversine_km, with_grid_cell, with_neighbour_cells
from lodgelens.functions.skew import join_spreading_dense_keys
from lodgelens.operators.history import listing_snapshot
from lodgelens.session import saved

RADIUS_KM = 0.3
TRIPLE_SHARE = 0.5
# Enough bits to tell texts of some 600 words apart; longer ones are compared by their triples more often.
SKETCH = [f"bits{i}" for i in range(16)]


def _triples(words: str) -> Column:
    """Hashes of all different three successive words, in order of their value."""
    w = F.col(words)
    return F.array_sort(F.array_distinct(F.transform(
        F.slice(w, 1, F.size(w) - 2), lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)))))


def _with_sketch(texts: DataFrame) -> DataFrame:
    """``texts`` with the columns of SKETCH, 64 bits each, made from ``triples``."""
    @F.pandas_udf(", ".join(f"{name} bigint" for name in SKETCH))
    def sketch(triples: pd.Series) -> pd.DataFrame:
        hashes = np.concatenate([np.empty(0, np.int64), *triples])
        text = np.repeat(np.arange(len(triples)), triples.map(len))
        bits = np.zeros(len(triples) * len(SKETCH), np.int64)
        np.bitwise_xor.at(bits, text * len(SKETCH) + (hashes >> 6) % len(SKETCH), np.left_shift(np.int64(1), hashes & 63))
        return pd.DataFrame(bits.reshape(-1, len(SKETCH)), columns=SKETCH)

    return texts.withColumn("sketch", sketch("triples")).select(*texts.columns, "sketch.*")


def _may_share_enough(sketch: list[str]) -> Column:
    """Whether two texts can share enough triples, by these columns of their sketches."""
    differing = reduce(Column.__add__, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"o_{c}"))) for c in sketch])
    return (1 + TRIPLE_SHARE) * differing <= (1 - TRIPLE_SHARE) * (F.col("n") + F.col("o_n"))


def _links(texts: DataFrame) -> DataFrame:
    """``a`` and ``b``, ids of different texts or places that are linked."""
    placed = texts.select("id", "latitude", "longitude", F.size("triples").alias("n"), *SKETCH)
    others = placed.withColumnsRenamed({c: f"o_{c}" for c in placed.columns})
    met = join_spreading_dense_keys(
        with_grid_cell(placed, "latitude", "longitude", RADIUS_KM),
        with_neighbour_cells(others, "o_latitude", "o_longitude", RADIUS_KM, onward=True), ["band", "cell"])
    # Listings of one cell meet in both directions, all others in one.
    once = F.when(F.col("own_cell"), F.col("id") < F.col("o_id")).otherwise(F.col("id") != F.col("o_id"))
    near = haversine_km(F.col("latitude"), F.col("longitude"), F.col("o_latitude"), F.col("o_longitude")) <= RADIUS_KM
    # A part of the sketch is enough for most pairs.
    alike = _may_share_enough(SKETCH[:4]) & _may_share_enough(SKETCH)
    pairs = saved(met.where(once & alike & near).select("id", "o_id").distinct(), "similar-neighbours")
    # Each side is looked up for itself, so that texts needn't move for few pairs.
    own = pairs.join(texts.select("id", "triples"), "id")
    other = pairs.join(texts.select(F.col("id").alias("o_id"), F.col("triples").alias("o_triples")), "o_id")
    both = F.size(F.array_intersect("triples", "o_triples"))
    either = F.size("triples") + F.size("o_triples") - F.col("both")
    return own.join(other, ["id", "o_id"]).withColumn("both", both).where(F.col("both") >= TRIPLE_SHARE * either).select(
        F.col("id").alias("a"), F.col("o_id").alias("b"))


def relisted_properties(scrapes: DataFrame) -> DataFrame:
    """``listing_id``, ``property_id`` (the property's lowest listing id) and
    ``listings`` (its number of ids) of every listing, judged by its latest copy.

    A listing without coordinates or with fewer than three words is a property
    of its own.
    """
    words = description_tokens(normalized_description("description"))
    latest = saved(listing_snapshot(scrapes).select("id", "latitude", "longitude", words.alias("words")), "described")
    comparable = latest.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.size("words") >= 3))
    texts = comparable.select("id", "latitude", "longitude", _triples("words").alias("triples"))
    same = Window.partitionBy("latitude", "longitude", F.xxhash64("triples"))
    texts = saved(_with_sketch(texts.withColumn("first", F.min("id").over(same))), "triples")
    copies = texts.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    linked = connected_components(copies.union(_links(texts.where("id = first"))))
    properties = saved(latest.join(linked, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("listing_id"), F.coalesce("component", "id").alias("property_id")), "properties")
    sizes = properties.groupBy("property_id").agg(F.count(F.lit(1)).alias("listings"))
    return properties.join(sizes, "property_id").select("listing_id", "property_id", "listings")
