"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint: a bit is set if it is set in more than
half of the hashes of the text's word shingles.  Texts whose fingerprints
differ in few bits are near copies.

To find such pairs, a fingerprint is cut into four segments of 16 bits and
mapped to its four bit counts.  Changing one bit changes one count by one, so
the Manhattan distance of two points never exceeds the fingerprints' bit
distance.  The points are joined over a grid: each cell of the grid meets the
points that lie within the maximum distance of it, and of these only pairs
whose points are within that distance are compared bit by bit.

Equal fingerprints are one point, and a task reports no more links than it
takes to connect its points, so large groups of copies cost little.  Points of
a crowded cell are spread over blocks, and every block of a cell meets every
block of its surroundings.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.components import connected_components
from lodgelens.session import saved

HASH_SEED = 42
SEGMENT_BITS = 16
SEGMENTS = 64 // SEGMENT_BITS
CELL_WIDTH = 2
# Points of a cell, and of its surroundings, that one task compares.
BLOCK_POINTS = 100_000
# Shingles whose bits are added up at a time, and pairs compared at a time.
SHINGLES_AT_ONCE = 50_000
PAIRS_AT_ONCE = 4_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = ends - [len(w) + 1 for w in words]
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, len(first), SHINGLES_AT_ONCE):
        spans = zip(first[i:i + SHINGLES_AT_ONCE], last[i:i + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(first), bitorder="little")
    return int(bits.view("<i8")[0])


def bit_counts(prints: np.ndarray) -> np.ndarray:
    """The set bits of each segment, one row a fingerprint."""
    return np.bitwise_count(prints.astype("<i8").view("<u2").reshape(-1, SEGMENTS)).astype(np.int8)


@functools.cache
def _offsets(distance: int) -> list[tuple[int, ...]]:
    """Steps between cells that may hold points within ``distance``."""
    furthest = distance // CELL_WIDTH + 1
    reach = range(-furthest, furthest + 1)
    return [s for s in itertools.product(reach, repeat=SEGMENTS)
            if sum(max(0, (abs(x) - 1) * CELL_WIDTH + 1) for x in s if x) <= distance]


@functools.cache
def _cells_near(point: tuple[int, ...], distance: int) -> list[int]:
    """Numbers of the cells within ``distance`` of a point that come no later
    than its own, which is the first of them."""
    side = SEGMENT_BITS // CELL_WIDTH + 1
    home = tuple(x // CELL_WIDTH for x in point)
    number = functools.partial(functools.reduce, lambda n, x: n * side + x)
    near = []
    for step in _offsets(distance):
        cell = tuple(h + s for h, s in zip(home, step, strict=True))
        if cell >= home or min(cell) < 0 or max(cell) >= side:
            continue
        low = [c * CELL_WIDTH for c in cell]
        if sum(max(0, a - p, p - a - CELL_WIDTH + 1) for a, p in zip(low, point, strict=True)) <= distance:
            near.append(number(cell))
    return [number(home), *near]


def _spanning_links(a: np.ndarray, b: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the least of its component, given links a-b."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = np.flatnonzero(root != np.arange(nodes))
    return moved, root[moved]


def links_in_block(home: np.ndarray, near: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ``home`` and ``near`` fingerprints with at most
    ``distance`` different bits between one of each, as pairs of fingerprints."""
    prints, place = np.unique(np.concatenate([home, near]), return_inverse=True)
    home_at, near_at = place[: len(home)], place[len(home):]
    home_points, near_points = bit_counts(home), bit_counts(near)
    order = np.lexsort(home_points.T)
    home_at, home_points = home_at[order], home_points[order]
    edges = np.flatnonzero((np.diff(home_points, axis=0) != 0).any(1)) + 1
    a = b = np.empty(0, np.int64)
    raw = prints.view(np.uint64)
    for start, stop in zip([0, *edges], [*edges, len(home_at)], strict=True):
        # The Manhattan distance of the points bounds the bit distance from below.
        apart = np.abs(near_points - home_points[start]).sum(1, dtype=np.int16)
        close = near_at[apart <= distance]
        if not len(close):
            continue
        rows = max(1, PAIRS_AT_ONCE // len(close))
        for i in range(start, stop, rows):
            these = home_at[i:min(i + rows, stop)]
            different = np.bitwise_count(raw[these][:, None] ^ raw[close][None, :])
            x, y = np.nonzero(different <= distance)
            x, y = these[x], close[y]
            linked = x != y
            if linked.any():
                a, b = _spanning_links(np.append(a, x[linked]), np.append(b, y[linked]), len(prints))
    return prints[a], prints[b]


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) between the distinct fingerprints of ``prints``
    (column ``fingerprint``) that connect all those with at most ``distance``
    different bits."""

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            cells = [_cells_near(tuple(p), distance) for p in bit_counts(own).tolist()]
            many = np.array([len(c) for c in cells], np.int64)
            ends = np.cumsum(many)
            at_home = np.zeros(many.sum(), bool)
            at_home[ends - many] = True
            yield pd.DataFrame({
                "cell": np.fromiter(itertools.chain.from_iterable(cells), np.int32, many.sum()),
                "fingerprint": np.repeat(own, many), "at_home": at_home})

    placed = prints.mapInPandas(to_cells, "cell int, fingerprint bigint, at_home boolean")
    # One row a cell, and the number of cells is fixed by the segment length.
    crowds = placed.groupBy("cell").agg(
        F.ceil(F.count_if("at_home") / BLOCK_POINTS).alias("home_blocks"),
        F.ceil(F.count(F.lit(1)) / BLOCK_POINTS).alias("near_blocks"),
    ).where("home_blocks > 0")
    spread = placed.join(F.broadcast(crowds), "cell")

    def own_block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), F.col(blocks))

    def every_block(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))

    # A home point is also part of its cell's surroundings, to meet its neighbours in the cell.
    as_home = spread.where("at_home").withColumn("home_block", own_block("home_blocks")).withColumn(
        "near_block", every_block("near_blocks"))
    as_near = spread.withColumn("near_block", own_block("near_blocks")).withColumn(
        "home_block", every_block("home_blocks")).withColumn("at_home", F.lit(False))
    columns = ["cell", "home_block", "near_block", "at_home", "fingerprint"]

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        own, at_home = block["fingerprint"].to_numpy(), block["at_home"].to_numpy()
        a, b = links_in_block(own[at_home], own[~at_home], distance)
        return pd.DataFrame({"a": a, "b": b})

    blocks = as_home.select(columns).union(as_near.select(columns))
    return blocks.groupBy("cell", "home_block", "near_block").applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                          distance: int = 4) -> DataFrame:
    """Add ``fingerprint`` (signed 64-bit integer) and ``component_id`` to
    ``docs``: the least id among all documents that can be reached over links
    of at most ``distance`` different bits.

    Shingles of fewer words than ``shingle_words`` stand for shorter texts; a
    text without words, or null, has fingerprint 0.  Null ids are never a
    component's id unless it has no other.  Repeated rows are separate rows
    of one component.  An empty table gives no rows.
    """

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    # Written once, since the texts need not be read again to place their documents.
    own = saved(docs.select(F.col(doc_id).alias("_id"), fingerprints(text).alias("fingerprint")), "fingerprints")
    firsts = own.groupBy("fingerprint").agg(F.min("_id").alias("_first"))
    firsts = saved(firsts, "fingerprint-ids")
    joined = connected_components(near_fingerprints(firsts.select("fingerprint"), distance))
    labelled = firsts.join(joined, firsts["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_component"))
    least = labelled.groupBy("_component").agg(F.min("_first").alias("component_id"))
    return own.join(labelled.join(least, "_component").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("_id").alias(doc_id), "fingerprint", "component_id")
