"""The few candidates of each request that can be among its best, found without
writing or ranking every pair.

In a city, nearly every listing lies within reach of every other one.  Requests
and candidates meet in groups of bounded size, by grid cell, and are compared as
matrices: shared amenities are one product, distances another.  Of each group a
request keeps only its best candidates.  Rounding never decides: candidates at
the edge of the radius stay as well, for an exact test afterwards.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.geo import EARTH_RADIUS_KM, with_grid_cell, with_neighbour_cells
from lodgelens.functions.skew import MAX_HOT_KEYS, MAX_HOT_KEYS_CONF, hot_keys, rows_per_key
from lodgelens.session import saved

# Most requests and candidates that meet in one group.
GROUP_REQUESTS = 4096
GROUP_CANDIDATES = 32768
# Pairs that one task compares on average; a pair takes some ten nanoseconds.
PAIRS_PER_TASK = 200_000_000
# Requests compared at a time, and amenities that are compared as a dense matrix.
BLOCK = 64
COMMON_WORDS = 256
# Error of a cosine between two places.
ROUNDING = 1e-14

CELL = ["date", "band", "cell", "room_type"]


def _directions(lat: pd.Series, lon: pd.Series) -> np.ndarray:
    phi, lam = np.radians(lat.to_numpy(float)), np.radians(lon.to_numpy(float))
    return np.column_stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])


def _words(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Row number and word of every entry."""
    known = [[] if words is None else words for words in lists]
    return np.repeat(np.arange(len(known)), [len(w) for w in known]), np.array([x for w in known for x in w], dtype=object)


class _SharedWords:
    """Entries of candidates' lists that are in a request's list."""

    def __init__(self, asked: pd.Series, offered: pd.Series) -> None:
        a_row, a_word = _words(asked)
        c_row, c_word = _words(offered)
        codes, words = pd.factorize(a_word)
        entries = pd.DataFrame({"word": pd.Index(words).get_indexer(c_word) if len(words) else np.full(len(c_word), -1), "row": c_row})
        counts = entries[entries["word"] >= 0].groupby(["word", "row"]).size().reset_index(name="n")
        frequent = counts["word"].value_counts().index[:COMMON_WORDS]
        place = np.full(len(words) + 1, -1)
        place[frequent] = np.arange(len(frequent))
        self.offered = np.zeros((len(frequent), len(offered)), np.float32)
        dense = place[counts["word"]] >= 0
        self.offered[place[counts["word"][dense]], counts["row"][dense]] = counts["n"][dense]
        self.asked = np.zeros((len(asked), len(frequent)), np.float32)
        common = place[codes] >= 0
        self.asked[a_row[common], place[codes[common]]] = 1
        self.rare = {word: (rows["row"].to_numpy(), rows["n"].to_numpy()) for word, rows in counts[~dense].groupby("word")}
        self.rare_asked = pd.DataFrame({"row": a_row[~common], "word": codes[~common]}).drop_duplicates().groupby("row")["word"].agg(list).to_dict()
        self.unknown_asked, self.unknown_offered = asked.isna().to_numpy(), offered.isna().to_numpy()

    def block(self, start: int) -> np.ndarray:
        """One row for each of the requests from ``start`` on; -1 where a list is missing."""
        shared = self.asked[start:start + BLOCK] @ self.offered
        for i in range(len(shared)):
            for word in self.rare_asked.get(start + i, ()):
                if word in self.rare:
                    rows, n = self.rare[word]
                    shared[i, rows] += n
        shared[self.unknown_asked[start:start + BLOCK]] = -1
        shared[:, self.unknown_offered] = -1
        return shared


def _best_in_group(asks: pd.DataFrame, rows: pd.DataFrame, radius_km: float, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the requests and candidates that stay, and what they share."""
    # Candidates are ordered by shared amenities, then by name, then by distance.
    names, different = pd.factorize(rows["name"], sort=True)
    prices, single = rows["price"].to_numpy(float), ~rows["several"].to_numpy(bool)
    places, caps = _directions(rows["latitude"], rows["longitude"]), asks["cap"].to_numpy(float)
    homes, shared_words = _directions(asks["a_lat"], asks["a_lon"]), _SharedWords(asks["a_tokens"], rows["tokens"])
    reach = math.cos(min(radius_km / EARTH_RADIUS_KM, math.pi)) if radius_km >= 0 else 2.0
    found = []
    for start in range(0, len(asks), BLOCK):
        nearness = homes[start:start + BLOCK] @ places.T
        allowed = (nearness >= reach - ROUNDING) & (prices <= caps[start:start + BLOCK, None])
        shared = shared_words.block(start)
        for i in range(len(shared)):
            kept = np.flatnonzero(allowed[i])
            value = shared[i, kept].astype(float) * (len(different) + 1) + names[kept]
            near = nearness[i, kept]
            # An id with several rows counts once, so its rows don't fill places.
            sure = single[kept] & (near >= reach + ROUNDING)
            if np.count_nonzero(sure) > n:
                least = np.partition(value[sure], -n)[-n]
                stays, ties = value > least, value == least
                if np.count_nonzero(ties & sure) > n:
                    ties &= near <= np.partition(near[ties & sure], n - 1)[n - 1] + ROUNDING
                kept = kept[stays | ties]
            found.append((np.full(len(kept), start + i), kept, shared[i, kept]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def best_matches(asks: DataFrame, candidates: DataFrame, radius_km: float, n: int) -> DataFrame:
    """Pairs of requests and candidates with ``common``, the amenities they
    share: of every request at least all pairs that can be among its ``n`` best.

    ``asks`` has date, room_type, cap, a_lat, a_lon and a_tokens; ``candidates``
    has id, name, date, room_type, price, latitude, longitude, tokens and
    ``several``, whether the id has several rows.
    """
    cell_km = max(radius_km, 1e-3)
    homes = saved(with_grid_cell(asks, "a_lat", "a_lon", cell_km), "requests")
    around = saved(with_neighbour_cells(candidates, "latitude", "longitude", cell_km), "candidates")
    most = int(asks.sparkSession.conf.get(MAX_HOT_KEYS_CONF, str(MAX_HOT_KEYS)))
    asked, offered = rows_per_key(homes, *CELL), rows_per_key(around, *CELL)
    pairs = asked.join(offered.withColumnRenamed("rows", "others"), CELL).agg(
        F.sum(F.col("rows").cast("double") * F.col("others"))).first()[0] or 0
    tasks = max(math.ceil(pairs / PAIRS_PER_TASK), asks.sparkSession.sparkContext.defaultParallelism)

    def parts(df: DataFrame, counted: DataFrame, size: int, name: str) -> DataFrame:
        """With the number of parts that a crowded cell is cut into."""
        crowded = hot_keys(counted, size, most).withColumnsRenamed({f"__hkey{i}": key for i, key in enumerate(CELL)})
        return df.join(F.broadcast(crowded.withColumnRenamed("__hslices", name)), CELL, "left").withColumn(
            name, F.coalesce(name, F.lit(1)))

    def cut(df: DataFrame, own: str, other: str) -> DataFrame:
        both = parts(parts(df, asked, GROUP_REQUESTS, "ask_part"), offered, GROUP_CANDIDATES, "row_part")
        return both.withColumns({
            own: F.pmod(F.xxhash64(*df.columns), F.col(own)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}).repartition(tasks, *CELL, "ask_part", "row_part")

    from_asks = [c for c in asks.columns if c not in ("a_tokens", "room_type", "date")]
    from_rows = [c for c in candidates.columns if c not in ("tokens", "room_type", "date")]

    def pick(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=[*from_asks, *from_rows, "common"])
        i, j, common = _best_in_group(left, right, radius_km, n)
        return pd.concat([left[from_asks].iloc[i].reset_index(drop=True), right[from_rows].iloc[j].reset_index(drop=True),
                          pd.Series(common.astype("int32"), name="common")], axis=1)

    group = [*CELL, "ask_part", "row_part"]
    schema = asks.select(from_asks).schema
    for field in candidates.select(from_rows).schema:
        schema = schema.add(field)
    found = cut(homes, "ask_part", "row_part").groupBy(*group).cogroup(
        cut(around, "row_part", "ask_part").groupBy(*group)).applyInPandas(pick, schema.add("common", "integer"))
    return found.withColumn("common", F.when(F.col("common") >= 0, F.col("common")))
