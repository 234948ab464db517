"""Equi-joins that spread keys holding a large share of one side's rows.

A sort-merge join sends every row of one key to one task, so a listing that
holds a third of all reviews makes one task do a third of the work.
``join_spreading_hot_keys`` takes the rows per key of the large side (counted
map-side, or estimated by the caller from a cheaper source), keeps the keys
with more than ``hot_key_rows`` rows, and splits each into
``ceil(rows / hot_key_rows)`` slices: a large-side row goes to the slice
given by a hash of its other columns, and the matching small-side rows are
copied once per slice.  All
other keys keep slice 0.  The result is exactly the plain inner equi-join.

The broadcast table of hot keys has a proven bound of ``max_hot_keys`` rows: a
key is hot only if it also holds more than one ``max_hot_keys``-th of all rows,
and there can't be more such keys than that.
The small side grows by at most the sum of the slice counts, which is at
most the large side's rows / ``hot_key_rows`` plus the number of hot keys.

Where both sides have many rows per key, a key's work is its pairs, not its
rows: ``join_spreading_dense_keys`` counts both sides and splits by pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session settings that tune the split; rows per key one task should take.
HOT_KEY_ROWS_CONF = "lodgelens.skew.hotKeyRows"
MAX_HOT_KEYS_CONF = "lodgelens.skew.maxHotKeys"
PAIRS_PER_TASK_CONF = "lodgelens.skew.pairsPerTask"
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000
PAIRS_PER_TASK = 10_000_000


def _setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def hot_keys(key_rows: DataFrame, hot_key_rows: int, max_hot_keys: int) -> DataFrame:
    """``__hkey0``, ``__hkey1`` ... and ``__hslices`` for the keys of
    ``key_rows`` (a frame of key columns and, last, a row count) with more than
    ``hot_key_rows`` rows and more than one ``max_hot_keys``-th of all rows."""
    *keys, rows = key_rows.columns
    total = key_rows.agg(F.sum(rows).alias("total"))
    threshold = F.greatest(F.lit(float(hot_key_rows)), total.scalar() / F.lit(max_hot_keys))
    largest = key_rows.dropna(subset=keys).withColumn("__threshold", threshold).where(
        F.col(rows) > F.col("__threshold"))
    return largest.select(
        *[F.col(key).alias(f"__hkey{i}") for i, key in enumerate(keys)],
        F.ceil(F.col(rows) / F.col("__threshold")).cast("int").alias("__hslices"))


def rows_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``df`` per combination of non-null ``keys`` (combined map-side)."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def join_spreading_hot_keys(
    big: DataFrame,
    small: DataFrame,
    key: str | Sequence[str],
    small_key: str | None = None,
    key_rows: DataFrame | None = None,
    hot_key_rows: int | None = None,
    max_hot_keys: int | None = None,
    how: str = "inner",
    method: str | None = None,
) -> DataFrame:
    """Join of ``big`` and ``small`` on ``big[key] == small[small_key]``, or on
    several keys that both sides have; with ``how="left"``, rows of ``big``
    without a match stay.

    Columns are those of both sides; when the key names are equal the key
    appears once.  ``key_rows`` (key, rows) estimates the rows of ``big``
    per key from a cheaper source, such as a one-column scan of the table
    ``big`` was aggregated from; without it ``big`` is counted, which runs
    its plan a second time.  The estimate only decides which keys are
    split, never which rows match.  ``hot_key_rows`` and ``max_hot_keys``
    default to the session settings ``lodgelens.skew.hotKeyRows``
    (1,000,000) and ``lodgelens.skew.maxHotKeys`` (10,000).  ``method`` is a
    join hint such as "merge".
    """
    rows = hot_key_rows or _setting(big, HOT_KEY_ROWS_CONF, HOT_KEY_ROWS)
    most = max_hot_keys or _setting(big, MAX_HOT_KEYS_CONF, MAX_HOT_KEYS)
    keys = [key] if isinstance(key, str) else list(key)
    counted = key_rows if key_rows is not None else rows_per_key(big, *keys)
    return _join_in_slices(big, small, keys, [small_key] if small_key else keys, hot_keys(counted, rows, most), method, how)


def _join_in_slices(big: DataFrame, small: DataFrame, keys: list[str], small_keys: list[str], hot: DataFrame,
                    method: str | None = None, how: str = "inner") -> DataFrame:
    """The join itself, with the keys of ``hot`` cut into their slices."""
    hot = F.broadcast(hot)
    helpers = [*[f"__hkey{i}" for i in range(len(keys))], "__hslices"]

    def matches(left: Sequence[str], right: str) -> Column:
        return reduce(Column.__and__, [F.col(k) == F.col(f"{right}{i}") for i, k in enumerate(left)])

    # The slice of a large-side row comes from its own values, so a re-run
    # task puts every row in the same slice again.
    spread_by = [F.col(c) for c in big.columns if c not in keys] or [F.col(k) for k in keys]
    sliced = (
        big.join(hot, matches(keys, "__hkey"), "left")
        .withColumn("__bslice", F.coalesce(F.pmod(F.xxhash64(*spread_by), F.col("__hslices")), F.lit(0)))
        .drop(*helpers)
    )
    renamed = {name: f"__skey{i}" for i, name in enumerate(small_keys)}
    copied = (
        small.withColumnsRenamed(renamed)
        .join(hot, matches(list(renamed.values()), "__hkey"), "left")
        .withColumn("__sslice", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__hslices"), F.lit(1)) - 1)))
        .drop(*helpers)
    )
    on = matches(keys, "__skey") & (F.col("__bslice") == F.col("__sslice"))
    joined = sliced.join(copied.hint(method) if method else copied, on, how).drop("__bslice", "__sslice")
    if small_keys == keys:
        return joined.drop(*renamed.values())
    return joined.withColumnsRenamed({new: name for name, new in renamed.items()})


def join_spreading_dense_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_task: int | None = None,
    method: str | None = None,
) -> DataFrame:
    """Inner join on ``keys`` that forms at most about ``pairs_per_task`` pairs
    of one key in a task, by default the session setting
    ``lodgelens.skew.pairsPerTask`` (10,000,000).

    Both sides are counted per key first, so they should be cheap to read
    twice.  There are at most ``lodgelens.skew.maxHotKeys`` dense keys; without
    any, this is a plain join.  Otherwise the rows of ``left`` are split and
    those of ``right`` copied.  ``method`` is a join hint such as "merge".
    """
    keys = list(keys)
    most = pairs_per_task or _setting(left, PAIRS_PER_TASK_CONF, PAIRS_PER_TASK)
    others = rows_per_key(right, *keys).withColumnRenamed("rows", "others")
    pairs = rows_per_key(left, *keys).join(others, keys).select(*keys, (F.col("rows") * F.col("others")).alias("pairs"))
    dense = hot_keys(pairs, most, _setting(left, MAX_HOT_KEYS_CONF, MAX_HOT_KEYS))
    found = dense.collect()
    if not found:
        return left.join(right.hint(method) if method else right, keys)
    return _join_in_slices(left, right, keys, keys, left.sparkSession.createDataFrame(found, dense.schema), method)
