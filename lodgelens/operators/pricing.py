"""Nightly prices suggested from what other listings offer and cost.

A linear model explains the logarithm of the price by a listing's size, rules,
reviews, place and amenities.  Listings fall into FOLDS folds by a hash of their
id, and a fold's suggestions come from a model fitted to the other folds, so a
listing's own price never bears on its suggestion.

Every model needs only sums of products of the features.  They are added up per
fold in one pass, in each task first, and are as small as the features are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import amenity_tokens
from lodgelens.session import saved

FOLDS = 10
# Common values that are features of their own; the others share none.
VALUES = {"room_type": 8, "city": 12, "area": 16, "amenity": 24}
# Numbers that are features as logarithms, with a further one for a missing number.
NUMBERS = ("accommodates", "minimum_nights", "number_of_reviews", "reviews_per_month", "host_listings_count")
AREA_DEGREES = 0.05
# Penalties on large weights, which hold back features that few listings have.
PENALTIES = (1.0, 10.0, 30.0, 100.0, 300.0)


def _described(listings: DataFrame) -> DataFrame:
    """``id``, ``fold``, ``log_price`` (null without a price above 0) and what else a row says."""
    area = F.concat_ws(",", *[F.floor(F.col(c) / AREA_DEGREES).cast("string") for c in ("latitude", "longitude")])
    log_price = F.when((F.col("price") > 0) & (F.col("price") < float("inf")), F.ln("price"))
    return listings.select(
        "id", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"), log_price.alias("log_price"), *NUMBERS,
        F.array("room_type").alias("room_type"), F.array("city").alias("city"), F.array(area).alias("area"),
        F.array_distinct(amenity_tokens("amenities")).alias("amenity"))


def common_values(rows: DataFrame) -> dict[str, list[str]]:
    """The most common values of each kind in VALUES, found in one pass."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("values")) for kind in VALUES])
    counts = rows.select(F.explode(kinds).alias("of")).select("of.kind", F.explode("of.values").alias("value")).where(
        F.col("value").isNotNull() & (F.col("value") != "")).groupBy("kind", "value").count()
    most = [counts.where(F.col("kind") == kind).orderBy(F.desc("count"), "value").limit(n) for kind, n in VALUES.items()]
    found: dict[str, list[str]] = {kind: [] for kind in VALUES}
    for kind, value, _ in reduce(DataFrame.union, most).collect():  # as many rows as VALUES allow
        found[kind].append(value)
    return {kind: sorted(values) for kind, values in found.items()}


def features(values: dict[str, list[str]]) -> Column:
    """A row's features as doubles, the first of them 1."""
    numbers = [x for name in NUMBERS for x in (
        F.coalesce(F.log1p(F.greatest(F.col(name), F.lit(0))), F.lit(0.0)), F.isnull(name).cast("double"))]
    flags = [F.coalesce(F.array_contains(kind, value), F.lit(False)).cast("double") for kind, own in values.items() for value in own]
    return F.array(F.lit(1.0), *numbers, *flags)


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per fold, the summed products of all features and the price with one another."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for fold, rows in batch.groupby("fold"):
            table = np.column_stack([np.array(rows["features"].tolist()), rows["log_price"]])
            sums[fold] = sums.get(fold, 0.0) + table.T @ table
    for fold, total in sums.items():
        yield pd.DataFrame({"fold": fold, "place": np.arange(total.size), "total": total.reshape(-1)})


def _weights(total: np.ndarray, penalty: float) -> np.ndarray:
    """The model that summed products lead to; its constant goes free of the penalty."""
    free = np.full(len(total) - 1, penalty)
    free[0] = 1e-6
    return np.linalg.solve(total[:-1, :-1] + np.diag(free), total[:-1, -1])


def fit_model(sums: list[np.ndarray]) -> np.ndarray:
    """A model of several folds, with the penalty under which each of them is
    best predicted from the others."""
    whole = np.sum(sums, axis=0)

    def error(penalty: float) -> float:
        off = 0.0
        for own in sums:
            w = np.append(_weights(whole - own, penalty), -1.0)
            off += w @ own @ w
        return off

    return _weights(whole, min(PENALTIES, key=error) if len(sums) > 1 else PENALTIES[-1])


def suggest_prices(listings: DataFrame) -> DataFrame:
    """``id`` and ``suggested_price`` for every listing of a prepared table.

    If an id's rows differ in more than the price, the lowest suggestion counts.
    A suggestion lies between the least and the greatest price of the other
    folds.  If no other fold has a price, that of the least other id stands in;
    without any other listing with a price, the suggestion is null.
    """
    rows = _described(listings)
    described = saved(rows.select("id", "fold", "log_price", features(common_values(rows)).alias("features")), "priced-features")
    priced = described.where(F.col("log_price").isNotNull())
    size = described.select(F.size("features")).first()
    bounds = {r.fold: (r.low, r.high) for r in priced.groupBy("fold").agg(
        F.min("log_price").alias("low"), F.max("log_price").alias("high")).collect()}
    sums = {fold: np.zeros((size[0] + 1, size[0] + 1)) for fold in bounds}
    for fold, place, total in priced.select("fold", "log_price", "features").mapInPandas(
            _products, "fold int, place int, total double").groupBy("fold", "place").agg(F.sum("total")).collect():
        sums[fold].reshape(-1)[place] = total
    models = []
    for fold in range(FOLDS):
        others = sorted(bounds.keys() - {fold})
        if others:
            models.append((fold, fit_model([sums[o] for o in others]).tolist(), min(bounds[o][0] for o in others), max(bounds[o][1] for o in others)))
    spark = listings.sparkSession
    known = spark.createDataFrame(models, "fold int, weights array<double>, low double, high double")
    # The two least ids with prices, for listings that all other prices share a fold with.
    first = priced.groupBy("id").agg(F.min("log_price").alias("log_price")).orderBy("id").limit(2).collect()
    stand_in = F.lit(None).cast("double")
    for other, log_price in reversed(first):
        stand_in = F.when(~F.col("id").eqNullSafe(F.lit(other)), F.lit(log_price)).otherwise(stand_in)
    product = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
    fitted = F.least(F.greatest(product, "low"), "high")
    suggested = described.join(F.broadcast(known), "fold", "left").select(
        "id", F.coalesce(F.when(F.col("weights").isNotNull(), fitted), stand_in).alias("log_price"))
    price = F.round(F.exp(F.min("log_price")), 2)
    return suggested.groupBy("id").agg(F.when(price < 0.01, 0.01).otherwise(price).alias("suggested_price"))
