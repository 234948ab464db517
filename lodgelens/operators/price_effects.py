"""What each amenity adds to the nightly price, all else being equal.

A linear model explains the logarithm of the price by the number of guests, the
city, the room type and every amenity at once.  The squares of its weights are
added to its squared errors, so there is one solution, however the features
overlap.  Tasks only send on sums of products of the features; their number
depends on the different cities, room types and amenities, not on the listings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import amenity_tokens
from lodgelens.session import saved

# Cells of the table of rows and features that a task works on at once.
BLOCK_CELLS = 4_000_000


def amenity_price_effects(listings: DataFrame) -> DataFrame:
    """``amenity``, ``listings`` (rows that have it) and ``price_factor`` (1.05: 5% dearer).

    Every row of a prepared table with a price above 0 and a number of guests
    counts.  A null city or room type has no weight of its own.
    """
    spark = listings.sparkSession
    usable = (F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("accommodates").isNotNull()
    amenities = F.array_remove(F.array_distinct(amenity_tokens("amenities")), "")
    kinds = F.concat(
        F.array(F.struct(F.lit("city").alias("kind"), F.col("city").alias("value")),
                F.struct(F.lit("room_type").alias("kind"), F.col("room_type").alias("value"))),
        F.transform(F.coalesce(amenities, F.array().cast("array<string>")), lambda a: F.struct(F.lit("amenity").alias("kind"), a.alias("value"))))
    rows = saved(listings.where(usable).select(
        F.ln("price").alias("log_price"), F.col("accommodates").cast("double").alias("guests"),
        F.transform(F.filter(kinds, lambda x: x["value"].isNotNull()), lambda x: F.concat_ws(":", x["kind"], x["value"])).alias("has")),
        "priced-amenities")
    names = [r[0] for r in rows.select(F.explode("has").alias("name")).distinct().orderBy("name").collect()]
    # The first two features are the constant and the guests, the last column is the price.
    place = {name: i for i, name in enumerate(names, 2)}
    width = len(names) + 3

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        step = max(1, BLOCK_CELLS // width)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.iloc[start:start + step]
                table = np.zeros((len(part), width))
                table[:, 0], table[:, 1], table[:, -1] = 1, part["guests"], part["log_price"]
                table[np.repeat(np.arange(len(part)), part["has"].map(len)), [place[n] for own in part["has"] for n in own]] = 1
                total += table.T @ table
        at = np.flatnonzero(total)
        yield pd.DataFrame({"place": at, "total": total.reshape(-1)[at]})

    sums = np.zeros((width, width))
    for at, total in rows.mapInPandas(products, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect():
        sums[divmod(at, width)] = total
    result = []
    if names:
        penalty = np.ones(width - 1)
        penalty[0] = 0
        weights = np.linalg.solve(sums[:-1, :-1] + np.diag(penalty), sums[:-1, -1])
        result = [(name.removeprefix("amenity:"), round(sums[i, i]), float(np.exp(weights[i])))
                  for name, i in place.items() if name.startswith("amenity:")]
    return spark.createDataFrame(result, "amenity string, listings bigint, price_factor double")
