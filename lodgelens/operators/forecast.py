"""Next month's bookings of every neighbourhood, with forecasts of past months beside them.

One neighbourhood has too few bookings a month to show a season, while all of
them together do.  So the total is forecast from the last three months and from
the same month a year ago, and each neighbourhood gets its share of the last two
years.  A month's forecast rests on earlier months only, those of past months too,
so that their errors show how far the next one can be trusted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.neighbourhoods import assign_neighbourhoods
from lodgelens.session import saved

# Earlier months that a forecast rests on.
PAST_MONTHS = 24


def monthly_bookings(listings: DataFrame, polygons: DataFrame, reviews: DataFrame) -> DataFrame:
    """``neighbourhood``, ``city``, ``month`` and ``bookings``; months without any, and
    reviews without a date, have no row.  A review counts once in every
    neighbourhood that its listing's rows lie in, repeated or not."""
    places = assign_neighbourhoods(listings, polygons).distinct().withColumnRenamed("id", "listing_id")
    month = F.trunc("date", "month").alias("month")
    # Reduced to one row a listing and month before the join, so that a popular listing is no hot key there.
    per_listing = reviews.where(F.col("date").isNotNull()).select("id", "listing_id", month).distinct().groupBy(
        "listing_id", "month").agg(F.count(F.lit(1)).alias("bookings"))
    return per_listing.join(places, "listing_id").groupBy("neighbourhood", "city", "month").agg(
        F.sum("bookings").alias("bookings"))


def forecast_bookings(listings: DataFrame, polygons: DataFrame, reviews: DataFrame, next_month: dt.date,
                      past_forecasts: int = 12) -> DataFrame:
    """``neighbourhood``, ``city``, ``month``, ``bookings`` and ``forecast`` for every
    neighbourhood of a listing, in ``next_month`` (its first day) and each of
    ``past_forecasts`` months before it.  ``bookings`` is null for the month to come.
    """
    coming = F.lit(next_month).cast("date")
    since = F.add_months(coming, -past_forecasts)
    used = reviews.where((F.col("date") < coming) & (F.col("date") >= F.add_months(since, -PAST_MONTHS)))
    counts = saved(monthly_bookings(listings, polygons, used), "monthly-bookings")

    # Every month's bookings go to each month whose forecast they bear on; ``back`` is how far they lie behind.
    sent = counts.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(PAST_MONTHS))))
    sent = sent.withColumn("month", F.add_months("month", F.col("back"))).where(F.col("month").between(since, coming))
    places = assign_neighbourhoods(listings, polygons).select("neighbourhood", "city").distinct()
    months = F.explode(F.sequence(since, coming, F.expr("interval 1 month")))
    nothing = places.select("neighbourhood", "city", months.alias("month"), F.lit(0).cast("bigint").alias("bookings"), F.lit(0).alias("back"))

    def between(first: int, last: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("back").between(first, last), F.col("bookings"))), F.lit(0).cast("bigint"))

    own = sent.unionByName(nothing).groupBy("neighbourhood", "city", "month").agg(
        between(0, 0).alias("bookings"), between(1, PAST_MONTHS).alias("own_past"))
    everywhere = sent.groupBy(F.col("month").alias("of_month")).agg(
        between(1, PAST_MONTHS).alias("past"), between(1, 3).alias("recent"), between(12, 12).alias("year_ago"),
        between(13, 15).alias("before_year_ago"))
    recent = F.col("recent") / 3
    in_season = F.try_divide(F.col("year_ago") * F.col("recent"), F.col("before_year_ago"))
    total = (recent + F.coalesce(in_season, recent)) / 2
    # One row a month, so that its size is known.
    return own.join(F.broadcast(everywhere), F.col("month") == F.col("of_month"), "left").select(
        "neighbourhood", "city", "month", F.when(F.col("month") < coming, F.col("bookings")).alias("bookings"),
        F.coalesce(F.try_divide(F.col("own_past") * total, F.col("past")), F.lit(0.0)).alias("forecast"))
