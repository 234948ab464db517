"""When listings can be booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.prepare import WITH_PREPARED, filter_calendar


def bookable_periods(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Unbroken runs of open days with at least the listing's minimum stay:
    ``listing_id``, ``first_night``, ``last_night`` and ``nights``.

    A day is open if one of its rows says so, whatever others say, and a day
    without a row ends a run.  If a listing's rows differ, the shortest minimum
    stay counts; listings without one give no rows.  Calendar rows move once, by
    listing; a listing has one day for each date of the calendar.
    """
    open_days = filter_calendar(calendar).where(F.col("date").isNotNull()).select("listing_id", "date")
    days = open_days.repartition("listing_id").groupBy("listing_id", "date").agg(F.lit(1).alias("_one")).drop("_one")
    # Days of one run lie equally far from their place among the listing's open days.
    place = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    runs = days.withColumn("run", F.date_sub("date", place)).groupBy("listing_id", "run").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count(F.lit(1)).cast("int").alias("nights"))
    stays = listings.groupBy(F.col("id").alias("_id")).agg(F.min("minimum_nights").alias("least"))
    long_enough = (F.col("listing_id") == F.col("_id")) & (F.col("nights") >= F.col("least"))
    return runs.join(stays, long_enough).select("listing_id", "first_night", "last_night", "nights")


# Reference SQL (DuckDB) used by the tests to check the operator above.
BOOKABLE_PERIODS_SQL = WITH_PREPARED + (
    ", days AS (SELECT DISTINCT listing_id, date FROM calendar WHERE available = 't' AND date IS NOT NULL), "
    "firsts AS (SELECT * FROM days d WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.listing_id = d.listing_id AND e.date = d.date - 1)), "
    "lasts AS (SELECT * FROM days d WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.listing_id = d.listing_id AND e.date = d.date + 1)), "
    "runs AS (SELECT f.listing_id, f.date AS first_night, min(l.date) AS last_night FROM firsts f "
    "JOIN lasts l ON l.listing_id = f.listing_id AND l.date >= f.date GROUP BY 1, 2) "
    "SELECT listing_id, first_night, last_night, (last_night - first_night + 1)::INTEGER AS nights FROM runs "
    "JOIN (SELECT id, min(minimum_nights) AS least FROM prepared GROUP BY id) s ON s.id = listing_id "
    "WHERE last_night - first_night + 1 >= least"
)
