"""Listings over time, from the copies that successive scrapes took of them.

A copy is placed by the moment of its fetch; of copies fetched in the same
second, the one with the higher id is later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import price_from_text
from lodgelens.operators.prepare import PREPARED_COLUMNS, WITH_PREPARED, prepare_listings, sql_price


def latest_copies(scrapes: DataFrame) -> DataFrame:
    """The latest copy of every listing, whole: values that it lacks aren't
    filled from earlier ones.  One aggregation; tasks send on one row a listing."""
    latest = F.max_by(F.struct(*scrapes.columns), F.struct("scraped_at", "copy_id"))
    return scrapes.groupBy(F.col("listing_id").alias("_listing")).agg(latest.alias("copy")).select("copy.*")


def listing_snapshot(scrapes: DataFrame) -> DataFrame:
    """The current listings table: the latest copy of every listing, typed like
    prepared listings, with the moment it was fetched."""
    latest = latest_copies(scrapes).withColumnRenamed("listing_id", "id")
    names = [name for name, _ in PREPARED_COLUMNS if name != "id"]
    return prepare_listings(latest, also=["scraped_at"]).select("id", "scraped_at", *names)


def price_history(scrapes: DataFrame) -> DataFrame:
    """Each listing's price as periods: ``valid_from`` is when a price was first
    seen, ``valid_to`` when the next one was, null for the current price.

    Prices are compared as numbers, and a missing price is a price of its own.
    Copies move once, by listing; a listing has as many as there were scrapes.
    """
    copies = scrapes.select("listing_id", "scraped_at", "copy_id", price_from_text("price").alias("price"))
    at_once = copies.repartition("listing_id").groupBy("listing_id", "scraped_at").agg(
        F.max_by(F.struct("price"), F.col("copy_id")).alias("seen"))
    in_time = Window.partitionBy("listing_id").orderBy("scraped_at")
    changes = at_once.withColumn("before", F.lag("seen").over(in_time)).where(~F.col("seen").eqNullSafe(F.col("before")))
    return changes.select(
        "listing_id", F.col("scraped_at").alias("valid_from"), F.lead("scraped_at").over(in_time).alias("valid_to"),
        F.col("seen.price").alias("price"))


# Reference SQL (DuckDB) used by the tests to check the operators above.

LISTING_SNAPSHOT_SQL = (
    "WITH listings AS (SELECT *, listing_id AS id FROM listing_scrapes QUALIFY row_number() OVER "
    "(PARTITION BY listing_id ORDER BY scraped_at DESC, copy_id DESC) = 1), "
) + WITH_PREPARED.removeprefix("WITH ") + (
    "SELECT p.id, l.scraped_at AT TIME ZONE 'UTC' AS scraped_at, p.* EXCLUDE (id) FROM prepared p JOIN listings l USING (id)"
)
LISTING_PRICE_HISTORY_SQL = (
    f"WITH seen AS (SELECT listing_id, scraped_at AT TIME ZONE 'UTC' AS moment, {sql_price('price')} AS price "
    "FROM listing_scrapes QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_at ORDER BY copy_id DESC) = 1), "
    "changes AS (SELECT * FROM seen WINDOW w AS (PARTITION BY listing_id ORDER BY moment) "
    "QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w) "
    "SELECT listing_id, moment AS valid_from, lead(moment) OVER (PARTITION BY listing_id ORDER BY moment) AS valid_to, "
    "price FROM changes"
)
