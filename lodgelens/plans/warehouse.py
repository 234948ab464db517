"""Loading listings, calendar and reviews into linked tables.

The three tables are published together, in one run folder: listings (the
latest copy of each), calendar (one row a listing and day) and reviews (one row
a review).  Rows that can't be used are set aside beside them with the reason,
and every input row is accounted for.  A run counts only once keys and references
of what was written have been checked, so other jobs never see half of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.functions.skew import join_spreading_hot_keys
from lodgelens.operators.history import listing_snapshot
from lodgelens.plans.exports import current_run, new_run_folder, record_run

JOB = "rental_warehouse"
# The columns that identify a row of each table.
KEYS = {"listings": ["id"], "calendar": ["listing_id", "date"], "reviews": ["id"]}


def _judged_days(calendar: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct calendar rows, with ``copies`` and ``outcome``.  A day that is both open and taken is open."""
    # Both the counts and the window work on rows of one listing and day, so these move once.
    days = calendar.select("listing_id", "date", "available").repartition("listing_id", "date").groupBy(
        "listing_id", "date", "available").agg(F.count(F.lit(1)).alias("copies"))
    is_open = F.max(F.coalesce(F.col("available") == "t", F.lit(False))).over(Window.partitionBy("listing_id", "date"))
    known = days.withColumn("is_open", is_open).join(ids, "listing_id", "left")
    outcome = (
        F.when(F.col("known").isNull(), "orphan")
        .when(F.col("available").isNull() | ~F.col("available").isin("t", "f"), "unreadable")
        .when((F.col("available") == "f") & F.col("is_open"), "contradicted").otherwise("published"))
    return known.withColumn("outcome", outcome).drop("known", "is_open")


def _judged_reviews(reviews: DataFrame, ids: DataFrame) -> DataFrame:
    """One row a review id, orphans apart, with ``copies`` and ``outcome``."""
    linked = join_spreading_hot_keys(reviews, ids, "listing_id", how="left")
    outcome = F.when(F.col("known").isNull(), "orphan").otherwise("published").alias("outcome")
    # Rows with one id are copies; any of them will do, and the least makes reruns agree.
    rows = linked.groupBy(F.col("id").alias("_id"), outcome).agg(
        F.min(F.struct(*reviews.columns)).alias("row"), F.count(F.lit(1)).alias("copies"))
    return rows.select("row.*", "copies", "outcome")


def _listing_outcomes(scrapes: DataFrame) -> DataFrame:
    """How many copies of listings were published, repeated or superseded."""
    copies = scrapes.groupBy("listing_id", "copy_id").agg(F.max("scraped_at").alias("at"), F.count(F.lit(1)).alias("copies"))
    per_listing = copies.groupBy("listing_id").agg(
        F.sum("copies").alias("all"), F.max_by("copies", F.struct("at", "copy_id")).alias("latest"))
    totals = per_listing.agg(F.count(F.lit(1)).alias("published"), (F.sum("latest") - F.count(F.lit(1))).alias("repeat"),
                             (F.sum("all") - F.sum("latest")).alias("superseded"))
    return totals.unpivot([], ["published", "repeat", "superseded"], "outcome", "rows")


def _outcomes(judged: DataFrame) -> DataFrame:
    """Input rows per outcome; copies of a published row are repeats."""
    def part(name: str | Column, rows: Column) -> Column:
        return F.struct((F.lit(name) if isinstance(name, str) else name).alias("outcome"), rows.alias("rows"))

    published = F.col("outcome") == "published"
    parts = F.when(published, F.array(part("published", F.lit(1).cast("bigint")), part("repeat", F.col("copies") - 1))).otherwise(
        F.array(part(F.col("outcome"), F.col("copies"))))
    return judged.select(F.inline(parts)).groupBy("outcome").agg(F.sum("rows").alias("rows"))


def check_links(tables: dict[str, DataFrame]) -> None:
    """An error if a key occurs twice or a row refers to a listing that isn't there."""
    for name, key in KEYS.items():
        if not tables[name].groupBy(*key).count().where("count > 1").isEmpty():
            raise ValueError(f"{name}: rows with the same {', '.join(key)}")
    ids = tables["listings"].select(F.col("id").alias("listing_id"))
    for name in ("calendar", "reviews"):
        # Reduced to distinct ids first: a listing may have very many rows.
        if not tables[name].select("listing_id").distinct().join(ids, "listing_id", "left_anti").isEmpty():
            raise ValueError(f"{name}: rows without a listing")


def load_warehouse(scrapes: DataFrame, calendar: DataFrame, reviews: DataFrame, root: str) -> DataFrame:
    """Publish the three tables and return ``source``, ``outcome`` and ``rows``,
    the number of input rows that each outcome took."""
    spark = scrapes.sparkSession
    folder = new_run_folder(root, JOB)

    def written(df: DataFrame, name: str, *apart: str) -> DataFrame:
        df.write.partitionBy(*apart).parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    listings = written(listing_snapshot(scrapes), "listings")
    ids = listings.select(F.col("id").alias("listing_id"), F.lit(True).alias("known"))
    # Published rows and those set aside are written at once, into a folder for each outcome.
    judged = {"calendar": written(_judged_days(calendar, ids), "calendar", "outcome"),
              "reviews": written(_judged_reviews(reviews, ids), "reviews", "outcome")}
    check_links({"listings": listings} | {name: rows.where("outcome = 'published'") for name, rows in judged.items()})
    counts = {"listing_scrapes": _listing_outcomes(scrapes)} | {name: _outcomes(rows) for name, rows in judged.items()}
    report = written(reduce(DataFrame.union, [rows.select(F.lit(source).alias("source"), "outcome", "rows")
                                              for source, rows in counts.items()]).where("rows > 0"), "outcomes")
    record_run(spark, folder)
    return report


def warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the warehouse (``listings``, ``calendar`` or ``reviews``) as last published."""
    rows = spark.read.parquet(f"{current_run(spark, root, JOB)}/{name}")
    return rows if name == "listings" else rows.where("outcome = 'published'").drop("copies", "outcome")


def rows_set_aside(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Calendar or review rows that the last load couldn't use, with their
    ``outcome``; equal ones once, with the number of ``copies``."""
    return spark.read.parquet(f"{current_run(spark, root, JOB)}/{name}").where("outcome != 'published'")


# Reference SQL (DuckDB) used by the tests to check the outcomes.
WAREHOUSE_OUTCOMES_SQL = """
WITH latest AS (SELECT listing_id, copy_id FROM listing_scrapes
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, copy_id DESC) = 1),
open_days AS (SELECT DISTINCT listing_id, date FROM calendar WHERE available = 't'),
judged AS (
  SELECT 'listing_scrapes' AS source, CASE WHEN l.copy_id IS NULL THEN 'superseded' END AS fault, s.copy_id AS a, NULL::DATE AS b
  FROM listing_scrapes s LEFT JOIN latest l USING (listing_id, copy_id)
  UNION ALL
  SELECT 'calendar', CASE WHEN c.listing_id NOT IN (SELECT listing_id FROM latest) THEN 'orphan'
    WHEN available NOT IN ('t', 'f') THEN 'unreadable'
    WHEN available = 'f' AND o.listing_id IS NOT NULL THEN 'contradicted' END, c.listing_id, c.date
  FROM calendar c LEFT JOIN open_days o ON c.listing_id = o.listing_id AND c.date = o.date
  UNION ALL
  SELECT 'reviews', CASE WHEN listing_id NOT IN (SELECT listing_id FROM latest) THEN 'orphan' END, id, NULL FROM reviews),
counted AS (SELECT source, coalesce(fault,
    CASE WHEN row_number() OVER (PARTITION BY source, fault, a, b) = 1 THEN 'published' ELSE 'repeat' END) AS outcome FROM judged)
SELECT source, outcome, count(*) AS rows FROM counted GROUP BY ALL
"""
