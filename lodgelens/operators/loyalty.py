"""Whether guests come back, and whether hosts keep their word."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.prepare import WITH_PREPARED

# The note that is posted in place of a review when a host cancels.
CANCELLATION_NOTE = (
    r"^The reservation was cancelled by the host ([0-9]+) days before arrival\. This note is posted automatically\.\z")


def guest_retention(reviews: DataFrame) -> DataFrame:
    """Of the guests who first booked in ``cohort_year``, how many booked in ``year``.

    A dated review is a booking.  Guests are reduced to the years of their
    bookings in each task, before they move.
    """
    guests = reviews.where(F.col("date").isNotNull()).groupBy("reviewer_id").agg(
        F.collect_set(F.year("date")).alias("years"))
    active = guests.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year")).groupBy(
        "cohort_year", "year").agg(F.count(F.lit(1)).alias("active_guests"))
    # Everyone in a cohort is active in its first year.
    everyone = F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("active_guests"))).over(
        Window.partitionBy("cohort_year"))
    return active.select("cohort_year", "year", everyone.alias("cohort_guests"), "active_guests").withColumn(
        "share", F.col("active_guests") / F.col("cohort_guests"))


def host_cancellations(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per host: reviews, cancellations noted among them, their share, and how
    many days before arrival the host cancelled on average.

    A review counts once for every host that a listing row of its listing
    names, however often its own row or the listing's is repeated.  Comments
    are read where they lie; only the number of days moves.
    """
    days = F.regexp_extract("comments", CANCELLATION_NOTE, 1)
    once = reviews.select("id", "listing_id", F.when(days != "", days.cast("double")).alias("days")).dropDuplicates(["id"])
    per_listing = once.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("days").alias("cancellations"), F.sum("days").alias("days"))
    hosts = listings.where(F.col("host_id").isNotNull()).select(F.col("id").alias("listing_id"), "host_id").distinct()
    return hosts.join(per_listing, "listing_id").groupBy("host_id").agg(
        F.sum("reviews").alias("reviews"), F.sum("cancellations").alias("cancellations"), F.sum("days").alias("days")).select(
        "host_id", "reviews", "cancellations", (F.col("cancellations") / F.col("reviews")).alias("share"),
        F.try_divide("days", "cancellations").alias("avg_days_before"))


# Reference SQL (DuckDB) used by the tests to check the operators above.
GUEST_RETENTION_SQL = (
    "WITH booked AS (SELECT DISTINCT reviewer_id, year(date)::INTEGER AS year FROM reviews WHERE date IS NOT NULL), "
    "cohorts AS (SELECT reviewer_id, min(year) AS cohort_year FROM booked GROUP BY reviewer_id), "
    "sizes AS (SELECT cohort_year, count(*) AS cohort_guests FROM cohorts GROUP BY cohort_year) "
    "SELECT cohort_year, year, cohort_guests, count(*) AS active_guests, count(*)::DOUBLE / cohort_guests AS share "
    "FROM booked JOIN cohorts ON booked.reviewer_id IS NOT DISTINCT FROM cohorts.reviewer_id JOIN sizes USING (cohort_year) "
    "GROUP BY cohort_year, year, cohort_guests"
)
HOST_CANCELLATIONS_SQL = WITH_PREPARED + (
    ", owned AS (SELECT DISTINCT p.host_id, r.id, r.comments FROM reviews r JOIN prepared p ON p.id = r.listing_id "
    "WHERE p.host_id IS NOT NULL), "
    "noted AS (SELECT host_id, TRY_CAST(regexp_extract(comments, "
    f"'{CANCELLATION_NOTE}', 1) AS DOUBLE) AS days FROM owned) "
    "SELECT host_id, count(*) AS reviews, count(days) AS cancellations, count(days)::DOUBLE / count(*) AS share, "
    "avg(days) AS avg_days_before FROM noted GROUP BY host_id"
)
