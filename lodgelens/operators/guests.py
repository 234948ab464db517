"""Pairs of guests who reviewed several of the same listings.

Comparing all guests of each listing would form a square of pairs for every
popular listing.  Guests who share n listings also share one that is not among
the n - 1 most popular of either, since all listings are put in one order.  So
guests meet only where at least one of them has a less popular listing.  Each
meeting is a shared listing; the others are among the few most popular of both,
which the guests bring along.  So no pair has to look its listings up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.skew import join_spreading_dense_keys, join_spreading_hot_keys, rows_per_key
from lodgelens.session import saved

SHARED_LISTINGS = 3


def review_rings(reviews: DataFrame, least_shared: int = SHARED_LISTINGS) -> DataFrame:
    """``guest_a`` < ``guest_b``, ``shared_listings`` and ``overlap`` (shared
    listings among those that either reviewed) of every two guests with at
    least ``least_shared`` listings in common.

    Repeated reviews count once; reviews without a guest or a listing don't count.
    """
    visits = saved(reviews.select(F.col("reviewer_id").alias("guest"), "listing_id").dropna().distinct(), "guest-listings")
    popularity = rows_per_key(visits, "listing_id")
    known = join_spreading_hot_keys(visits, popularity, "listing_id", key_rows=popularity)
    own = Window.partitionBy("guest")
    placed = known.withColumns({
        "place": F.row_number().over(own.orderBy(F.desc("rows"), "listing_id")), "listings": F.count(F.lit(1)).over(own)})
    popular = F.col("place") < least_shared
    meeting = saved(placed.where(F.col("listings") >= least_shared).select(
        "guest", "listing_id", "listings", popular.alias("popular"),
        F.collect_list(F.when(popular, F.col("listing_id"))).over(own).alias("most_popular")), "meeting-places")

    others = meeting.select("listing_id", *[F.col(c).alias(f"other_{c}") for c in meeting.columns if c != "listing_id"])
    met = join_spreading_dense_keys(meeting.where("NOT popular"), others, ["listing_id"]).where(
        F.col("other_popular") | (F.col("guest") < F.col("other_guest")))
    # Nearly all pairs meet once, so adding up before they move would only take memory.
    pairs = met.select(
        F.least("guest", "other_guest").alias("guest_a"), F.greatest("guest", "other_guest").alias("guest_b"),
        F.size(F.array_intersect("most_popular", "other_most_popular")).alias("popular"),
        (F.col("listings") + F.col("other_listings")).alias("listings")).repartition("guest_a", "guest_b")
    shared = pairs.groupBy("guest_a", "guest_b").agg(
        (F.count(F.lit(1)) + F.max("popular")).alias("shared_listings"), F.max("listings").alias("listings"))
    return shared.where(F.col("shared_listings") >= least_shared).select(
        "guest_a", "guest_b", "shared_listings",
        (F.col("shared_listings") / (F.col("listings") - F.col("shared_listings"))).alias("overlap"))


# Reference SQL (DuckDB) used by the tests; it compares all guests of every listing.
REVIEW_RINGS_SQL = (
    "WITH visits AS (SELECT DISTINCT reviewer_id AS guest, listing_id FROM reviews WHERE reviewer_id IS NOT NULL AND "
    "listing_id IS NOT NULL), sizes AS (SELECT guest, count(*) AS n FROM visits GROUP BY guest), "
    "pairs AS (SELECT a.guest AS guest_a, b.guest AS guest_b, count(*) AS shared FROM visits a JOIN visits b "
    f"ON a.listing_id = b.listing_id AND a.guest < b.guest GROUP BY ALL HAVING count(*) >= {SHARED_LISTINGS}) "
    "SELECT guest_a, guest_b, shared AS shared_listings, shared / (a.n + b.n - shared) AS overlap "
    "FROM pairs JOIN sizes a ON a.guest = guest_a JOIN sizes b ON b.guest = guest_b"
)
