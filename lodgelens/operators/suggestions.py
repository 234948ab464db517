"""Listings for guests who haven't booked them yet, learned from all bookings.

Two listings go together if guests who book one book the other next more often
than their popularity explains.  A guest's score for a listing is the logarithm
of its guests, plus what the guest's own listings say for it: the logarithm of
how many times more often than expected the two were booked in turn, held back
where there are few such guests.  Without such evidence, the most popular
listings win.

Each booking is paired with the guest's next NEXT_BOOKINGS ones, so a very
active guest adds pairs in proportion to their bookings.  Bookings of a very
popular listing are spread over several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.ranking import ranked
from lodgelens.functions.skew import join_spreading_hot_keys
from lodgelens.session import saved

NEXT_BOOKINGS = 10
# Listings that speak for another one need so many guests in common, and each listing speaks for so many.
LEAST_GUESTS = 2
RELATED_LISTINGS = 20
# Guests in common that expected and seen numbers are filled up with.
DOUBT = 10.0
# Scores that one task adds up at most; they are held in memory.
SCORES_PER_TASK = 4_000_000


def related_listings(booked: DataFrame, popular: DataFrame) -> DataFrame:
    """``listing_id``, ``candidate``, ``guests_log`` and ``evidence`` for the
    listings that go together.  ``booked`` has one row for each guest and
    listing, with the ``first_date``; ``popular`` has each listing's ``guests``."""
    then = Window.partitionBy("guest_id").orderBy("first_date", "listing_id").rowsBetween(1, NEXT_BOOKINGS)
    pairs = booked.select("listing_id", F.collect_list("listing_id").over(then).alias("others")).select(
        "listing_id", F.explode("others").alias("other"))
    shared = saved(pairs.groupBy(F.least("listing_id", "other").alias("a"), F.greatest("listing_id", "other").alias("b")).agg(
        F.count(F.lit(1)).alias("shared")), "listings-booked-in-turn")
    pairs_seen = float(shared.agg(F.sum("shared")).first()[0] or 0)
    bookings = float(popular.agg(F.sum("guests")).first()[0] or 1)
    often = shared.where(F.col("shared") >= LEAST_GUESTS)
    both = often.select(F.col("a").alias("listing_id"), F.col("b").alias("candidate"), "shared").union(
        often.select("b", "a", "shared"))
    sized = both.join(popular, "listing_id").join(
        popular.select(F.col("listing_id").alias("candidate"), F.col("guests").alias("candidate_guests")), "candidate")
    expected = 2 * pairs_seen * (F.col("guests") / bookings) * (F.col("candidate_guests") / bookings)
    evidence = F.ln((F.col("shared") + DOUBT) / (expected + DOUBT))
    scored = sized.select("listing_id", "candidate", F.ln("candidate_guests").alias("guests_log"), evidence.alias("evidence"))
    return ranked(scored.where("evidence > 0"), ["listing_id"],
                  [F.desc(F.col("guests_log") + F.col("evidence")), F.col("candidate")], RELATED_LISTINGS).drop("rank")


def recommend_to_guests(listings: DataFrame, reviews: DataFrame, results: int = 10) -> DataFrame:
    """``guest_id``, ``rank`` (from 1), ``listing_id`` and ``score``: the
    ``results`` best listings that each guest of ``reviews`` hasn't booked.

    A review is a booking.  Only listings of the listings table that somebody
    has booked are recommended; a guest gets fewer only if there are no more.
    Repeated rows change nothing, and ties go to the lower listing id.
    """
    known = listings.select(F.col("id").alias("listing_id")).distinct()
    guests = reviews.where(F.col("reviewer_id").isNotNull()).groupBy(F.col("reviewer_id").alias("guest_id"), "listing_id").agg(
        F.min("date").alias("first_date"))
    all_booked = saved(guests, "guest-listings")
    booked = saved(join_spreading_hot_keys(all_booked, known, "listing_id"), "known-bookings")
    popular = saved(booked.groupBy("listing_id").agg(F.count(F.lit(1)).alias("guests")), "popular-listings")
    spoken = join_spreading_hot_keys(booked.select("guest_id", "listing_id"), related_listings(booked, popular), "listing_id").select(
        "guest_id", F.col("candidate").alias("listing_id"), "guests_log", "evidence", F.lit(0).alias("has"))
    # Of the listings with most guests, so many that enough are left without the guest's own.
    sizes = all_booked.groupBy("guest_id").agg(F.count(F.lit(1)).alias("own"))
    largest, bookings, guests_seen = sizes.agg(F.max("own"), F.sum("own"), F.count(F.lit(1))).first()
    most = (largest or 0) + results
    top = popular.orderBy(F.desc("guests"), "listing_id").limit(most).withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("guests"), "listing_id")))
    places = sizes.select("guest_id", F.explode(F.sequence(F.lit(1), (F.col("own") + results).cast("int"))).alias("place"))
    # ``most`` rows: as many as one guest can have booked.
    common = places.join(F.broadcast(top), "place").select(
        "guest_id", "listing_id", F.ln("guests").alias("guests_log"), F.lit(0.0).alias("evidence"), F.lit(0).alias("has"))
    own = booked.select("guest_id", "listing_id", F.lit(0.0).alias("guests_log"), F.lit(0.0).alias("evidence"), F.lit(1).alias("has"))
    # A booking brings many scores, so tasks are counted by scores and not by what they read.
    scores = (bookings or 0) * (RELATED_LISTINGS + 2) + guests_seen * results
    tasks = max(math.ceil(scores / SCORES_PER_TASK), booked.sparkSession.sparkContext.defaultParallelism)
    scored = spoken.union(common).union(own).repartition(tasks, "guest_id", "listing_id").groupBy("guest_id", "listing_id").agg(
        F.max("has").alias("has"), (F.max("guests_log") + F.sum("evidence")).alias("score")).where("has = 0")
    return ranked(scored, ["guest_id"], [F.desc("score"), F.col("listing_id")], results).select(
        "guest_id", "rank", "listing_id", "score")
