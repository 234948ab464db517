"""Answering batches of recommendation and keyword requests.

Requests arrive as raw command-line style arguments, all text.  Every
request is validated with native expressions; valid ones are answered
together in one plan (not one job per request) and rejected ones are
returned with the reason, so a batch never fails on one bad line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import DECIMAL_TEXT, INTEGER_TEXT
from lodgelens.operators import keywords, recommend

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LISTING_FLAG = "-l"
NEIGHBOURHOOD_FLAG = "-n"


def _id_text(text: Column) -> Column:
    """The id a text names when it is exactly an id's decimal text, else null."""
    value = text.try_cast("bigint")
    return F.when(value.isNotNull() & (value.cast("string") == text), value)


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for failed, message in reversed(checks):
        reason = F.when(failed, F.lit(message)).otherwise(reason)
    return reason


# A greater number of wanted results means all there are.
MOST_RESULTS = 2**62


def validate_alternative_requests(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Requests with typed parameters and a ``reason`` (null when valid).

    Valid: listing_id is exactly the decimal text of an existing listing id,
    date is a real YYYY-MM-DD date, price_sensitivity and radius are decimal
    numbers (a sign allowed) and n is an integer of at least 1.
    """
    known = listings.select(F.col("id").alias("anchor_id"), F.lit(True).alias("known")).distinct()
    typed = requests.select(
        "request_id", "listing_id", "date", "price_sensitivity", "radius", "n",
        _id_text(F.col("listing_id")).alias("anchor_id"),
        F.when(F.col("date").rlike(DATE_TEXT), F.col("date").try_cast("date")).alias("stay"),
        F.when(F.col("price_sensitivity").rlike(DECIMAL_TEXT), F.col("price_sensitivity").try_cast("double"))
        .alias("price_pct"),
        F.when(F.col("radius").rlike(DECIMAL_TEXT), F.col("radius").try_cast("double")).alias("radius_km"),
        F.when(F.col("n").rlike(INTEGER_TEXT), F.least(
            F.col("n").try_cast("decimal(38,0)"), F.lit(MOST_RESULTS)).cast("bigint")).alias("results"),
    ).join(known, "anchor_id", "left")
    reason = _first_reason([
        (F.col("anchor_id").isNull(), "listing_id is not a listing id"),
        (F.col("known").isNull(), "unknown listing"),
        (F.col("stay").isNull(), "date is not a YYYY-MM-DD date"),
        (F.col("price_pct").isNull(), "price_sensitivity is not a number"),
        (F.col("radius_km").isNull(), "radius is not a number"),
        (F.col("results").isNull() | (F.col("results") < 1), "n is not an integer of at least 1"),
    ])
    return typed.withColumn("reason", reason).drop("known")


def answer_alternative_requests(
    listings: DataFrame, calendar: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(answers, rejected) for a batch of recommendation requests.

    answers: request_id, rank, listing_id, listing_name,
    number_of_common_amenities, distance, price.  rejected: request_id and
    reason.  Each valid request gets exactly the rows of its own
    alternative search; a date without open days or a negative radius
    simply gives none.
    """
    checked = validate_alternative_requests(requests, listings)
    valid = checked.where(F.col("reason").isNull()).select(
        F.col("request_id").alias("request_key"), "anchor_id", F.col("stay").alias("date"),
        "price_pct", "radius_km", F.col("results").alias("n"),
    )
    answers = recommend.alternatives(listings, calendar, valid).withColumnRenamed("request_key", "request_id")
    rejected = checked.where(F.col("reason").isNotNull()).select("request_id", "reason")
    return answers, rejected


def answer_keyword_requests(
    listings: DataFrame, assignments: DataFrame, requests: DataFrame, k: int = keywords.TOP_TERMS
) -> tuple[DataFrame, DataFrame]:
    """(answers, rejected) for a batch of keyword requests.

    '-l' needs the exact decimal text of an existing listing id and gets
    that listing's top terms; '-n' needs a non-empty neighbourhood name
    (exact case and white space) and gets the neighbourhood's top terms.
    Terms are computed only for the requested listings and neighbourhoods.
    answers: request_id, rank, term, tf_idf; rejected: request_id, reason.
    """
    ids = listings.select("id").distinct()
    names = keywords.neighbourhood_members(assignments).select("neighbourhood").distinct()

    by_listing = requests.where(F.col("category") == LISTING_FLAG).select(
        "request_id", _id_text(F.col("target")).alias("id"))
    by_listing = by_listing.join(ids.withColumn("known", F.lit(True)).hint("merge"), "id", "left")
    by_name = requests.where(F.col("category") == NEIGHBOURHOOD_FLAG).select(
        "request_id", F.col("target").alias("neighbourhood"))
    by_name = by_name.join(names.withColumn("known", F.lit(True)), "neighbourhood", "left")

    good_ids = by_listing.where(F.col("known")).select("request_id", "id")
    good_names = by_name.where(F.col("known")).select("request_id", "neighbourhood")
    frequencies = keywords.saved_frequencies(listings)
    listing_terms = keywords.listing_keywords(listings, good_ids.select("id"), k, frequencies)
    name_terms = keywords.neighbourhood_keywords(
        listings, assignments, good_names.select("neighbourhood"), k, frequencies=frequencies)
    answers = (
        good_ids.join(listing_terms, "id").select("request_id", "rank", "term", "tf_idf")
        .unionByName(good_names.join(name_terms, "neighbourhood").select("request_id", "rank", "term", "tf_idf"))
    )
    rejected = (
        requests.where(~F.col("category").isin(LISTING_FLAG, NEIGHBOURHOOD_FLAG) | F.col("category").isNull())
        .select("request_id", F.lit("unknown category").alias("reason"))
        .unionByName(by_listing.where(F.col("known").isNull()).select(
            "request_id", F.lit("unknown listing").alias("reason")))
        .unionByName(by_name.where(F.col("known").isNull()).select(
            "request_id", F.lit("unknown neighbourhood").alias("reason")))
    )
    return answers, rejected
