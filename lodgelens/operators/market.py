"""Profiling, market statistics per city and host statistics.

All operators take the typed listings of ``prepare_listings``.  Each is one
aggregation plan: several statistics share one scan, and per-group work is
combined map-side before the shuffle, so a city or host holding a large share
of the rows does not make one task hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.prepare import WITH_PREPARED

# The sixteen columns the profile covers, in name order.
PROFILE_COLUMNS = (
    "amenities", "city", "country", "host_id", "host_listings_count", "host_name", "id", "latitude",
    "longitude", "number_of_reviews", "price", "reviews_per_month", "room_type", "state", "street", "zipcode",
)
# Listing characteristics summarised by min, max and mean.
SUMMARY_COLUMNS = ("number_of_reviews", "accommodates", "minimum_nights", "price")
# Share of stays that get a review, and nights per stay: the yearly
# estimates scale monthly review rates by 12 / REVIEW_RATE * NIGHTS_PER_STAY.
REVIEW_RATE = 0.7
NIGHTS_PER_STAY = 3


def _unpivot_structs(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*structs)))


def distinct_counts(listings: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Exact number of distinct non-null values per column, one row each.

    All counts come from one aggregation (Catalyst expands the distinct
    aggregates into a single shuffle) instead of one job per column.
    """
    totals = listings.agg(*[F.count_distinct(c).alias(c) for c in columns])
    return _unpivot_structs(totals, [
        F.struct(F.lit(c).alias("column"), F.col(c).alias("distinct_values")) for c in sorted(columns)
    ])


def approx_distinct_counts(
    listings: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values per column.

    Fixed memory per column and no shuffle of the values themselves, so the
    cost stays flat on very large tables.  ``rsd`` 0.01 keeps the error far
    inside 5 %; small cardinalities are counted exactly.
    """
    totals = listings.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    return _unpivot_structs(totals, [
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("distinct_estimate"))
        for c in sorted(columns)
    ])


def listings_per_city(listings: DataFrame) -> DataFrame:
    """Each city text with its number of listing rows."""
    return listings.groupBy("city").agg(F.count(F.lit(1)).alias("listings"))


def numeric_summary(listings: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Min, max and mean of each column over non-null values, as doubles."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.avg(v).alias(f"{c}__mean")]
    totals = listings.agg(*aggs)
    return _unpivot_structs(totals, [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
            F.col(f"{c}__mean").alias("mean"),
        )
        for c in columns
    ])


def nights_term(review_rate: float = REVIEW_RATE, stay: int = NIGHTS_PER_STAY) -> Column:
    """Estimated nights a year of one listing from its monthly review rate."""
    return F.col("reviews_per_month") * F.lit(12.0) / F.lit(review_rate) * F.lit(float(stay))


def spend_term(review_rate: float = REVIEW_RATE, stay: int = NIGHTS_PER_STAY) -> Column:
    """Estimated money spent a year on one listing."""
    return nights_term(review_rate, stay) * F.col("price")


def _known_city(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("city").isNotNull())


def avg_price_by_city(listings: DataFrame) -> DataFrame:
    """Mean nightly price per city text."""
    return _known_city(listings).groupBy("city").agg(F.avg("price").alias("avg_price"))


def avg_price_by_room_type(listings: DataFrame) -> DataFrame:
    """Mean nightly price per city and room type."""
    return _known_city(listings).groupBy("city", "room_type").agg(F.avg("price").alias("avg_price"))


def avg_reviews_per_month(listings: DataFrame) -> DataFrame:
    """Mean monthly review rate per city; missing rates are skipped."""
    return _known_city(listings).groupBy("city").agg(
        F.avg("reviews_per_month").alias("avg_reviews_per_month")
    )


def estimated_nights(listings: DataFrame, review_rate: float = REVIEW_RATE, stay: int = NIGHTS_PER_STAY) -> DataFrame:
    """Nights booked a year per city: sum of rate x 12 / review_rate x stay."""
    return listings.groupBy("city").agg(F.sum(nights_term(review_rate, stay)).alias("nights_per_year"))


def estimated_spend(listings: DataFrame, review_rate: float = REVIEW_RATE, stay: int = NIGHTS_PER_STAY) -> DataFrame:
    """Money spent a year per city: the nights estimate times the price."""
    return listings.groupBy("city").agg(F.sum(spend_term(review_rate, stay)).alias("spend_per_year"))


def market_summary_by_city(
    listings: DataFrame, review_rate: float = REVIEW_RATE, stay: int = NIGHTS_PER_STAY
) -> DataFrame:
    """Count, mean price, mean review rate and yearly nights and spend per
    city, all from one aggregation."""
    return listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg("reviews_per_month").alias("avg_reviews_per_month"),
        F.sum(nights_term(review_rate, stay)).alias("nights_per_year"),
        F.sum(spend_term(review_rate, stay)).alias("spend_per_year"),
    )


def _per_host(listings: DataFrame) -> DataFrame:
    """One row per host_id group (null host_id is a group of its own):
    the sum of reported listing counts and the number of rows."""
    return listings.groupBy("host_id").agg(
        F.sum("host_listings_count").alias("reported"),
        F.count(F.lit(1)).alias("rows"),
    )


def avg_listings_per_host(listings: DataFrame, basis: str = "reported_sum") -> DataFrame:
    """Mean listings per host.

    ``reported_sum`` averages each host's sum of the reported counts (a host
    with k rows each reporting k adds k x k); ``rows`` counts listing rows.
    """
    if basis not in ("reported_sum", "rows"):
        raise ValueError(f"unknown basis {basis!r}")
    measure = "reported" if basis == "reported_sum" else "rows"
    return _per_host(listings).agg(F.avg(measure).cast("double").alias("avg_listings_per_host"))


def multi_listing_host_share(listings: DataFrame, basis: str = "reported_sum") -> DataFrame:
    """Hosts with more than one listing, distinct hosts, and the fraction.

    The null-host group counts in the numerator but not in ``hosts``.
    """
    if basis not in ("reported_sum", "rows"):
        raise ValueError(f"unknown basis {basis!r}")
    measure = "reported" if basis == "reported_sum" else "rows"
    per_host = _per_host(listings)
    return per_host.agg(
        F.count_if(F.col(measure) > 1).alias("multi_listing_hosts"),
        F.count("host_id").alias("hosts"),
    ).select(
        "multi_listing_hosts", "hosts",
        F.try_divide(F.col("multi_listing_hosts").cast("double"), F.col("hosts")).alias("share"),
    )


def host_summary(listings: DataFrame) -> DataFrame:
    """All host statistics in one row, from a single per-host aggregation."""
    per_host = _per_host(listings)
    return per_host.agg(
        F.avg("reported").cast("double").alias("avg_listings_per_host"),
        F.avg("rows").cast("double").alias("avg_rows_per_host"),
        F.count_if(F.col("reported") > 1).alias("multi_listing_hosts"),
        F.count("host_id").alias("hosts"),
    ).select(
        "avg_listings_per_host", "avg_rows_per_host", "multi_listing_hosts", "hosts",
        F.try_divide(F.col("multi_listing_hosts").cast("double"), F.col("hosts")).alias("share"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the operators above.

_NIGHTS_SQL = "reviews_per_month * 12.0::DOUBLE / 0.7::DOUBLE * 3.0::DOUBLE"

DISTINCT_COUNTS_SQL = WITH_PREPARED + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(DISTINCT {c}) AS distinct_values FROM prepared" for c in PROFILE_COLUMNS
)
LISTINGS_PER_CITY_SQL = "SELECT city, count(*) AS listings FROM listings GROUP BY city"
NUMERIC_SUMMARY_SQL = WITH_PREPARED + " UNION ALL ".join(
    f"SELECT '{c}' AS column, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c})::DOUBLE AS mean "
    "FROM prepared" for c in SUMMARY_COLUMNS
)
AVG_PRICE_BY_CITY_SQL = WITH_PREPARED + (
    "SELECT city, avg(price) AS avg_price FROM prepared WHERE city IS NOT NULL GROUP BY city"
)
AVG_PRICE_BY_ROOM_TYPE_SQL = WITH_PREPARED + (
    "SELECT city, room_type, avg(price) AS avg_price FROM prepared WHERE city IS NOT NULL GROUP BY city, room_type"
)
AVG_REVIEWS_PER_MONTH_SQL = WITH_PREPARED + (
    "SELECT city, avg(reviews_per_month) AS avg_reviews_per_month FROM prepared "
    "WHERE city IS NOT NULL GROUP BY city"
)
ESTIMATED_NIGHTS_SQL = WITH_PREPARED + (
    f"SELECT city, sum({_NIGHTS_SQL}) AS nights_per_year FROM prepared GROUP BY city"
)
ESTIMATED_SPEND_SQL = WITH_PREPARED + (
    f"SELECT city, sum({_NIGHTS_SQL} * price) AS spend_per_year FROM prepared GROUP BY city"
)
MARKET_SUMMARY_BY_CITY_SQL = WITH_PREPARED + (
    "SELECT city, count(*) AS listings, avg(price) AS avg_price, avg(reviews_per_month) AS avg_reviews_per_month, "
    f"sum({_NIGHTS_SQL}) AS nights_per_year, sum({_NIGHTS_SQL} * price) AS spend_per_year "
    "FROM prepared GROUP BY city"
)
_PER_HOST_SQL = (
    ", per_host AS (SELECT host_id, sum(host_listings_count) AS reported, count(*) AS rows "
    "FROM prepared GROUP BY host_id) "
)
AVG_LISTINGS_PER_HOST_SQL = WITH_PREPARED + _PER_HOST_SQL + (
    "SELECT avg(reported)::DOUBLE AS avg_listings_per_host FROM per_host"
)
AVG_LISTINGS_PER_HOST_BY_ROWS_SQL = WITH_PREPARED + _PER_HOST_SQL + (
    "SELECT avg(rows)::DOUBLE AS avg_listings_per_host FROM per_host"
)
MULTI_LISTING_HOST_SHARE_SQL = WITH_PREPARED + _PER_HOST_SQL + (
    "SELECT count(*) FILTER (WHERE reported > 1) AS multi_listing_hosts, count(host_id) AS hosts, "
    "CASE WHEN count(host_id) > 0 THEN (count(*) FILTER (WHERE reported > 1))::DOUBLE / count(host_id) END "
    "AS share FROM per_host"
)
HOST_SUMMARY_SQL = WITH_PREPARED + _PER_HOST_SQL + (
    "SELECT avg(reported)::DOUBLE AS avg_listings_per_host, avg(rows)::DOUBLE AS avg_rows_per_host, "
    "count(*) FILTER (WHERE reported > 1) AS multi_listing_hosts, count(host_id) AS hosts, "
    "CASE WHEN count(host_id) > 0 THEN (count(*) FILTER (WHERE reported > 1))::DOUBLE / count(host_id) END "
    "AS share FROM per_host"
)
