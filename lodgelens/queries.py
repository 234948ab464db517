"""Named queries over a folder of rental tables.

Each function takes a session and the folder holding the tables
(``listings.parquet``, ``calendar.parquet``, ...) and returns a DataFrame.
Most are lazy; jobs that publish files, maintain streaming state or write
the report run when called and return what they wrote.  Search parameters
(anchor listing, stay date, price sensitivity, radius, number of results)
have the defaults below and are parameters of the underlying operators.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import (
    availability, forecast, guests, history, keywords, loyalty, market, neighbourhoods, prepare, price_effects, pricing, rankings,
    recommend, relisted, suggestions,
)
from lodgelens.plans import exports, requests, warehouse
from lodgelens.plans.report import rental_report as _report
from lodgelens.session import work_dir
from lodgelens.streaming import incremental
from lodgelens.sources.tables import read_table

# Default parameters of the recommendation and keyword queries.
ANCHOR_ID = 41573
STAY_DATE = "2016-12-15"
PRICE_SENSITIVITY_PCT = 30.0
RADIUS_KM = 10.0
RESULTS = 20
PAIR_RADIUS_KM = 1.0
# The month after the last reviews.
MONTH_TO_COME = dt.date(2016, 12, 1)

# Reference SQL (DuckDB) of the recommendation queries at the defaults above.
LISTINGS_WITHIN_RADIUS_SQL = recommend.listings_within_radius_sql(ANCHOR_ID, RADIUS_KM)
COMPARABLE_LISTINGS_SQL = recommend.comparable_listings_sql(ANCHOR_ID, STAY_DATE, PRICE_SENSITIVITY_PCT)
AMENITY_OVERLAP_SQL = recommend.amenity_overlap_sql(ANCHOR_ID)
ALTERNATIVE_LISTINGS_SQL = recommend.alternative_listings_sql(
    ANCHOR_ID, STAY_DATE, PRICE_SENSITIVITY_PCT, RADIUS_KM, RESULTS)
ALTERNATIVES_FOR_ALL_LISTINGS_SQL = recommend.alternative_listings_sql(
    None, STAY_DATE, PRICE_SENSITIVITY_PCT, RADIUS_KM, RESULTS)
NEARBY_LISTING_PAIRS_SQL = recommend.nearby_listing_pairs_sql(PAIR_RADIUS_KM)


def _raw(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _listings(spark: SparkSession, tables: str) -> DataFrame:
    return prepare.prepare_listings(_raw(spark, tables, "listings"))


# -- cleaning and validation ------------------------------------------------

def prepare_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Typed listings table every listing query starts from."""
    return _listings(spark, tables)


def normalize_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Listing descriptions normalised for keyword work."""
    return prepare.normalize_descriptions(_raw(spark, tables, "listings"))


def normalize_amenities(spark: SparkSession, tables: str) -> DataFrame:
    """Listing amenities as comparable lower-case token lists."""
    return prepare.normalize_amenities(_raw(spark, tables, "listings"))


def filter_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar days open on the default stay date."""
    return prepare.filter_calendar(_raw(spark, tables, "calendar"), "t", STAY_DATE)


def reviews_as_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Every review row as one booking by its guest."""
    return prepare.reviews_as_bookings(_raw(spark, tables, "reviews"))


def listing_cast_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Blank and unreadable values per numeric listing field."""
    return prepare.listing_cast_failures(_raw(spark, tables, "listings"))


def orphan_listing_references(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar, review and truth rows pointing at unknown listings."""
    return prepare.orphan_listing_references(
        _raw(spark, tables, "listings"), _raw(spark, tables, "calendar"),
        _raw(spark, tables, "reviews"), _raw(spark, tables, "neighbourhood_truth"),
    )


def relisted_properties(spark: SparkSession, tables: str) -> DataFrame:
    """One id for every property, also if it was offered under several listing ids."""
    return relisted.relisted_properties(_raw(spark, tables, "listing_scrapes"))


def price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Listing ids whose copies carry different prices."""
    return prepare.price_changes(_listings(spark, tables))


def calendar_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Listing days whose calendar rows disagree."""
    return prepare.calendar_conflicts(_raw(spark, tables, "calendar"))


def listing_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The current listings table, from the latest copy of every listing."""
    return history.listing_snapshot(_raw(spark, tables, "listing_scrapes"))


def listing_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every listing's prices over time, as periods."""
    return history.price_history(_raw(spark, tables, "listing_scrapes"))


def bookable_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Periods of open days that are long enough for each listing's minimum stay."""
    return availability.bookable_periods(_listings(spark, tables), _raw(spark, tables, "calendar"))


def price_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """A nightly price for every listing, learned from the others."""
    return pricing.suggest_prices(_listings(spark, tables))


# -- profile and market ------------------------------------------------------

def distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct values of the sixteen profile columns."""
    return market.distinct_counts(_listings(spark, tables))


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct values of the sixteen profile columns."""
    return market.approx_distinct_counts(_listings(spark, tables))


def listings_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Listing rows per city text."""
    return market.listings_per_city(_raw(spark, tables, "listings"))


def numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Min, max and mean of reviews, guests, minimum nights and price."""
    return market.numeric_summary(_listings(spark, tables))


def avg_price_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Mean nightly price per city."""
    return market.avg_price_by_city(_listings(spark, tables))


def avg_price_by_room_type(spark: SparkSession, tables: str) -> DataFrame:
    """Mean nightly price per city and room type."""
    return market.avg_price_by_room_type(_listings(spark, tables))


def avg_reviews_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Mean monthly review rate per city."""
    return market.avg_reviews_per_month(_listings(spark, tables))


def estimated_nights(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated nights booked per year per city."""
    return market.estimated_nights(_listings(spark, tables))


def estimated_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated yearly spend on stays per city."""
    return market.estimated_spend(_listings(spark, tables))


def market_summary_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per-city market table."""
    return market.market_summary_by_city(_listings(spark, tables))


def avg_listings_per_host(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of the per-host sums of reported listing counts."""
    return market.avg_listings_per_host(_listings(spark, tables))


def avg_listings_per_host_by_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Mean number of listing rows per host."""
    return market.avg_listings_per_host(_listings(spark, tables), basis="rows")


def multi_listing_host_share(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts with more than one listing and their share."""
    return market.multi_listing_host_share(_listings(spark, tables))


def host_summary(spark: SparkSession, tables: str) -> DataFrame:
    """All host statistics in one row."""
    return market.host_summary(_listings(spark, tables))


# -- rankings ------------------------------------------------------------------

def top_hosts_by_income(spark: SparkSession, tables: str) -> DataFrame:
    """Top three hosts by income per report city."""
    return rankings.top_hosts_by_income(_listings(spark, tables), _raw(spark, tables, "calendar"))


def host_income_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Full host income ranking per city text."""
    return rankings.host_income_by_city(_listings(spark, tables), _raw(spark, tables, "calendar"))


def listing_income(spark: SparkSession, tables: str) -> DataFrame:
    """Taken days and income per listing."""
    return rankings.listing_income(_listings(spark, tables), _raw(spark, tables, "calendar"))


def top_guests_by_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Top three guests by bookings per report city."""
    return rankings.top_guests_by_bookings(_listings(spark, tables), _raw(spark, tables, "reviews"))


def guest_bookings_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Full guest booking ranking per city text."""
    return rankings.guest_bookings_by_city(_listings(spark, tables), _raw(spark, tables, "reviews"))


def occupancy_by_city_and_day(spark: SparkSession, tables: str) -> DataFrame:
    """Taken and open calendar days and occupancy per city and day."""
    return rankings.occupancy_by_city_and_day(_listings(spark, tables), _raw(spark, tables, "calendar"))


def host_portfolio(spark: SparkSession, tables: str) -> DataFrame:
    """Listings, cities, mean price and income per host."""
    return rankings.host_portfolio(_listings(spark, tables), _raw(spark, tables, "calendar"))


def review_activity_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Bookings per city and month of the review date."""
    return rankings.review_activity_by_month(_listings(spark, tables), _raw(spark, tables, "reviews"))


def top_guests_by_spend(spark: SparkSession, tables: str) -> DataFrame:
    """The guest who spent the most over all cities."""
    return rankings.top_guests_by_spend(_listings(spark, tables), _raw(spark, tables, "reviews"))


def guest_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many of the guests of a year booked again in later years."""
    return loyalty.guest_retention(_raw(spark, tables, "reviews"))


def guest_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten listings for every guest that the guest hasn't booked yet."""
    return suggestions.recommend_to_guests(_listings(spark, tables), _raw(spark, tables, "reviews"))


def booking_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next month's bookings per neighbourhood, and what the last twelve months' forecasts were."""
    return forecast.forecast_bookings(
        _listings(spark, tables), _boundaries(spark, tables), _raw(spark, tables, "reviews"), MONTH_TO_COME)


def amenity_price_effects(spark: SparkSession, tables: str) -> DataFrame:
    """How much dearer each amenity makes a night, all else being equal."""
    return price_effects.amenity_price_effects(_listings(spark, tables))


def review_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of guests who reviewed at least three of the same listings."""
    return guests.review_rings(_raw(spark, tables, "reviews"))


def host_cancellations(spark: SparkSession, tables: str) -> DataFrame:
    """How often, and how late, each host cancelled on guests."""
    return loyalty.host_cancellations(_listings(spark, tables), _raw(spark, tables, "reviews"))


# -- neighbourhoods -------------------------------------------------------------

def _boundaries(spark: SparkSession, tables: str) -> DataFrame:
    """The neighbourhood boundaries table; operators read its GeoJSON
    coordinates directly."""
    return _raw(spark, tables, "neighbourhoods")


def assign_neighbourhoods(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbourhood of every listing row (first ring of first polygon)."""
    return neighbourhoods.assign_neighbourhoods(_listings(spark, tables), _boundaries(spark, tables))


def assign_neighbourhoods_full_geometry(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbourhood of every listing row, honouring holes and all parts."""
    return neighbourhoods.assign_neighbourhoods(
        _listings(spark, tables), _boundaries(spark, tables), full_geometry=True
    )


def avg_price_by_neighbourhood(spark: SparkSession, tables: str) -> DataFrame:
    """Listing count and mean price per neighbourhood and city."""
    return neighbourhoods.avg_price_by_neighbourhood(_listings(spark, tables), _boundaries(spark, tables))


def neighbourhood_market_report(spark: SparkSession, tables: str) -> DataFrame:
    """Listings, hosts, prices, occupancy, income and bookings per neighbourhood."""
    return neighbourhoods.market_report(
        _listings(spark, tables), _raw(spark, tables, "calendar"), _raw(spark, tables, "reviews"), _boundaries(spark, tables))


def neighbourhood_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Computed Seattle neighbourhoods against the truth labels."""
    return neighbourhoods.neighbourhood_evaluation(
        _listings(spark, tables), _boundaries(spark, tables), _raw(spark, tables, "neighbourhood_truth")
    )


def neighbourhood_amenities(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct amenities per neighbourhood and city."""
    listings = _listings(spark, tables)
    assignments = neighbourhoods.assign_neighbourhoods(listings, _boundaries(spark, tables))
    return neighbourhoods.amenities_by_neighbourhood(listings, assignments)


def price_map_points(spark: SparkSession, tables: str) -> DataFrame:
    """Coordinates and price of New York listings."""
    return neighbourhoods.price_map_points(_listings(spark, tables))


# -- keywords -------------------------------------------------------------------

def term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Term counts and frequencies of every listing description."""
    return keywords.term_frequencies(keywords.documents(_listings(spark, tables)))


def document_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Listings containing each description word, and its inverse frequency."""
    return keywords.document_frequencies(_listings(spark, tables))


def listing_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Top 100 TF-IDF terms of every listing."""
    return keywords.listing_keywords(_listings(spark, tables))


def neighbourhood_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Top 100 TF-IDF terms of every neighbourhood, pooling its listings."""
    listings = _listings(spark, tables)
    assignments = neighbourhoods.assign_neighbourhoods(listings, _boundaries(spark, tables))
    return keywords.neighbourhood_keywords(listings, assignments)


def neighbourhood_keywords_first(spark: SparkSession, tables: str) -> DataFrame:
    """Top 100 TF-IDF terms of each neighbourhood's lowest listing id."""
    listings = _listings(spark, tables)
    assignments = neighbourhoods.assign_neighbourhoods(listings, _boundaries(spark, tables))
    return keywords.neighbourhood_keywords(listings, assignments, mode="first")


# -- recommendations --------------------------------------------------------------

def listings_within_radius(spark: SparkSession, tables: str) -> DataFrame:
    """Listing rows within the default radius of the default anchor."""
    return recommend.listings_within_radius(_listings(spark, tables), [ANCHOR_ID], RADIUS_KM)


def comparable_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Open, same-room-type, similarly priced listings for the default anchor."""
    return recommend.comparable_listings(
        _listings(spark, tables), _raw(spark, tables, "calendar"), [ANCHOR_ID], STAY_DATE, PRICE_SENSITIVITY_PCT
    )


def amenity_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Amenities every listing shares with the default anchor."""
    return recommend.amenity_overlap(_listings(spark, tables), ANCHOR_ID)


def alternative_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Up to twenty ranked alternatives for the default anchor and date."""
    return recommend.alternative_listings(
        _listings(spark, tables), _raw(spark, tables, "calendar"), [ANCHOR_ID],
        STAY_DATE, PRICE_SENSITIVITY_PCT, RADIUS_KM, RESULTS,
    )


def alternatives_for_all_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Up to twenty alternatives for every listing on the default date."""
    return recommend.alternatives_for_all_listings(
        _listings(spark, tables), _raw(spark, tables, "calendar"),
        STAY_DATE, PRICE_SENSITIVITY_PCT, RADIUS_KM, RESULTS,
    )


def nearby_listing_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of listings within one kilometre of each other."""
    return recommend.nearby_listing_pairs(_listings(spark, tables), PAIR_RADIUS_KM)


# -- request batches and published files ---------------------------------------------

def _published_root(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/published"


def alternative_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Answer the batch of recommendation requests; publish answers and
    rejected requests with their reasons."""
    answers, rejected = requests.answer_alternative_requests(
        _listings(spark, tables), _raw(spark, tables, "calendar"), _raw(spark, tables, "alternative_requests")
    )
    return exports.publish_request_answers(
        spark, answers, rejected, _published_root(spark), "alternative_search_requests",
        exports.ALTERNATIVES_SCHEMA,
    )


def keyword_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Answer the batch of keyword requests; publish answers and rejected
    requests with their reasons."""
    listings = _listings(spark, tables)
    # Answers and rejections are written by two jobs that both need the
    # assignments; keep them for the length of this job only.
    assignments = neighbourhoods.assign_neighbourhoods(listings, _boundaries(spark, tables)).persist()
    try:
        answers, rejected = requests.answer_keyword_requests(
            listings, assignments, _raw(spark, tables, "keyword_requests")
        )
        return exports.publish_request_answers(
            spark, answers, rejected, _published_root(spark), "keyword_search_requests", exports.KEYWORDS_SCHEMA
        )
    finally:
        assignments.unpersist()


def export_neighbourhood_assignments(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the neighbourhood of every listing row."""
    return exports.export_neighbourhood_assignments(
        _listings(spark, tables), _boundaries(spark, tables), _published_root(spark)
    )


def export_neighbourhood_amenities(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the distinct amenities per neighbourhood and city."""
    return exports.export_neighbourhood_amenities(
        _listings(spark, tables), _boundaries(spark, tables), _published_root(spark)
    )


def export_price_map(spark: SparkSession, tables: str) -> DataFrame:
    """Publish coordinates and prices of New York listings."""
    return exports.export_price_map(_listings(spark, tables), _published_root(spark))


def load_rental_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Publish linked tables of listings, calendar days and reviews; return what
    became of every input row."""
    return warehouse.load_warehouse(
        _raw(spark, tables, "listing_scrapes"), _raw(spark, tables, "calendar"), _raw(spark, tables, "reviews"),
        _published_root(spark))


# -- streaming ---------------------------------------------------------------------

# Version of the streaming state layout; a new layout starts from new folders.
STATE_FORMAT = "state-v1"

def stream_folders(spark: SparkSession, tables: str, job: str) -> tuple[str, str]:
    """State and checkpoint folders of a streaming job over one table folder;
    the same folder resumes where the last run stopped.  Other jobs read the
    current result with ``incremental.current_result(spark, state)``."""
    key = hashlib.sha1(tables.rstrip("/").encode("utf-8")).hexdigest()[:16]
    base = f"{work_dir(spark)}/streaming/{job}/{STATE_FORMAT}/{key}"
    return f"{base}/state", f"{base}/checkpoint"


def streaming_market_summary_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per-city market summary kept current as listing rows arrive."""
    state, checkpoint = stream_folders(spark, tables, "market_summary_by_city")
    incremental.maintain(incremental.table_stream(spark, tables, "listings"), incremental.market_partials,
                         state, checkpoint)
    incremental.compact_when_due(spark, state, incremental.MARKET_PARTIAL, ["city"])
    partials = incremental.committed_partials(spark, state, incremental.MARKET_PARTIAL)
    return incremental.publish_result(incremental.market_summary(partials), state)


def streaming_document_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Description-word document counts kept current as listing rows arrive."""
    state, checkpoint = stream_folders(spark, tables, "document_frequencies")
    incremental.maintain(incremental.table_stream(spark, tables, "listings"),
                         incremental.document_frequency_partials, state, checkpoint)
    incremental.compact_when_due(spark, state, incremental.DF_PARTIAL, ["term"])
    partials = incremental.committed_partials(spark, state, incremental.DF_PARTIAL)
    return incremental.publish_result(incremental.document_frequency_totals(partials), state)


def streaming_guest_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Per-city guest bookings kept current as review rows arrive."""
    state, checkpoint = stream_folders(spark, tables, "guest_bookings")
    incremental.maintain(incremental.table_stream(spark, tables, "reviews"),
                         incremental.guest_booking_partials(_listings(spark, tables)), state, checkpoint)
    incremental.compact_when_due(spark, state, incremental.GUEST_PARTIAL, ["city", "reviewer_id", "reviewer_name"])
    partials = incremental.committed_partials(spark, state, incremental.GUEST_PARTIAL)
    return incremental.publish_result(incremental.guest_booking_totals(partials), state)


def streaming_host_income(spark: SparkSession, tables: str) -> DataFrame:
    """Per-city host income kept current as calendar rows arrive."""
    state, checkpoint = stream_folders(spark, tables, "host_income")
    incremental.maintain(incremental.table_stream(spark, tables, "calendar"),
                         incremental.host_income_partials(_listings(spark, tables)), state, checkpoint)
    incremental.compact_when_due(spark, state, incremental.HOST_PARTIAL, ["city", "host_id", "host_name"])
    partials = incremental.committed_partials(spark, state, incremental.HOST_PARTIAL)
    return incremental.publish_result(incremental.host_income_totals(partials), state)


def streaming_listing_income(spark: SparkSession, tables: str) -> DataFrame:
    """Per-listing taken days and income kept current as calendar rows arrive."""
    state, checkpoint = stream_folders(spark, tables, "listing_income")
    incremental.maintain(incremental.table_stream(spark, tables, "calendar"), incremental.taken_day_partials,
                         state, checkpoint)
    incremental.compact_when_due(spark, state, incremental.TAKEN_PARTIAL, ["listing_id"])
    partials = incremental.committed_partials(spark, state, incremental.TAKEN_PARTIAL)
    return incremental.publish_result(incremental.listing_income_totals(partials, _listings(spark, tables)), state)


# -- the whole report -------------------------------------------------------------------

def rental_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run every report section into a new run folder; one row per section."""
    return _report(
        spark, _raw(spark, tables, "listings"), _raw(spark, tables, "calendar"), _raw(spark, tables, "reviews"),
        _boundaries(spark, tables), _raw(spark, tables, "neighbourhood_truth"), f"{work_dir(spark)}/reports",
    )
