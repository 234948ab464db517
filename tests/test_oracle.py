"""Every query with a reference SQL statement agrees with it on the sf0.01
tables and on the small table set with nulls and repeats."""

from __future__ import annotations

import pytest

from lodgelens import queries as Q
from lodgelens.operators import (
    availability, guests, history, keywords, loyalty, market, neighbourhoods, prepare, rankings, recommend,
)
from lodgelens.plans import warehouse

from tests.oracle import assert_same_rows

CASES = {
    "prepare_listings": (Q.prepare_listings, prepare.PREPARED_LISTINGS_SQL),
    "normalize_descriptions": (Q.normalize_descriptions, prepare.NORMALIZED_DESCRIPTIONS_SQL),
    "normalize_amenities": (Q.normalize_amenities, prepare.NORMALIZED_AMENITIES_SQL),
    "filter_calendar": (Q.filter_calendar, prepare.OPEN_CALENDAR_DAYS_SQL),
    "reviews_as_bookings": (Q.reviews_as_bookings, prepare.REVIEW_BOOKINGS_SQL),
    "listing_cast_failures": (Q.listing_cast_failures, prepare.LISTING_CAST_FAILURES_SQL),
    "orphan_listing_references": (Q.orphan_listing_references, prepare.ORPHAN_LISTING_REFERENCES_SQL),
    "price_changes": (Q.price_changes, prepare.PRICE_CHANGES_SQL),
    "calendar_conflicts": (Q.calendar_conflicts, prepare.CALENDAR_CONFLICTS_SQL),
    "listing_snapshot": (Q.listing_snapshot, history.LISTING_SNAPSHOT_SQL),
    "listing_price_history": (Q.listing_price_history, history.LISTING_PRICE_HISTORY_SQL),
    "bookable_periods": (Q.bookable_periods, availability.BOOKABLE_PERIODS_SQL),
    "guest_retention": (Q.guest_retention, loyalty.GUEST_RETENTION_SQL),
    "review_rings": (Q.review_rings, guests.REVIEW_RINGS_SQL),
    "load_rental_warehouse": (Q.load_rental_warehouse, warehouse.WAREHOUSE_OUTCOMES_SQL),
    "host_cancellations": (Q.host_cancellations, loyalty.HOST_CANCELLATIONS_SQL),
    "neighbourhood_market_report": (Q.neighbourhood_market_report, neighbourhoods.NEIGHBOURHOOD_MARKET_REPORT_SQL),
    "distinct_counts": (Q.distinct_counts, market.DISTINCT_COUNTS_SQL),
    "listings_per_city": (Q.listings_per_city, market.LISTINGS_PER_CITY_SQL),
    "numeric_summary": (Q.numeric_summary, market.NUMERIC_SUMMARY_SQL),
    "avg_price_by_city": (Q.avg_price_by_city, market.AVG_PRICE_BY_CITY_SQL),
    "avg_price_by_room_type": (Q.avg_price_by_room_type, market.AVG_PRICE_BY_ROOM_TYPE_SQL),
    "avg_reviews_per_month": (Q.avg_reviews_per_month, market.AVG_REVIEWS_PER_MONTH_SQL),
    "estimated_nights": (Q.estimated_nights, market.ESTIMATED_NIGHTS_SQL),
    "estimated_spend": (Q.estimated_spend, market.ESTIMATED_SPEND_SQL),
    "market_summary_by_city": (Q.market_summary_by_city, market.MARKET_SUMMARY_BY_CITY_SQL),
    "avg_listings_per_host": (Q.avg_listings_per_host, market.AVG_LISTINGS_PER_HOST_SQL),
    "avg_listings_per_host_by_rows": (Q.avg_listings_per_host_by_rows, market.AVG_LISTINGS_PER_HOST_BY_ROWS_SQL),
    "multi_listing_host_share": (Q.multi_listing_host_share, market.MULTI_LISTING_HOST_SHARE_SQL),
    "host_summary": (Q.host_summary, market.HOST_SUMMARY_SQL),
    "top_hosts_by_income": (Q.top_hosts_by_income, rankings.TOP_HOSTS_BY_INCOME_SQL),
    "host_income_by_city": (Q.host_income_by_city, rankings.HOST_INCOME_BY_CITY_SQL),
    "listing_income": (Q.listing_income, rankings.LISTING_INCOME_SQL),
    "top_guests_by_bookings": (Q.top_guests_by_bookings, rankings.TOP_GUESTS_BY_BOOKINGS_SQL),
    "guest_bookings_by_city": (Q.guest_bookings_by_city, rankings.GUEST_BOOKINGS_BY_CITY_SQL),
    "top_guests_by_spend": (Q.top_guests_by_spend, rankings.TOP_GUESTS_BY_SPEND_SQL),
    "occupancy_by_city_and_day": (Q.occupancy_by_city_and_day, rankings.OCCUPANCY_BY_CITY_AND_DAY_SQL),
    "host_portfolio": (Q.host_portfolio, rankings.HOST_PORTFOLIO_SQL),
    "review_activity_by_month": (Q.review_activity_by_month, rankings.REVIEW_ACTIVITY_BY_MONTH_SQL),
    "assign_neighbourhoods": (Q.assign_neighbourhoods, neighbourhoods.ASSIGN_NEIGHBOURHOODS_SQL),
    "assign_neighbourhoods_full_geometry": (
        Q.assign_neighbourhoods_full_geometry, neighbourhoods.ASSIGN_NEIGHBOURHOODS_FULL_GEOMETRY_SQL),
    "avg_price_by_neighbourhood": (Q.avg_price_by_neighbourhood, neighbourhoods.AVG_PRICE_BY_NEIGHBOURHOOD_SQL),
    "neighbourhood_evaluation": (Q.neighbourhood_evaluation, neighbourhoods.NEIGHBOURHOOD_EVALUATION_SQL),
    "neighbourhood_amenities": (Q.neighbourhood_amenities, neighbourhoods.NEIGHBOURHOOD_AMENITIES_SQL),
    "price_map_points": (Q.price_map_points, neighbourhoods.PRICE_MAP_SQL),
    "term_frequencies": (Q.term_frequencies, keywords.TERM_FREQUENCIES_SQL),
    "document_frequencies": (Q.document_frequencies, keywords.DOCUMENT_FREQUENCIES_SQL),
    "listing_keywords": (Q.listing_keywords, keywords.LISTING_KEYWORDS_SQL),
    "neighbourhood_keywords": (Q.neighbourhood_keywords, keywords.NEIGHBOURHOOD_KEYWORDS_SQL),
    "neighbourhood_keywords_first": (Q.neighbourhood_keywords_first, keywords.NEIGHBOURHOOD_KEYWORDS_FIRST_SQL),
    "listings_within_radius": (Q.listings_within_radius, recommend.listings_within_radius_sql(41573, 10.0)),
    "comparable_listings": (Q.comparable_listings, recommend.comparable_listings_sql(41573, "2016-12-15", 30.0)),
    "amenity_overlap": (Q.amenity_overlap, recommend.amenity_overlap_sql(41573)),
    "alternative_listings": (
        Q.alternative_listings, recommend.alternative_listings_sql(41573, "2016-12-15", 30.0, 10.0, 20)),
    "alternatives_for_all_listings": (
        Q.alternatives_for_all_listings, recommend.alternative_listings_sql(None, "2016-12-15", 30.0, 10.0, 20)),
    "nearby_listing_pairs": (Q.nearby_listing_pairs, recommend.nearby_listing_pairs_sql(1.0)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables), tables, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_tables), odd_tables, sql)
