"""Plan shape of the queries, and validation of request batches."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from lodgelens import queries as Q
from lodgelens.plans import requests as P

PLANNED = [
    "prepare_listings", "listing_cast_failures", "orphan_listing_references", "distinct_counts",
    "approx_distinct_counts", "numeric_summary", "market_summary_by_city", "host_summary", "top_hosts_by_income",
    "listing_income", "guest_bookings_by_city", "top_guests_by_spend", "assign_neighbourhoods",
    "assign_neighbourhoods_full_geometry", "neighbourhood_evaluation", "neighbourhood_amenities",
    "term_frequencies", "document_frequencies", "listing_keywords", "neighbourhood_keywords",
    "neighbourhood_keywords_first", "listings_within_radius", "comparable_listings", "amenity_overlap",
    "alternative_listings", "alternatives_for_all_listings", "nearby_listing_pairs",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_rows_or_cartesian_products(spark, tables, name):
    text = plan_text(getattr(Q, name)(spark, tables))
    assert not [node for node in FORBIDDEN if node in text]


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan_text(Q.estimated_spend(spark, tables))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "description" not in read_schema and "reviews_per_month" in read_schema and "price" in read_schema


def test_date_filter_reaches_the_scan(spark, tables):
    text = plan_text(Q.filter_calendar(spark, tables))
    assert "PushedFilters" in text and "EqualTo(date" in text


def test_spatial_join_keeps_listings_in_place(spark, tables):
    text = plan_text(Q.assign_neighbourhoods(spark, tables))
    assert "BroadcastHashJoin" in text


def requests_frame(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, listing_id string, date string, "
                                       "price_sensitivity string, radius string, n string")


def test_alternative_request_validation(spark):
    listings = spark.createDataFrame([(41573,), (7,)], "id bigint")
    reqs = requests_frame(spark, [
        (1, "41573", "2016-12-15", "30", "10", "20"),
        (2, "41573", "2016-12-15", "12.5", "0.5", "0"),
        (3, "41573", "2016-12-15", "30", "abc", "5"),
        (4, "41573", "15/12/2016", "30", "10", "5"),
        (5, "99", "2016-12-15", "30", "10", "5"),
        (6, "041573", "2016-12-15", "30", "10", "5"),
        (7, "7", "2016-02-30", "-20", "-1", "1"),
        (8, "7", "2016-12-15", "-20", "-1", ""),
    ])
    got = {r.request_id: r.reason for r in P.validate_alternative_requests(reqs, listings).collect()}
    assert got[1] is None
    assert got[2] == "n is not an integer of at least 1"
    assert got[3] == "radius is not a number"
    assert got[4] == "date is not a YYYY-MM-DD date"
    assert got[5] == "unknown listing"
    assert got[6] == "listing_id is not a listing id"
    assert got[7] == "date is not a YYYY-MM-DD date"
    assert got[8] == "n is not an integer of at least 1"


def test_keyword_request_validation(spark):
    listings = spark.createDataFrame([(1, "a a b"), (2, "a c"), (3, "c d")], "id bigint, description string")
    assignments = spark.createDataFrame([(1, "Midtown"), (2, "Midtown"), (3, "")], "id bigint, neighbourhood string")
    reqs = spark.createDataFrame(
        [(1, "-l", "1"), (2, "-n", "Midtown"), (3, "-n", "midtown"), (4, "-L", "1"), (5, "-x", "1"),
         (6, "-l", "01"), (7, "-n", ""), (8, "-l", "1")],
        "request_id bigint, category string, target string")
    answers, rejected = P.answer_keyword_requests(listings, assignments, reqs)
    reasons = dict(rejected.collect())
    assert reasons == {3: "unknown neighbourhood", 4: "unknown category", 5: "unknown category",
                       6: "unknown listing", 7: "unknown neighbourhood"}
    per_request = {r.request_id: r.n for r in answers.groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    assert per_request == {1: 2, 2: 3, 8: 2}
    top = answers.where("request_id = 2 AND rank = 1").first()
    assert top.term == "a"


@pytest.mark.parametrize("name", ["market_summary_by_city", "host_income_by_city", "listing_keywords",
                                  "assign_neighbourhoods_full_geometry", "nearby_listing_pairs"])
def test_repartitioning_changes_nothing(spark, odd_tables, name, monkeypatch):
    def rows(df):
        # Sums of doubles depend on the order of addition; compare them to 12 digits.
        def norm(v):
            return float(f"{v:.12g}") if isinstance(v, float) else v
        return sorted((tuple((v is None, repr(norm(v))) for v in r) for r in df.collect()))

    baseline = rows(getattr(Q, name)(spark, odd_tables))
    original = Q._raw

    def scattered(session, tables, table):
        return original(session, tables, table).repartition(7)

    monkeypatch.setattr(Q, "_raw", scattered)
    assert rows(getattr(Q, name)(spark, odd_tables)) == baseline
