"""Queries without reference SQL, checked against brute-force versions on
the sf0.01 tables: approximate counts, request batches and the report."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgelens import queries as Q
from lodgelens.operators import keywords, neighbourhoods, recommend
from lodgelens.plans import requests as P


def test_approx_distinct_counts_within_five_percent(spark, tables):
    exact = dict(Q.distinct_counts(spark, tables).collect())
    approx = dict(Q.approx_distinct_counts(spark, tables).collect())
    assert exact.keys() == approx.keys()
    for column, count in exact.items():
        assert abs(approx[column] - count) <= 0.05 * count, column


def test_alternative_batch_equals_requests_one_by_one(spark, tables):
    listings = Q._listings(spark, tables)
    calendar = Q._raw(spark, tables, "calendar")
    raw = Q._raw(spark, tables, "alternative_requests")
    answers, rejected = P.answer_alternative_requests(listings, calendar, raw)
    got = {(r.request_id, r.rank): (r.listing_id, r.number_of_common_amenities, r.price) for r in answers.collect()}
    valid = P.validate_alternative_requests(raw, listings).where(F.col("reason").isNull()).collect()
    want = {}
    for r in valid:
        one = recommend.alternative_listings(listings, calendar, [r.anchor_id], str(r.stay), r.price_pct,
                                             r.radius_km, r.results)
        for a in one.collect():
            want[(r.request_id, a.rank)] = (a.listing_id, a.number_of_common_amenities, a.price)
    assert got == want
    rejected_ids = {r.request_id for r in rejected.collect()}
    assert rejected_ids.isdisjoint({r.request_id for r in valid})
    assert len(rejected_ids) + len(valid) == raw.count()


def test_keyword_batch_equals_direct_keywords(spark, tables):
    listings = Q._listings(spark, tables)
    assignments = neighbourhoods.assign_neighbourhoods(listings, Q._raw(spark, tables, "neighbourhoods"))
    raw = Q._raw(spark, tables, "keyword_requests")
    answers, rejected = P.answer_keyword_requests(listings, assignments, raw)
    by_id = {(r.id, r.rank): (r.term, r.tf_idf) for r in keywords.listing_keywords(listings).collect()}
    by_name = {(r.neighbourhood, r.rank): (r.term, r.tf_idf)
               for r in keywords.neighbourhood_keywords(listings, assignments).collect()}
    reasons = dict(rejected.collect())
    for req in raw.collect():
        rows = {r.rank: (r.term, r.tf_idf) for r in answers.where(F.col("request_id") == req.request_id).collect()}
        if req.request_id in reasons:
            assert rows == {}
        elif req.category == "-l":
            assert rows == {rank: v for (i, rank), v in by_id.items() if str(i) == req.target}
        else:
            assert rows == {rank: v for (n, rank), v in by_name.items() if n == req.target}


def test_report_sections_match_the_queries(spark, tables):
    sections = {r.section: r.rows for r in Q.rental_report(spark, tables).collect()}
    assert sections["listings"] == Q.prepare_listings(spark, tables).count()
    assert sections["assignments"] == sections["listings"]
    assert sections["market_summary_by_city"] == Q.market_summary_by_city(spark, tables).count()
    assert sections["top_hosts_by_income"] == Q.top_hosts_by_income(spark, tables).count()
    assert sections["neighbourhood_amenities"] == Q.neighbourhood_amenities(spark, tables).count()
    assert sections["price_map"] == Q.price_map_points(spark, tables).count()
    assert sections["neighbourhood_evaluation"] == 1
