"""Market, host and ranking operators on hand-built rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from lodgelens.functions.ranking import ranked, ranked_across_tasks
from lodgelens.operators import market, rankings

LISTING_SCHEMA = (
    "id bigint, city string, room_type string, host_id bigint, host_name string, host_listings_count double, "
    "price double, reviews_per_month double, zipcode int, number_of_reviews double, accommodates int, "
    "minimum_nights int"
)


def listings(spark, rows):
    full = []
    for r in rows:
        base = dict(id=1, city="Seattle", room_type="Private room", host_id=1, host_name="Ana",
                    host_listings_count=1.0, price=100.0, reviews_per_month=None, zipcode=None,
                    number_of_reviews=None, accommodates=None, minimum_nights=None)
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, LISTING_SCHEMA)


def test_estimates_example(spark):
    df = listings(spark, [dict(reviews_per_month=0.7, price=100.0), dict(reviews_per_month=None, price=50.0)])
    nights = market.estimated_nights(df).first().nights_per_year
    spend = market.estimated_spend(df).first().spend_per_year
    assert math.isclose(nights, 36.0) and math.isclose(spend, 3600.0)


def test_estimates_null_when_no_rate(spark):
    df = listings(spark, [dict(city="X", reviews_per_month=None)])
    row = market.market_summary_by_city(df).first()
    assert row.listings == 1 and row.nights_per_year is None and row.spend_per_year is None


def test_host_statistics_example(spark):
    df = listings(spark, [dict(id=i, host_id=1, host_listings_count=3.0) for i in range(3)] +
                  [dict(id=9, host_id=2, host_listings_count=1.0)])
    assert market.avg_listings_per_host(df).first()[0] == 5.0
    assert market.avg_listings_per_host(df, basis="rows").first()[0] == 2.0
    share = market.multi_listing_host_share(df).first()
    assert (share.multi_listing_hosts, share.hosts, share.share) == (1, 2, 0.5)
    summary = market.host_summary(df).first()
    assert (summary.avg_listings_per_host, summary.avg_rows_per_host, summary.share) == (5.0, 2.0, 0.5)


def test_null_host_is_a_group_but_not_a_host(spark):
    df = listings(spark, [dict(host_id=None, host_listings_count=2.0), dict(host_id=None, host_listings_count=2.0)])
    share = market.multi_listing_host_share(df).first()
    assert (share.multi_listing_hosts, share.hosts, share.share) == (1, 0, None)


def test_distinct_counts_compare_exactly(spark):
    df = listings(spark, [dict(city="Seattle", zipcode=10001), dict(city="Seattle ", zipcode=10001),
                          dict(city="seattle", zipcode=None), dict(city="", zipcode=None)])
    got = {r.column: r.distinct_values for r in market.distinct_counts(df, ["city", "zipcode"]).collect()}
    assert got == {"city": 4, "zipcode": 1}


def test_approx_distinct_within_tolerance(spark):
    df = spark.range(0, 20000).select(F.col("id"), (F.col("id") % 5000).alias("city"))
    got = {r.column: r.distinct_estimate for r in market.approx_distinct_counts(df, ["id", "city"]).collect()}
    assert abs(got["id"] - 20000) <= 0.05 * 20000 and abs(got["city"] - 5000) <= 0.05 * 5000


def test_top_hosts_income_example(spark):
    df = listings(spark, [dict(id=1, price=100.0), dict(id=2, price=50.0)])
    calendar = spark.createDataFrame(
        [(1, "f"), (1, "f"), (1, "t"), (2, "f"), (3, "f"), (1, "T")], "listing_id bigint, available string")
    row = rankings.top_hosts_by_income(df, calendar).first()
    assert (row.city, row.rank, row.host_id, row.income) == ("Seattle", 1, 1, 250.0)


def test_repeated_rows_make_more_pairs(spark):
    df = listings(spark, [dict(id=1, price=100.0), dict(id=1, price=100.0)])
    calendar = spark.createDataFrame([(1, "f")], "listing_id bigint, available string")
    assert rankings.top_hosts_by_income(df, calendar).first().income == 200.0
    income = rankings.listing_income(df, calendar).first()
    assert (income.taken_days, income.income) == (1, 200.0)


def test_ranking_ties_and_cut(spark):
    df = listings(spark, [dict(id=i, host_id=10 - i, host_name=f"h{i}", price=10.0) for i in range(5)])
    calendar = spark.createDataFrame([(i, "f") for i in range(5)], "listing_id bigint, available string")
    got = [(r.rank, r.host_id) for r in rankings.top_hosts_by_income(df, calendar).orderBy("rank").collect()]
    assert got == [(1, 6), (2, 7), (3, 8)]


def test_guest_spend_example(spark):
    df = listings(spark, [dict(id=1, price=70.0, city="")])
    reviews = spark.createDataFrame([(1, 5, "Bo"), (1, 5, "Bo"), (1, 6, "bo ")],
                                    "listing_id bigint, reviewer_id bigint, reviewer_name string")
    row = rankings.top_guests_by_spend(df, reviews).first()
    assert (row.rank, row.reviewer_id, row.reviewer_name) == (1, 5, "Bo")
    assert math.isclose(row.spend, 600.0)


def test_guest_bookings_names_compare_exactly(spark):
    df = listings(spark, [dict(id=1, city="New York")])
    reviews = spark.createDataFrame([(1, 5, "Ana"), (1, 5, "ana "), (1, 5, "Ana")],
                                    "listing_id bigint, reviewer_id bigint, reviewer_name string")
    got = [(r.rank, r.reviewer_name, r.bookings) for r in
           rankings.top_guests_by_bookings(df, reviews).orderBy("rank").collect()]
    assert got == [(1, "Ana", 2), (2, "ana ", 1)]


def test_ranking_across_tasks_equals_window(spark):
    rng = random.Random(1)
    # One group holds most rows, several tie on the metric, and one group is null.
    rows = [(rng.choice(["big"] * 8 + ["b", "c", None]), rng.randint(0, 5), rng.randint(0, 40), f"n{rng.randint(0, 3)}")
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "city string, metric int, key int, name string").distinct()
    order = [F.col("metric").desc(), F.col("key").asc_nulls_last(), F.col("name").asc_nulls_last()]
    want = {tuple(r) for r in ranked(df, ["city"], order).collect()}
    got = {tuple(r) for r in ranked_across_tasks(df, "city", order).collect()}
    assert got == want


def test_calendar_and_reviews_are_not_sent_to_every_task(spark, capsys):
    df = listings(spark, [dict(id=1)])
    calendar = spark.createDataFrame([(1, None, "f")], "listing_id bigint, date date, available string")
    reviews = spark.createDataFrame([(1, None)], "listing_id bigint, date date")
    for result in (rankings.occupancy_by_city_and_day(df, calendar), rankings.host_portfolio(df, calendar),
                   rankings.listing_income(df, calendar), rankings.host_income(df, calendar, None),
                   rankings.review_activity_by_month(df, reviews)):
        result.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
