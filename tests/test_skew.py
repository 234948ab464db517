"""The hot-key join equals the plain join, and the queries that use it (review
joins on listing id, keyword weights on term, distance joins on grid cells)
give the reference results when every key with more than two rows is split."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgelens import queries as Q
from lodgelens.functions.skew import (
    HOT_KEY_ROWS_CONF,
    PAIRS_PER_TASK_CONF,
    hot_keys,
    join_spreading_dense_keys,
    join_spreading_hot_keys,
    rows_per_key,
)
from lodgelens.operators import keywords, rankings, recommend

from tests.oracle import assert_same_rows


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_hot_key_is_split_and_join_is_exact(spark):
    # Made-up rows: key 7 holds most of the large side; there are null keys,
    # repeated rows and a small side with two rows for key 7.
    big = spark.createDataFrame(
        [(7, f"g{i % 40}", i % 3) for i in range(400)] + [(1, "a", 0), (1, "a", 0), (None, "n", 1), (2, "b", 5)],
        "k long, guest string, v int",
    )
    small = spark.createDataFrame(
        [(7, "x"), (7, "y"), (1, "z"), (None, "w"), (3, "q")], "id long, label string"
    )
    hot = hot_keys(rows_per_key(big, "k"), 50, 10).collect()
    assert [(r["__hkey0"], r["__hslices"]) for r in hot] == [(7, 8)]

    spread = join_spreading_hot_keys(big, small, "k", "id", hot_key_rows=50)
    plain = big.join(small, big.k == small.id)
    assert spread.columns == plain.columns
    assert _rows(spread) == _rows(plain)


def test_equal_key_names_keep_one_key_column(spark):
    tf = spark.createDataFrame([("the", 1), ("the", 2), ("the", 3), ("cat", 1)], "term string, doc int")
    dfs = spark.createDataFrame([("the", 3.0), ("cat", 1.5), ("dog", 2.0)], "term string, idf double")
    out = join_spreading_hot_keys(tf, dfs, "term", hot_key_rows=1)
    assert out.columns == ["term", "doc", "idf"]
    assert _rows(out) == _rows(tf.join(dfs, "term"))


@settings(max_examples=25, deadline=None)
@given(
    big=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 5)), max_size=60),
    small=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 2)), max_size=12),
    hot_key_rows=st.integers(1, 8),
)
def test_same_rows_as_plain_join(spark, big, small, hot_key_rows):
    b = spark.createDataFrame(big, "k int, v int")
    s = spark.createDataFrame(small, "id int, w int")
    spread = join_spreading_hot_keys(b, s, "k", "id", hot_key_rows=hot_key_rows)
    expected = Counter((bk, bv, sk, sw) for bk, bv in big for sk, sw in small if bk is not None and bk == sk)
    assert _rows(spread) == expected


def test_dense_key_is_spread_over_tasks_and_join_is_exact(spark):
    # Made-up points: cell (1, 1) holds most rows of both sides; some keys are null.
    left = spark.createDataFrame([(1, 1, i) for i in range(300)] + [(1, 2, 5), (None, 1, 6), (2, None, 7)],
                                 "band int, cell int, a int")
    right = spark.createDataFrame([(1, 1, i) for i in range(40)] + [(1, 2, 8), (1, 2, 8), (None, 1, 9)],
                                  "band int, cell int, b int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = join_spreading_dense_keys(left, right, ["band", "cell"], pairs_per_task=500, method="merge")
        tasks = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
        assert _rows(spread) == _rows(left.join(right, ["band", "cell"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(tasks) == 300 * 40 + 2
    assert len(tasks) == 4 and max(tasks) < 6000


@pytest.mark.parametrize("pairs_per_task", ["3", "10000000"])
def test_distance_joins_with_most_listings_in_one_cell(spark, pairs_per_task):
    # Made-up listings: 80 within a few hundred metres, some on the date line and at the pole; ids repeat.
    rng = random.Random(3)
    near = [(i % 70, 47.6 + rng.uniform(0, 0.008), -122.3 + rng.uniform(0, 0.008)) for i in range(80)]
    far = [(100, 0.0, 179.999), (101, 0.0, -179.999), (102, 89.999, 10.0), (103, 89.999, -170.0), (104, None, 1.0)]
    points = spark.createDataFrame(near + far, "id bigint, latitude double, longitude double")
    spark.conf.set(PAIRS_PER_TASK_CONF, pairs_per_task)
    try:
        got = _rows(recommend.nearby_listing_pairs(points, 0.5).select("id_a", "id_b"))
    finally:
        spark.conf.unset(PAIRS_PER_TASK_CONF)

    def km(p, q):
        la, lb = math.radians(p[1]), math.radians(q[1])
        h = (math.sin((lb - la) / 2) ** 2
             + math.cos(la) * math.cos(lb) * math.sin(math.radians(q[2] - p[2]) / 2) ** 2)
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    known = [p for p in near + far if p[1] is not None]
    assert got == Counter((p[0], q[0]) for p in known for q in known if p[0] < q[0] and km(p, q) <= 0.5)
    assert got[(100, 101)] == 1 and got[(102, 103)] == 1


SPLIT_CASES = {
    "alternatives_for_all_listings": (Q.alternatives_for_all_listings, Q.ALTERNATIVES_FOR_ALL_LISTINGS_SQL),
    "nearby_listing_pairs": (Q.nearby_listing_pairs, Q.NEARBY_LISTING_PAIRS_SQL),
    "top_guests_by_bookings": (Q.top_guests_by_bookings, rankings.TOP_GUESTS_BY_BOOKINGS_SQL),
    "guest_bookings_by_city": (Q.guest_bookings_by_city, rankings.GUEST_BOOKINGS_BY_CITY_SQL),
    "top_guests_by_spend": (Q.top_guests_by_spend, rankings.TOP_GUESTS_BY_SPEND_SQL),
    "review_activity_by_month": (Q.review_activity_by_month, rankings.REVIEW_ACTIVITY_BY_MONTH_SQL),
    "listing_keywords": (Q.listing_keywords, keywords.LISTING_KEYWORDS_SQL),
    "neighbourhood_keywords": (Q.neighbourhood_keywords, keywords.NEIGHBOURHOOD_KEYWORDS_SQL),
    "neighbourhood_keywords_first": (Q.neighbourhood_keywords_first, keywords.NEIGHBOURHOOD_KEYWORDS_FIRST_SQL),
}


@pytest.fixture()
def split_every_key(spark, monkeypatch):
    monkeypatch.setattr(keywords, "BROADCAST_TERM_LIMIT", 0)
    for name in (HOT_KEY_ROWS_CONF, PAIRS_PER_TASK_CONF):
        spark.conf.set(name, "2")
    yield
    for name in (HOT_KEY_ROWS_CONF, PAIRS_PER_TASK_CONF):
        spark.conf.unset(name)


@pytest.mark.parametrize("name", sorted(SPLIT_CASES))
def test_queries_with_split_keys_match_reference_sql(spark, odd_tables, split_every_key, name):
    query, sql = SPLIT_CASES[name]
    assert_same_rows(query(spark, odd_tables), odd_tables, sql)
