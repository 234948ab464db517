"""Distance, comparable listings, amenity overlap and ranked alternatives."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgelens.functions.geo import haversine_km
from lodgelens.operators import recommend as R
from lodgelens.operators.best_matches import best_matches

LISTING_SCHEMA = "id bigint, name string, room_type string, price double, latitude double, longitude double, amenities string"


def listings(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def py_haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * math.asin(min(math.sqrt(a), 1.0)) * 6371.0


def distance(spark, a, b):
    df = spark.createDataFrame([tuple(float(v) for v in (*a, *b))], "la double, lo double, lb double, ob double")
    return df.select(haversine_km(F.col("la"), F.col("lo"), F.col("lb"), F.col("ob"))).first()[0]


def test_distance_examples(spark):
    assert math.isclose(distance(spark, (0, 0), (0, 1)), 111.194927, abs_tol=1e-6)
    assert math.isclose(distance(spark, (0, 0), (0, 180)), 20015.086796, abs_tol=1e-6)
    assert distance(spark, (47.6, -122.3), (47.6, -122.3)) == 0.0


@settings(max_examples=15, deadline=None)
@given(st.floats(-89, 89), st.floats(-180, 180), st.floats(-89, 89), st.floats(-180, 180))
def test_distance_symmetric_non_negative(spark, la, lo, lb, ob):
    d1, d2 = distance(spark, (la, lo), (lb, ob)), distance(spark, (lb, ob), (la, lo))
    assert d1 >= 0 and math.isclose(d1, d2, rel_tol=1e-12, abs_tol=1e-9)


def test_grid_join_finds_every_pair(spark):
    """Pairs from the grid join equal a brute-force comparison, near the
    poles and across the antimeridian too."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        area = i % 4
        if area == 0:
            lat, lon = rng.uniform(47.5, 47.7), rng.uniform(-122.5, -122.2)
        elif area == 1:
            lat, lon = rng.uniform(88.8, 90.0), rng.uniform(-180, 180)
        elif area == 2:
            lat, lon = rng.uniform(-10, 10), rng.choice([rng.uniform(179.7, 180.0), rng.uniform(-180.0, -179.7)])
        else:
            lat, lon = rng.uniform(-89.9, -88.8), rng.uniform(-180, 180)
        rows.append((i, lat, lon))
    radius = 25.0
    df = spark.createDataFrame(rows, "id bigint, latitude double, longitude double")
    got = {(r.id_a, r.id_b) for r in R.nearby_listing_pairs(df, radius).collect()}
    want = {(a[0], b[0]) for a in rows for b in rows
            if a[0] < b[0] and py_haversine(a[1], a[2], b[1], b[2]) <= radius}
    assert got == want and len(want) > 100


def test_within_radius_keeps_anchor_and_repeats(spark):
    df = listings(spark, [
        (1, "A", "Private room", 100.0, 47.60, -122.30, "{}"),
        (1, "A", "Private room", 90.0, 47.60, -122.30, "{}"),
        (2, "B", "Private room", 100.0, 47.61, -122.30, "{}"),
        (3, "C", "Private room", 100.0, 48.60, -122.30, "{}"),
        (4, "D", "Private room", 100.0, None, -122.30, "{}"),
    ])
    got = sorted((r.anchor_id, r.id) for r in R.listings_within_radius(df, [1], 10.0).collect())
    assert got == [(1, 1), (1, 1), (1, 2)]
    assert R.listings_within_radius(df, [99], 10.0).count() == 0


def calendar(spark, rows):
    return spark.createDataFrame(rows, "listing_id bigint, date string, available string").withColumn(
        "date", F.col("date").cast("date"))


def test_comparable_price_cap_example(spark):
    df = listings(spark, [
        (1, "anchor", "Private room", 100.0, 47.6, -122.3, "{}"),
        (2, "ok", "Private room", 150.0, 47.6, -122.3, "{}"),
        (3, "dear", "Private room", 150.01, 47.6, -122.3, "{}"),
        (4, "cheap", "Private room", 1.0, 47.6, -122.3, "{}"),
        (5, "other type", "Shared room", 10.0, 47.6, -122.3, "{}"),
        (6, "closed", "Private room", 10.0, 47.6, -122.3, "{}"),
    ])
    cal = calendar(spark, [(i, "2016-12-15", "t") for i in range(1, 6)] + [(2, "2016-12-15", "t"),
                                                                          (6, "2016-12-15", "f")])
    got = sorted(r.id for r in R.comparable_listings(df, cal, [1], "2016-12-15", 50).collect())
    assert got == [1, 2, 4]


def test_overlap_examples(spark):
    df = listings(spark, [
        (1, "anchor", "Private room", 100.0, 47.6, -122.3, "{TV,Wifi}"),
        (2, "x", "Private room", 100.0, 47.6, -122.3, "{TV,TV,Pool}"),
        (3, "y", "Private room", 100.0, 47.6, -122.3, "{}"),
    ])
    got = {r.id: r.overlap for r in R.amenity_overlap(df, 1).collect()}
    assert got == {1: 2, 2: 2, 3: 0}
    empty = listings(spark, [(1, "a", "Private room", 1.0, 0.0, 0.0, "{}"), (2, "b", "Private room", 1.0, 0.0, 0.0, "{}")])
    assert {r.id: r.overlap for r in R.amenity_overlap(empty, 1).collect()} == {1: 1, 2: 1}


def test_overlap_by_levels_matches_definition(spark):
    rng = random.Random(5)
    words = ["tv", "wifi", "pool", "gym", "", "iron"]
    rows = [(i, [rng.choice(words) for _ in range(rng.randint(0, 12))], [rng.choice(words) for _ in range(4)])
            for i in range(200)]
    df = spark.createDataFrame(rows, "id int, tokens array<string>, a_tokens array<string>")
    df = R.with_repeat_levels(df, "tokens")
    got = df.select("id", R.shared_amenities(F.col("tokens"), F.col("a_tokens")).alias("x"),
                    R.shared_amenities_by_levels("tokens", F.col("a_tokens")).alias("y")).collect()
    assert all(r.x == r.y for r in got)
    assert all(r.x == sum(1 for t in rows[r.id][1] if t in rows[r.id][2]) for r in got)


def test_alternatives_order_example(spark):
    df = listings(spark, [
        (1, "anchor", "Private room", 100.0, 0.0, 0.0, "{TV}"),
        (2, "Apple", "Private room", 100.0, 0.0, 0.009, "{TV}"),
        (3, "Zoo", "Private room", 100.0, 0.0, 0.018, "{TV}"),
        (4, "Zoo", "Private room", 100.0, 0.0, 0.027, "{TV}"),
        (4, "Zoo", "Private room", 90.0, 0.0, 0.027, "{TV}"),
    ])
    cal = calendar(spark, [(i, "2016-12-15", "t") for i in range(2, 5)])
    got = [(r.rank, r.listing_id, r.price) for r in
           R.alternative_listings(df, cal, [1], "2016-12-15", 30, 10, 20).orderBy("rank").collect()]
    assert got == [(1, 4, 100.0), (2, 3, 100.0), (3, 2, 100.0)]
    limited = R.alternative_listings(df, cal, [1], "2016-12-15", 30, 10, 2).count()
    assert limited == 2


def test_batch_matches_single_requests(spark):
    rng = random.Random(9)
    rows = [(i, f"n{i % 7}", rng.choice(["Private room", "Entire home/apt"]), float(rng.randint(50, 200)),
             47.6 + rng.uniform(-0.1, 0.1), -122.3 + rng.uniform(-0.1, 0.1), "{TV,Wifi,Gym}"[: rng.randint(3, 13)])
            for i in range(120)]
    df = listings(spark, rows)
    cal = calendar(spark, [(i, d, rng.choice("tf")) for i in range(120) for d in ("2016-12-15", "2016-12-16")])
    requests = spark.createDataFrame(
        [(100, 3, "2016-12-15", 30.0, 5.0, 5), (101, 8, "2016-12-16", -20.0, 0.5, 3), (102, 3, "2016-12-16", 10.0, 12.0, 4)],
        "request_key bigint, anchor_id bigint, date string, price_pct double, radius_km double, n int",
    ).withColumn("date", F.col("date").cast("date"))
    batch = {(r.request_key, r.rank): (r.listing_id, r.distance) for r in R.alternatives(df, cal, requests).collect()}
    single = {}
    for key, anchor, date, pct, radius, n in [(100, 3, "2016-12-15", 30.0, 5.0, 5), (101, 8, "2016-12-16", -20.0, 0.5, 3),
                                            (102, 3, "2016-12-16", 10.0, 12.0, 4)]:
        for r in R.alternative_listings(df, cal, [anchor], date, pct, radius, n).collect():
            single[(key, r.rank)] = (r.listing_id, r.distance)
    assert batch == single and batch


def test_radius_beyond_half_the_earth_finds_everything(spark):
    rows = [(1, 0.0, 0.0), (2, 60.0, 179.9), (3, -89.5, -120.0), (4, 10.0, -179.99)]
    df = spark.createDataFrame(rows, "id bigint, latitude double, longitude double")
    got = {(r.id_a, r.id_b) for r in R.nearby_listing_pairs(df, 30000.0).collect()}
    assert got == {(a, b) for a in range(1, 5) for b in range(1, 5) if a < b}


def test_only_pairs_that_can_be_among_the_best_are_kept(spark):
    # Made-up listings within a few hundred metres; every fifth id has two rows.
    words = [f"a{i}" for i in range(300)]
    rows = [(i, f"n{i % 37}", dt.date(2016, 12, 15), "Private room", 50.0 + i % 9, 47.6 + i / 1e5, -122.3, words[i % 7:i % 290:3] * 2, i % 5 == 0)
            for i in range(250)]
    rows += [(i, name, day, room, price + 1, lat, lon, tokens, True) for i, name, day, room, price, lat, lon, tokens, s in rows if s]
    candidates = spark.createDataFrame(
        rows, "id long, name string, date date, room_type string, price double, latitude double, longitude double, tokens array<string>, several boolean")
    asks = candidates.dropDuplicates(["id"]).selectExpr(
        "id AS request_key", "date", "room_type", "54.0D AS cap", "latitude AS a_lat", "longitude AS a_lon", "tokens AS a_tokens")
    kept = {(r.request_key, r.id, r.price): r.common for r in best_matches(asks, candidates, 0.2, 4).collect()}
    assert len(kept) < 250 * 12
    for ask in asks.collect():
        wanted = set(ask.a_tokens)
        near = [(sum(t in wanted for t in r[7]), r[1], py_haversine(ask.a_lat, ask.a_lon, r[5], r[6]), r[4], -r[0])
                for r in rows if r[4] <= 54 and py_haversine(ask.a_lat, ask.a_lon, r[5], r[6]) <= 0.2]
        best = {}
        for row in sorted(near, reverse=True):
            best.setdefault(row[-1], row)
        for common, _, _, price, key in sorted(best.values(), reverse=True)[:4]:
            assert kept[(ask.request_key, -key, price)] == common
