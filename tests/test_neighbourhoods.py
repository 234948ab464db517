"""Point-in-polygon assignment, evaluation and amenity sets on hand-built shapes."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.functions.skew import HOT_KEY_ROWS_CONF
from lodgelens.operators import neighbourhoods as N
from lodgelens.sources.geojson import polygon_vertices

SQUARE = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]


def boundaries(spark, features):
    """features: (name, geometry_type, coordinates) in file order."""
    rows = [(i, name, None, kind, json.dumps(coords)) for i, (name, kind, coords) in enumerate(features)]
    table = spark.createDataFrame(
        rows, "feature_idx int, neighbourhood string, neighbourhood_group string, geometry_type string, "
              "coordinates string")
    return polygon_vertices(table)


def points(spark, xy):
    rows = [(i, "Seattle", None if x is None else float(x), None if y is None else float(y))
            for i, (x, y) in enumerate(xy)]
    return spark.createDataFrame(rows, "id bigint, city string, longitude double, latitude double")


def assigned(spark, features, xy, full=False, cell_deg=N.DEFAULT_CELL_DEG):
    out = N.assign_neighbourhoods(points(spark, xy), boundaries(spark, features), full, cell_deg)
    return [r.neighbourhood for r in out.orderBy("id").collect()]


def test_square_edges(spark):
    inside = [(0.5, 0.5), (1, 0.5), (0.5, 1), (1, 1)]
    outside = [(0, 0.5), (0.5, 0), (0, 0), (1, 0), (0, 1)]
    got = assigned(spark, [("Sq", "Polygon", [SQUARE])], inside + outside)
    assert got == ["Sq"] * 4 + [""] * 5


def test_first_feature_hole_part_and_null(spark):
    hole = [[0.25, 0.25], [0.75, 0.25], [0.75, 0.75], [0.25, 0.75]]
    second_part = [[[5, 5], [6, 5], [6, 6], [5, 6]]]
    features = [
        ("First", "MultiPolygon", [[SQUARE, hole], second_part]),
        ("Second", "Polygon", [SQUARE]),
    ]
    xy = [(0.1, 0.1), (0.5, 0.5), (5.5, 5.5), (None, 0.5)]
    assert assigned(spark, features, xy) == ["First", "First", "", ""]
    assert assigned(spark, features, xy, full=True) == ["First", "Second", "First", ""]


def test_closed_ring_and_empty_feature(spark):
    closed = SQUARE + [SQUARE[0]]
    features = [("Empty", "MultiPolygon", []), ("Closed", "Polygon", [closed])]
    assert assigned(spark, features, [(0.5, 0.5), (2, 2)]) == ["Closed", ""]


def test_repeated_listing_rows_survive(spark):
    xy = [(0.5, 0.5), (0.5, 0.5)]
    assert assigned(spark, [("Sq", "Polygon", [SQUARE])], xy) == ["Sq", "Sq"]


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=0, max_value=3))
def test_rotating_ring_changes_nothing(spark, shift):
    ring = [[0, 0], [4, 0], [4, 1], [1, 1], [1, 3], [4, 3], [4, 4], [0, 4]]
    rotated = ring[shift:] + ring[:shift]
    rng = random.Random(7)
    xy = [(rng.uniform(-1, 5), rng.uniform(-1, 5)) for _ in range(40)] + [(1, 1), (4, 2), (0, 2)]
    assert assigned(spark, [("U", "Polygon", [ring])], xy) == assigned(spark, [("U", "Polygon", [rotated])], xy)


def test_grid_size_does_not_change_assignment(spark):
    rng = random.Random(11)
    features = []
    for k in range(6):
        x0, y0 = rng.uniform(0, 0.3), rng.uniform(0, 0.3)
        ring = [[x0, y0], [x0 + 0.2, y0], [x0 + 0.15, y0 + 0.2], [x0 + 0.02, y0 + 0.1]]
        features.append((f"F{k}", "Polygon", [ring]))
    xy = [(rng.uniform(-0.05, 0.55), rng.uniform(-0.05, 0.55)) for _ in range(300)]
    fine = assigned(spark, features, xy, cell_deg=0.01)
    coarse = assigned(spark, features, xy, cell_deg=10.0)
    assert fine == coarse and any(fine) and "" in fine


@pytest.mark.parametrize("hot_rows", ["20", "1000000"])
def test_listings_that_move_by_cell_get_the_same_neighbourhood(spark, monkeypatch, hot_rows):
    rng = random.Random(5)
    features = [("Left", "Polygon", [[[0, 0], [0.5, 0], [0.5, 1], [0, 1]]]), ("Right", "Polygon", [[[0.5, 0], [1, 0], [1, 1], [0.5, 1]]])]
    crowded = [(0.495 + rng.random() / 100, 0.505) for _ in range(200)]
    xy = crowded + [(None, 0.5), (0.5, None), (None, None)] * 20 + [(rng.uniform(-1, 2), 0.5) for _ in range(40)]
    expected = assigned(spark, features, xy)
    monkeypatch.setattr(N, "BROADCAST_EDGE_LIMIT", 0)
    spark.conf.set(HOT_KEY_ROWS_CONF, hot_rows)
    try:
        moved = assigned(spark, features, xy)
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert moved == expected and set(expected[:200]) == {"Left", "Right"} and set(expected[200:260]) == {""}


def test_label_agreement_example(spark):
    predicted = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "id bigint, neighbourhood string")
    truth = spark.createDataFrame([(1, "A"), (2, "X"), (3, "C"), (5, "E")], "id bigint, neighbourhood string")
    row = N.label_agreement(predicted, truth).first()
    assert (row.total, row.different, row.unmatched, row.agreement) == (4, 1, 1, 0.75)
    assert row.missing_labels == ["E", "X"]
    assert sorted(r[0] for r in N.missing_labels(predicted, truth).collect()) == ["E", "X"]


def test_label_agreement_empty(spark):
    empty = spark.createDataFrame([], "id bigint, neighbourhood string")
    truth = spark.createDataFrame([(1, "A")], "id bigint, neighbourhood string")
    row = N.label_agreement(empty, truth).first()
    assert (row.total, row.different, row.unmatched, row.agreement, row.missing_labels) == (0, 0, 0, None, ["A"])


def test_amenity_sets_example(spark):
    listings = spark.createDataFrame(
        [(1, "Seattle", '{TV,"Cat(s)"}'), (2, "Seattle", "{TV}"), (3, "Seattle", "{}"), (4, "Seattle", "{tv}")],
        "id bigint, city string, amenities string")
    assignments = spark.createDataFrame([(1, "N"), (2, "N"), (3, "N"), (4, "M")], "id bigint, neighbourhood string")
    got = {r.neighbourhood: r.amenities for r in N.amenities_by_neighbourhood(listings, assignments).collect()}
    assert got == {"N": ["", "Cat(s)", "TV"], "M": ["tv"]}


@pytest.mark.parametrize("city,expected", [("New York", 1), ("new york", 1)])
def test_price_map_exact_city(spark, city, expected):
    listings = spark.createDataFrame([(1, city, 40.7, -74.0, None)],
                                     "id bigint, city string, latitude double, longitude double, price double")
    assert N.price_map_points(listings, city).count() == expected
    other = "NYC"
    assert N.price_map_points(listings, other).count() == 0
