"""Booking forecasts and amenity effects.  All small rows here are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from lodgelens import queries as Q
from lodgelens.operators import forecast
from lodgelens.operators.price_effects import amenity_price_effects

AREA = "feature_idx int, neighbourhood string, neighbourhood_group string, geometry_type string, coordinates string"


def test_forecasts_beat_last_month(spark, tables):
    rows = {(r.neighbourhood, r.city, r.month): r for r in Q.booking_forecast(spark, tables).collect()}
    places = {key[:2] for key in rows}
    months = [dt.date(2015, 12, 1), *[dt.date(2016, m, 1) for m in range(1, 13)]]
    assert len(rows) == len(places) * 13 and {key[2] for key in rows} == set(months)
    own = plain = 0
    for place in places:
        assert rows[*place, months[-1]].bookings is None
        for before, month in zip(months, months[1:-1]):
            row = rows[*place, month]
            own += abs(row.forecast - row.bookings)
            plain += abs(rows[*place, before].bookings - row.bookings)
    assert all(0 <= r.forecast < 1e9 for r in rows.values())
    assert own <= 0.9 * plain


def test_later_bookings_do_not_change_a_forecast(spark):
    rng = random.Random(3)
    square = "[[[0,0],[1,0],[1,1],[0,1]]]"
    polygons = spark.createDataFrame([(0, "Inside", None, "Polygon", square)], AREA)
    listings = spark.createDataFrame([(1, "Seattle", 0.5, 0.5), (1, "Seattle", 0.5, 0.5), (2, "Seattle", 5.0, 5.0), (3, "NYC", None, None)],
                                     "id bigint, city string, longitude double, latitude double")
    rows = [(i, rng.choice([1, 1, 2, 9]), dt.date(2014, 1, 1) + dt.timedelta(rng.randrange(1060))) for i in range(600)]
    rows += rows[:50] + [(1000, 1, None)]

    def run(reviews):
        table = spark.createDataFrame(reviews, "id bigint, listing_id bigint, date date")
        return {(r.neighbourhood, r.city, r.month): (r.bookings, r.forecast)
                for r in forecast.forecast_bookings(listings, polygons, table, dt.date(2016, 12, 1)).collect()}

    whole, cut = run(rows), run([r for r in rows if r[2] and r[2] < dt.date(2016, 6, 1)])
    assert len(whole) == 3 * 13
    june = dt.date(2016, 6, 1)
    assert all(cut[key][1] == pytest.approx(value[1]) for key, value in whole.items() if key[2] <= june)
    assert whole["Inside", "Seattle", june][0] == len({r for r in rows if r[1] == 1 and r[2] and r[2].replace(day=1) == june})
    assert whole["", "NYC", june] == (0, 0.0)
    assert set(run([]).values()) == {(0, 0.0), (None, 0.0)}


def test_amenity_effects_solve_the_least_squares(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(300):
        own = [a for a in ("tv", "pool", "wifi") if rng.random() < 0.5] + ["heating"]
        rows.append((rng.choice(["Seattle", "NYC"]), rng.choice(["Private room", "Shared room"]), rng.randrange(1, 6),
                     50.0 * (1.5 if "pool" in own else 1) * rng.uniform(0.9, 1.1), "{" + ",".join(own + own[:1]) + "}"))
    schema = "city string, room_type string, accommodates int, price double, amenities string"
    unusable = [("NYC", "Shared room", 2, 0.0, "{sauna}"), ("NYC", "Shared room", None, 9.0, "{sauna}"), ("NYC", "Shared room", 1, None, "{}")]
    found = {r.amenity: (r.listings, r.price_factor) for r in amenity_price_effects(spark.createDataFrame(rows + unusable, schema)).collect()}

    names = ["heating", "pool", "tv", "wifi"]
    table = np.array([[1, guests, city == "NYC", city != "NYC", room == "Shared room", room != "Shared room", *[n in text for n in names]]
                      for city, room, guests, _, text in rows], float)
    # The penalty as further rows, one for every weight but the constant.
    solved = np.linalg.lstsq(np.vstack([table, np.eye(table.shape[1])[1:]]),
                             np.append(np.log([r[3] for r in rows]), np.zeros(table.shape[1] - 1)), rcond=None)[0]
    assert found == {n: (int(table[:, 6 + i].sum()), pytest.approx(np.exp(solved[6 + i]), rel=1e-9)) for i, n in enumerate(names)}
    assert found["heating"][1] == pytest.approx(1) and found["pool"][1] > 1.4
    dearer = [(*r[:3], r[3] * 7, r[4]) for r in rows]
    assert all(r.price_factor == pytest.approx(found[r.amenity][1]) for r in amenity_price_effects(spark.createDataFrame(dearer, schema)).collect())
    assert amenity_price_effects(spark.createDataFrame([], schema)).count() == 0
