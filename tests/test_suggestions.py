"""Suggested prices and recommended listings: their laws, and what they learn from made-up markets."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodgelens import queries as Q
from lodgelens.operators import pricing, suggestions
from lodgelens.operators.prepare import PREPARED_COLUMNS

LISTINGS = ", ".join(f"{name} {dtype}" for name, dtype in PREPARED_COLUMNS)


def market(spark, rows):
    """Prepared listings from dictionaries of some of their fields."""
    return spark.createDataFrame([tuple(row.get(name) for name, _ in PREPARED_COLUMNS) for row in rows], LISTINGS)


def suggested(listings):
    return {r.id: r.suggested_price for r in pricing.suggest_prices(listings).collect()}


def made_up_market(n, seed=2):
    """Listings whose price follows from their size, room type and pool."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        guests, room, pool = rng.randint(1, 8), rng.choice(["Private room", "Entire home/apt"]), rng.random() < 0.3
        price = 40 * (guests + 1) ** 0.8 * (2 if room == "Entire home/apt" else 1) * (1.5 if pool else 1) * math.exp(rng.gauss(0, 0.05))
        rows.append({"id": i, "accommodates": guests, "room_type": room, "city": "Seattle", "price": price,
                     "amenities": "{TV,Pool}" if pool else "{TV}", "latitude": 47.6, "longitude": -122.3})
    return rows


def test_prices_are_learned_from_what_listings_offer(spark):
    rows = made_up_market(600)
    prices = suggested(market(spark, rows))
    off = [abs(math.log(prices[r["id"]] / r["price"])) for r in rows]
    assert len(prices) == 600 and sum(off) / len(off) < 0.08


def test_own_price_never_bears_on_the_suggestion(spark):
    rows = made_up_market(60) + [{"id": 5, "price": 7.0}, {"id": 99}, {"id": 98, "price": 0.0}]
    before = suggested(market(spark, rows))
    assert all(p > 0 and math.isfinite(p) for p in before.values()) and len(before) == 62
    for changed in (3, 5, 99):
        for price in (1.0, 1e6, None, 0.0):
            after = suggested(market(spark, [r | {"price": price} if r["id"] == changed else r for r in rows]))
            assert after[changed] == before[changed]


@pytest.mark.parametrize("ids", [range(2), [1, 1 + 2**40], range(3)])
def test_few_listings_learn_from_each_other(spark, ids):
    prices = suggested(market(spark, [{"id": i, "price": 50.0} for i in ids] + [{"id": 77}]))
    assert prices == {i: 50.0 for i in [*ids, 77]}


def test_only_price_is_no_guide_to_itself(spark):
    assert suggested(market(spark, [{"id": 1, "price": 50.0}, {"id": 1, "price": 60.0}, {"id": 2}])) == {1: None, 2: 54.77}
    assert suggested(market(spark, [])) == {}


def test_error_stays_near_that_of_room_type_medians(spark, data_root):
    listings = Q._listings(spark, f"{data_root}/sf0.1")
    priced = listings.where("price > 0").withColumn("median", F.expr("percentile(price, 0.5) OVER (PARTITION BY room_type)"))
    own, plain = priced.join(pricing.suggest_prices(listings), "id").select(
        F.avg(F.abs(F.ln("suggested_price") - F.ln("price"))), F.avg(F.abs(F.ln("median") - F.ln("price")))).first()
    assert own <= 1.05 * plain


def recommended(spark, listings, reviews):
    table = spark.createDataFrame(reviews, "reviewer_id bigint, listing_id bigint, date date")
    known = spark.createDataFrame([(i,) for i in listings], "id bigint")
    found = {}
    for r in suggestions.recommend_to_guests(known, table).orderBy("guest_id", "rank").collect():
        found.setdefault(r.guest_id, []).append(r.listing_id)
        assert r["rank"] == len(found[r.guest_id])
    return found


def test_guests_get_unbooked_listings_of_their_taste(spark):
    rng = random.Random(5)
    # Guests of each of four tastes book among thirty listings; all of them book listing 0.
    day = dt.date(2016, 1, 1)
    bookings, held_out = [], {}
    for guest in range(800):
        mine = rng.sample(range(1 + 30 * (guest % 4), 31 + 30 * (guest % 4)), 7)
        held_out[guest] = mine.pop()
        bookings += [(guest, listing, day + dt.timedelta(rng.randint(0, 300))) for listing in [0, *mine]]
    bookings += [(9000, 5000, day), (None, 1, day), (9001, 1, None)] + bookings[:50]
    found = recommended(spark, range(121), bookings)
    booked = {}
    for guest, listing, _ in bookings:
        booked.setdefault(guest, set()).add(listing)
    assert found.keys() == booked.keys() - {None}
    assert all(len(set(own)) == 10 and not booked[guest] & set(own) and max(own) <= 120 for guest, own in found.items())
    popular = [i for i, _ in Counter(listing for _, listing, _ in set(bookings)).most_common()]
    hits = sum(held_out[g] in found[g] for g in held_out)
    popular_hits = sum(held_out[g] in [i for i in popular if i not in booked[g]][:10] for g in held_out)
    assert hits > 2 * popular_hits


def test_guests_get_all_that_is_left_if_little_is(spark):
    day = dt.date(2016, 1, 1)
    assert recommended(spark, [1, 2, 3, 4], [(1, 1, day), (2, 2, day), (2, 3, day)]) == {1: [2, 3], 2: [1]}
    assert recommended(spark, [1], []) == {}


def test_scores_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "SCORES_PER_TASK", 10)
    day = dt.date(2016, 1, 1)
    table = spark.createDataFrame([(g, g % 7, day) for g in range(50)], "reviewer_id bigint, listing_id bigint, date date")
    known = spark.createDataFrame([(i,) for i in range(7)], "id bigint")
    # Each of 50 bookings may bring 22 scores, and each guest 10 more.
    plan = suggestions.recommend_to_guests(known, table)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [guest_id" in plan and ", 160" in plan
