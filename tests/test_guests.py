"""Guests with several listings in common.  All reviews here are made up for the tests."""

import random
from collections import defaultdict
from itertools import combinations

from lodgelens.functions.skew import PAIRS_PER_TASK_CONF
from lodgelens.operators.guests import review_rings


def reviews(spark, rows):
    return spark.createDataFrame(rows, "reviewer_id bigint, listing_id bigint")


def test_shared_listings_and_overlap(spark):
    rows = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 2), (2, 3), (2, 4), (2, 5), (2, 5), (3, 1), (3, 2), (None, 2), (4, None)]
    assert [tuple(r) for r in review_rings(reviews(spark, rows)).collect()] == [(1, 2, 3, 0.6)]
    assert review_rings(reviews(spark, [])).count() == 0


def test_pairs_equal_a_plain_comparison(spark):
    rng = random.Random(9)
    # Popular listings, and one guest who goes everywhere.
    rows = [(guest, min(int(rng.paretovariate(0.6)), 60)) for guest in range(70) for _ in range(rng.randrange(1, 9))]
    rows += [(500, listing) for listing in range(1, 61)]
    own = defaultdict(set)
    for guest, listing in rows:
        own[guest].add(listing)
    expected = {(a, b, len(own[a] & own[b]), len(own[a] & own[b]) / len(own[a] | own[b]))
                for a, b in combinations(sorted(own), 2) if len(own[a] & own[b]) >= 3}
    spark.conf.set(PAIRS_PER_TASK_CONF, "50")
    try:
        result = [tuple(r) for r in review_rings(reviews(spark, rows + rows[:40])).collect()]
    finally:
        spark.conf.unset(PAIRS_PER_TASK_CONF)
    assert len(result) == len(expected) > 20 and set(result) == expected


def test_pairs_are_not_joined_with_their_listings(spark):
    rows = [(guest, listing) for guest in range(5) for listing in range(6)]
    plan = review_rings(reviews(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
