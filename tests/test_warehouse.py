"""Loading linked tables.  All rows here are made up for the tests."""

import datetime as dt

import pytest

from lodgelens.operators.prepare import PREPARED_COLUMNS
from lodgelens.plans import warehouse

DAY = dt.date(2016, 12, 1)


def inputs(spark):
    scrapes = [(1, 10, dt.datetime(2016, 3, 1)), (2, 10, dt.datetime(2016, 6, 1)), (2, 10, dt.datetime(2016, 6, 1)),
               (3, 11, dt.datetime(2016, 3, 1))]
    days = [(10, DAY, "t"), (10, DAY, "t"), (10, DAY, "f"), (10, DAY, "T"), (11, DAY, "f"), (99, DAY, "x")]
    reviews = [(10, 1, "Lovely"), (10, 1, "Lovely"), (11, 2, ""), (99, 3, "Lost"), (99, 3, "Lost")]
    return (spark.createDataFrame(scrapes, "copy_id bigint, listing_id bigint, scraped_at timestamp"),
            spark.createDataFrame(days, "listing_id bigint, date date, available string"),
            spark.createDataFrame(reviews, "listing_id bigint, id bigint, comments string"))


def test_every_row_is_published_or_accounted_for(spark, scratch_dir):
    outcomes = warehouse.load_warehouse(*inputs(spark), scratch_dir)
    assert sorted(map(tuple, outcomes.collect())) == [
        ("calendar", "contradicted", 1), ("calendar", "orphan", 1), ("calendar", "published", 2), ("calendar", "repeat", 1),
        ("calendar", "unreadable", 1), ("listing_scrapes", "published", 2), ("listing_scrapes", "repeat", 1),
        ("listing_scrapes", "superseded", 1), ("reviews", "orphan", 2), ("reviews", "published", 2), ("reviews", "repeat", 1)]
    listings = warehouse.warehouse_table(spark, scratch_dir, "listings")
    assert set(listings.columns) == {"scraped_at", *[name for name, _ in PREPARED_COLUMNS]}
    assert sorted(r.id for r in listings.collect()) == [10, 11]
    assert sorted(map(tuple, warehouse.warehouse_table(spark, scratch_dir, "calendar").collect())) == [(10, DAY, "t"), (11, DAY, "f")]
    assert sorted(map(tuple, warehouse.warehouse_table(spark, scratch_dir, "reviews").collect())) == [(10, 1, "Lovely"), (11, 2, "")]
    assert [tuple(r) for r in warehouse.rows_set_aside(spark, scratch_dir, "reviews").collect()] == [(99, 3, "Lost", 2, "orphan")]


def test_a_load_that_fails_leaves_the_last_one_current(spark, scratch_dir, monkeypatch):
    scrapes, calendar, reviews = inputs(spark)
    warehouse.load_warehouse(scrapes, calendar, reviews, scratch_dir)

    def fail(tables):
        raise ValueError("checked")

    monkeypatch.setattr(warehouse, "check_links", fail)
    with pytest.raises(ValueError, match="checked"):
        warehouse.load_warehouse(scrapes, calendar.limit(0), reviews, scratch_dir)
    assert warehouse.warehouse_table(spark, scratch_dir, "calendar").count() == 2


def test_broken_keys_and_references_are_found(spark):
    listings = spark.createDataFrame([(10,), (11,)], "id bigint")
    days = spark.createDataFrame([(10, DAY), (11, DAY)], "listing_id bigint, date date")
    reviews = spark.createDataFrame([(10, 1)], "listing_id bigint, id bigint")
    warehouse.check_links({"listings": listings, "calendar": days, "reviews": reviews})
    with pytest.raises(ValueError, match="listings: rows with the same id"):
        warehouse.check_links({"listings": listings.union(listings), "calendar": days, "reviews": reviews})
    with pytest.raises(ValueError, match="reviews: rows without a listing"):
        warehouse.check_links({"listings": listings, "calendar": days, "reviews": spark.createDataFrame([(12, 1)], reviews.schema)})
