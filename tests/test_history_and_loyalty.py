"""Histories, snapshots, bookable periods, retention and cancellations on hand-worked rows.
All rows here are made up for the tests."""

import datetime as dt
import random

from lodgelens.operators import availability, history, loyalty
from lodgelens.operators.prepare import PREPARED_COLUMNS

SCRAPES = "copy_id bigint, listing_id bigint, scraped_at timestamp, price string, name string"


def month(number):
    return dt.datetime(2016, number, 1)


def copies(spark, *rows):
    return spark.createDataFrame([(*r, f"copy {r[0]}") for r in rows], SCRAPES)


def test_snapshot_takes_the_latest_copy_whole(spark):
    rows = [(7, 1, month(6), "$90.00"), (3, 1, month(9), ""), (2, 1, month(3), "$80.00"), (5, 2, month(3), "$1,000.00"),
            (4, 2, month(3), "$1.00")]
    result = history.listing_snapshot(copies(spark, *rows, rows[1]))
    assert result.columns == ["id", "scraped_at", *[name for name, _ in PREPARED_COLUMNS if name != "id"]]
    expected = {1: (month(9), None, "copy 3"), 2: (month(3), 1000.0, "copy 5")}
    assert {r.id: (r.scraped_at, r.price, r.name) for r in result.collect()} == expected
    older = history.listing_snapshot(copies(spark, *rows[::-1], (99, 1, month(1), "$5.00")))
    assert {r.id: (r.scraped_at, r.price, r.name) for r in older.collect()} == expected


def test_prices_form_periods_without_gaps(spark):
    rows = [(1, 1, month(3), "$100.00"), (2, 1, month(6), "100"), (3, 1, month(9), "$90.00"), (4, 1, month(12), "$100.00"),
            (5, 2, month(3), ""), (6, 2, month(6), "none"), (7, 2, month(9), "$0.00"), (8, 3, month(3), "$1.00"), (9, 3, month(3), "$2.00")]
    random.Random(1).shuffle(rows)
    result = history.price_history(copies(spark, *rows, *rows[:3]))
    assert sorted(map(tuple, result.collect()), key=lambda r: r[:2]) == [
        (1, month(3), month(9), 100.0), (1, month(9), month(12), 90.0), (1, month(12), None, 100.0),
        (2, month(3), month(9), None), (2, month(9), None, 0.0), (3, month(3), None, 2.0)]


def test_bookable_periods_equal_a_walk_through_the_days(spark):
    rng = random.Random(4)
    first = dt.date(2016, 12, 1)
    stays = {i: rng.choice([1, 1, 2, 3, 5, None]) for i in range(40)}
    rows = [(i, first + dt.timedelta(d), rng.choice("tttfT")) for i in range(42) for d in range(31) if rng.random() < 0.9]
    rows += [*rng.choices(rows, k=50), *[(i, day, "f" if flag == "t" else "t") for i, day, flag in rng.choices(rows, k=50)],
             (1, None, "t"), (None, first, "t")]
    expected = set()
    for i, least in stays.items():
        run = []
        open_days = {day for listing, day, flag in rows if listing == i and flag == "t" and day}
        for d in range(33):
            day = first + dt.timedelta(d)
            if day in open_days:
                run.append(day)
            else:
                if run and least is not None and len(run) >= least:
                    expected.add((i, run[0], run[-1], len(run)))
                run = []
    listings = spark.createDataFrame([*stays.items(), (1, None), (2, 1125)], "id bigint, minimum_nights int")
    calendar = spark.createDataFrame(rows, "listing_id bigint, date date, available string").repartition(5)
    result = [tuple(r) for r in availability.bookable_periods(listings, calendar).collect()]
    assert set(result) == expected and len(result) == len(expected)


def test_guests_are_counted_once_a_year(spark):
    rows = [(1, dt.date(2014, 1, 2)), (1, dt.date(2016, 5, 5)), (1, dt.date(2016, 6, 5)), (2, dt.date(2014, 7, 7)), (3, None)]
    result = loyalty.guest_retention(spark.createDataFrame(rows + rows, "reviewer_id bigint, date date"))
    assert sorted(map(tuple, result.collect())) == [(2014, 2014, 2, 2, 1.0), (2014, 2016, 2, 1, 0.5)]


def test_only_whole_notes_are_cancellations(spark):
    note = "The reservation was cancelled by the host {} days before arrival. This note is posted automatically."
    comments = [note.format(2), note.format(5), "Lovely!", note.format("two"), note.format(3) + "\n", " " + note.format(3),
                note.format(3).lower(), note.format(-3), None]
    reviews = [(i, 10, text) for i, text in enumerate(comments)] + [(0, 10, comments[0])] * 3 + [(50, 11, note.format(4)), (51, 12, "x")]
    listings = [(10, 1), (10, 1), (10, 2), (11, 2), (12, None), (13, 3)]
    result = loyalty.host_cancellations(spark.createDataFrame(listings, "id bigint, host_id bigint"),
                                        spark.createDataFrame(reviews, "id bigint, listing_id bigint, comments string"))
    assert {tuple(r) for r in result.collect()} == {(1, 9, 2, 2 / 9, 3.5), (2, 10, 3, 0.3, 11 / 3)}
