"""Cleaning rules on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgelens.functions import cleaning as C
from lodgelens.operators import prepare

RAW_COLUMNS = [name for name, _ in prepare.PREPARED_COLUMNS] + ["availability_30"]


def raw_listing(**values):
    row = {name: "" for name in RAW_COLUMNS}
    row["id"] = "1"
    row.update(values)
    return row


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_zipcode_and_integer_rules(spark):
    got = one_column(spark, ["02134", "10001-1234", "10001.0", "", " 42 ", "WA 98101", "+7", "1.5"],
                     lambda c: C.integer_from_text(c, "int"))
    assert got == [2134, None, 10001, None, 42, None, 7, 1]


def test_integer_overflow_is_null(spark):
    assert one_column(spark, ["99999999999"], lambda c: C.integer_from_text(c, "int")) == [None]
    assert one_column(spark, ["99999999999"], lambda c: C.integer_from_text(c, "bigint")) == [99999999999]


def test_price_rules(spark):
    got = one_column(spark, ["$1,250.00", "85$", "1$2", "", "$0.00", " $85.00 ", "abc", "NaN"], C.price_from_text)
    assert got == [1250.0, 85.0, None, None, 0.0, 85.0, None, None]


def test_decimal_rules(spark):
    got = one_column(spark, ["40.7402", "-73.99", ".5", "5.", "1e5", "Infinity", "", "  3.25\t"],
                     C.decimal_from_text)
    assert got == [40.7402, -73.99, 0.5, 5.0, None, None, None, 3.25]


def test_description_normalisation(spark):
    got = one_column(spark, ["Cozy, B&B.Near 24/7 check-in CAFÉ", "end.Next", ""], C.normalized_description)
    assert got == ["cozy bbnear 24/7 check-in cafÉ", "endnext", ""]


def test_description_normalisation_laws(spark):
    text = "A!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~Z é Ñ\ttab"
    once = one_column(spark, [text], C.normalized_description)[0]
    twice = one_column(spark, [once], C.normalized_description)[0]
    assert once == twice
    assert len(once) <= len(text)
    assert not any(ch in once for ch in C.DESCRIPTION_PUNCTUATION)
    assert not any("A" <= ch <= "Z" for ch in once)
    assert "-" in once and "/" in once and "Ñ" in once


def test_amenity_tokens(spark):
    got = one_column(spark, ['{TV,"Cat(s)","Family/Kid Friendly"}', "{}", "{TV,TV}", "{Café corner}", ""],
                     C.amenity_tokens)
    assert got == [["tv", "cats", "family/kid friendly"], [""], ["tv", "tv"], ["café corner"], [""]]


def test_prepare_listings_types_and_repeats(spark):
    rows = [
        raw_listing(id="7", host_id="123.0", zipcode="02134", price="$1,250.00", latitude="47.6",
                    longitude="-122.3", accommodates="3", minimum_nights="1125", reviews_per_month="0.7",
                    city="Seattle ", name="  Cozy \"loft\""),
        raw_listing(id="7", host_id="123.0", zipcode="02134", price="$1,250.00", latitude="47.6",
                    longitude="-122.3", accommodates="3", minimum_nights="1125", reviews_per_month="0.7",
                    city="Seattle ", name="  Cozy \"loft\""),
        raw_listing(id="8", host_id="", zipcode="10001-1234", price="", latitude="", longitude=""),
    ]
    out = prepare.prepare_listings(raw_frame(spark, rows))
    assert out.columns == [name for name, _ in prepare.PREPARED_COLUMNS]
    assert dict(out.dtypes)["zipcode"] == "int" and dict(out.dtypes)["id"] == "bigint"
    got = out.orderBy("id").collect()
    assert len(got) == 3
    first = got[0]
    assert (first.host_id, first.zipcode, first.price, first.minimum_nights) == (123, 2134, 1250.0, 1125)
    assert first.city == "Seattle " and first.name == '  Cozy "loft"'
    last = got[2]
    assert (last.host_id, last.zipcode, last.price, last.latitude) == (None, None, None, None)


def test_cast_failure_report(spark):
    rows = [raw_listing(zipcode="10001-1234", price=" "), raw_listing(zipcode="02134", price="$5")]
    report = {r.column: r for r in prepare.listing_cast_failures(raw_frame(spark, rows)).collect()}
    assert report["zipcode"].blank == 0 and report["zipcode"].invalid == 1
    assert report["price"].blank == 1 and report["price"].invalid == 0
    assert report["host_id"].blank == 2
    assert all(r.blank + r.invalid <= r.rows == 2 for r in report.values())


@pytest.mark.parametrize("flag,expected", [("t", 2), ("f", 1)])
def test_filter_calendar_exact_flag(spark, flag, expected):
    rows = [(1, "2016-12-15", "t"), (1, "2016-12-15", "t"), (2, "2016-12-15", "T"), (3, "2016-12-15", ""),
            (4, "2016-12-15", "f"), (5, "2016-12-16", "t")]
    calendar = spark.createDataFrame(rows, "listing_id bigint, date string, available string").withColumn(
        "date", F.col("date").cast("date"))
    assert prepare.filter_calendar(calendar, flag, "2016-12-15").count() == expected


def test_orphans(spark):
    listings = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    calendar = spark.createDataFrame([(1,), (9,), (9,), (8,)], "listing_id bigint")
    reviews = spark.createDataFrame([(2,)], "listing_id bigint")
    truth = spark.createDataFrame([(7,)], "id bigint")
    got = {r.source: (r.orphan_rows, r.orphan_ids) for r in
           prepare.orphan_listing_references(listings, calendar, reviews, truth).collect()}
    assert got == {"calendar": (3, 2), "reviews": (0, 0), "neighbourhood_truth": (1, 1)}


def test_parse_price_and_prepared_view(spark):
    df = spark.createDataFrame([("$1,250.00",), ("1$2",)], "price string")
    assert [r.price for r in prepare.parse_price(df).collect()] == [1250.0, None]
    prepared = prepare.prepare_listings(raw_frame(spark, [raw_listing(price="$5")]), cache=True, view="prepared_test")
    assert spark.sql("SELECT price FROM prepared_test").first().price == 5.0
    prepared.unpersist()


def test_keep_and_cast_columns(spark):
    df = spark.createDataFrame([("1", "2.5", "x")], "a string, b string, c string")
    kept = prepare.keep_columns(df, ["c", "a", "unknown"])
    assert kept.columns == ["a", "c"]
    cast = prepare.cast_columns(df, ["a", "b"], "double", transform=lambda c: F.concat(c, F.lit("0")))
    row = cast.first()
    assert (row.a, row.b, row.c) == (10.0, 2.5, "x")
    assert prepare.cast_columns(df, ["c"], "int").first().c is None
