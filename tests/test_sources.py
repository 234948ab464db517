"""Readers and writers: tab-separated exports, GeoJSON and ingestion round trips."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lodgelens.plans import ingest
from lodgelens.sources import geojson, tsv


def write_text(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_read_tsv_keeps_quotes_blanks_and_repeats(spark, scratch_dir):
    path = write_text(scratch_dir, "l.tsv", [
        "id\tname\tdescription\tavailability_30",
        '1\tsay "hi\t\t3',
        '1\tsay "hi\t\t3',
        "2\tx\tmentions availability_30 here\t4",
    ])
    rows = tsv.read_tsv(spark, path).orderBy("id").collect()
    assert len(rows) == 3
    assert rows[0].name == 'say "hi' and rows[0].description == ""
    assert rows[2].description == "mentions availability_30 here"


def test_read_tsv_fails_on_ragged_line(spark, scratch_dir):
    path = write_text(scratch_dir, "bad.tsv", ["a\tb", "1\t2", "1\t2\t3"])
    with pytest.raises(Exception, match="expected 2 tab-separated fields"):
        tsv.read_tsv(spark, path).collect()


def test_typed_read_keeps_text_and_nulls_bad_values(spark, scratch_dir):
    path = write_text(scratch_dir, "c.tsv", ["1\t2016-12-01\tt", "x\t\t", "3\t15/12/2016\tT"])
    rows = tsv.read_tsv_with_schema(spark, path, ingest.CALENDAR_COLUMNS).collect()
    got = sorted([(r.listing_id, str(r.date) if r.date else None, r.available) for r in rows],
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(1, "2016-12-01", "t"), (3, None, "T"), (None, None, "")]


def test_write_then_read_round_trip(spark, scratch_dir):
    # Made-up rows with awkward text: quotes, a tab, a newline, non-ASCII and null.
    df = spark.createDataFrame(
        [(1, 'a "q"', 1.5), (2, "tab\there", None), (3, "line\nbreak", 0.1 + 0.2), (4, "café 😀", -0.0)],
        "id bigint, name string, price double")
    folder = os.path.join(scratch_dir, "out")
    tsv.write_tsv(df.orderBy("id"), folder)
    back = tsv.read_tsv_with_schema(spark, folder, [("id", "bigint"), ("name", "string"), ("price", "double")],
                                    header=True)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, 'a "q"', 1.5), (2, "tab here", None), (3, "line break", 0.1 + 0.2), (4, "café 😀", -0.0)]
    first = sorted(p for p in os.listdir(folder) if p.startswith("part-"))[0]
    with open(os.path.join(folder, first), encoding="utf-8") as fh:
        assert fh.readline() == "id\tname\tprice\n"


def test_write_never_replaces_existing_output(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "id bigint")
    folder = os.path.join(scratch_dir, "once")
    tsv.write_tsv(df, folder)
    with pytest.raises(Exception):
        tsv.write_tsv(df, folder)


def test_geojson_features_parts_rings(spark, scratch_dir):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"neighbourhood_group": None, "neighbourhood": "Poly"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"neighbourhood_group": "G", "neighbourhood": "Empty"},
         "geometry": {"type": "MultiPolygon", "coordinates": []}},
        {"type": "Feature", "properties": {"neighbourhood_group": "G", "neighbourhood": "Multi"},
         "geometry": {"type": "MultiPolygon", "coordinates": [
             [[[0, 0], [2, 0], [2, 2]], [[0.5, 0.5], [1, 0.5], [1, 1]]], [[[5, 5], [6, 5], [6, 6.25]]]]}},
    ]}
    path = os.path.join(scratch_dir, "n.geojson")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    rows = geojson.read_polygons(spark, path).collect()
    keys = sorted((r.feature_idx, r.neighbourhood, r.part_idx, r.ring_idx, r.vertex_idx, r.x, r.y) for r in rows)
    assert keys[:4] == [(0, "Poly", 0, 0, 0, 0.0, 0.0), (0, "Poly", 0, 0, 1, 1.0, 0.0),
                        (0, "Poly", 0, 0, 2, 1.0, 1.0), (0, "Poly", 0, 0, 3, 0.0, 0.0)]
    assert not any(k[0] == 1 for k in keys)
    assert (2, "Multi", 0, 1, 2, 1.0, 1.0) in keys and (2, "Multi", 1, 0, 2, 6.0, 6.25) in keys
    assert len(keys) == 4 + 6 + 3


def test_ingest_calendar_partitioned_by_date(spark, scratch_dir):
    path = write_text(scratch_dir, "cal.tsv", ["1\t2016-12-01\tt", "1\t2016-12-01\tt", "2\t2016-12-02\t"])
    table = os.path.join(scratch_dir, "calendar_table")
    out = ingest.ingest_calendar(spark, path, table)
    assert {"date=2016-12-01", "date=2016-12-02"} <= set(os.listdir(table))
    assert out.columns == ["listing_id", "date", "available"]
    assert out.where(F.col("available") == "").count() == 1 and out.count() == 3
    assert out.where("date = DATE'2016-12-01'").count() == 2


def test_read_tsv_on_a_written_folder(spark, scratch_dir):
    df = spark.range(0, 500, 1, 4).select(F.col("id"), (F.col("id") * 2).cast("string").alias("twice"))
    folder = os.path.join(scratch_dir, "multi")
    tsv.write_tsv(df, folder)
    back = tsv.read_tsv(spark, folder)
    assert back.columns == ["id", "twice"] and back.count() == 500
