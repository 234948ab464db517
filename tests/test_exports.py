"""Published files: what stands in them, and which run later jobs read."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lodgelens import queries as Q
from lodgelens.operators import neighbourhoods
from lodgelens.plans import exports


def lines_of(spark, folder):
    """The lines of a published folder, in the order of its files."""
    files = sorted(f for f in spark.read.text(folder).inputFiles())
    return [line for f in files for line in spark.sparkContext.textFile(f).collect()]


def test_latest_finished_run_is_current(spark, scratch_dir):
    schema = [("id", "bigint"), ("name", "string")]
    with pytest.raises(AnalysisException):
        exports.current_run(spark, scratch_dir, "job")
    first = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    exports.publish(first.coalesce(1), scratch_dir, "job", schema)
    assert lines_of(spark, exports.current_run(spark, scratch_dir, "job")) == ["id\tname", "1\ta", "2\t"]
    exports.publish(first.where("id = 2").withColumn("name", F.lit("b")), scratch_dir, "job", schema)
    assert [tuple(r) for r in exports.read_current(spark, scratch_dir, "job", schema).collect()] == [(2, "b")]
    # A run that has files but was never recorded, as after a failure, isn't read.
    exports.write_tsv(first, exports.new_run_folder(scratch_dir, "job"))
    assert [tuple(r) for r in exports.read_current(spark, scratch_dir, "job", schema).collect()] == [(2, "b")]


def test_published_rows_keep_tabs_and_their_text_does_not(spark, scratch_dir):
    # Made-up names with tabs, line breaks and characters that other formats would quote.
    names = ["a\tb", "a\r\nb", ' "q" ', "back\\slash", "é,ü", "", None]
    schema = [("id", "bigint"), ("name", "string")]
    rows = exports.publish(spark.createDataFrame(list(enumerate(names)), "id int, name string"), scratch_dir, "job", schema)
    assert [r.name for r in rows.orderBy("id").collect()] == names
    text = exports.read_current(spark, scratch_dir, "job", schema).orderBy("id").collect()
    assert [r.name for r in text] == ["a b", "a  b", *names[2:6], ""]


def test_later_job_reads_published_assignments(spark, tables, scratch_dir):
    listings = Q._listings(spark, tables)
    exports.export_neighbourhood_assignments(listings, Q._boundaries(spark, tables), scratch_dir)
    again = neighbourhoods.amenities_by_neighbourhood(listings, exports.current_assignments(spark, scratch_dir))
    assert sorted(again.collect()) == sorted(Q.neighbourhood_amenities(spark, tables).collect())


def test_amenities_file_has_header_and_order(spark, tables, scratch_dir):
    exports.export_neighbourhood_amenities(Q._listings(spark, tables), Q._boundaries(spark, tables), scratch_dir)
    header, *rows = lines_of(spark, exports.current_run(spark, scratch_dir, "neighbourhood_amenities"))
    assert header == "neighbourhood\tcity\tamenities"
    keys = [tuple(row.split("\t")[:2]) for row in rows]
    assert keys == sorted(keys) and len(keys) > 1


def test_answers_keep_tabs_and_their_text_does_not(spark, scratch_dir):
    # A made-up answer whose term holds a tab.
    answers = spark.createDataFrame([(1, 1, "a\tb", 0.5)], "request_id bigint, rank int, term string, tf_idf double")
    rejected = spark.createDataFrame([(2, "unknown listing")], "request_id bigint, reason string")
    typed = exports.publish_request_answers(spark, answers, rejected, scratch_dir, "job", exports.KEYWORDS_SCHEMA)
    assert typed.first().term == "a\tb"
    text = exports.read_current(spark, scratch_dir, "job", exports.KEYWORDS_SCHEMA, "answers")
    assert tuple(text.first()) == (1, 1, "a b", 0.5)
    reasons = exports.read_current(spark, scratch_dir, "job", exports.REJECTED_SCHEMA, "rejected")
    assert [tuple(r) for r in reasons.collect()] == [(2, "unknown listing")]
