"""Incremental jobs: results equal the batch computation, whatever the
batches, and a restart neither loses nor double counts rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lodgelens.operators import keywords, market, prepare, rankings
from lodgelens.streaming import incremental as I


def _rows(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, repr(v)) for v in r))


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files named like a table."""
    os.makedirs(folder, exist_ok=True)
    chunks = df.withColumn("__k", F.abs(F.hash(*df.columns)) % parts)
    for k in range(parts):
        chunk_dir = os.path.join(folder, f"chunk{k}")
        chunks.where(F.col("__k") == k).drop("__k").coalesce(1).write.parquet(chunk_dir)
    return [os.path.join(folder, f"chunk{k}") for k in range(parts)]


def _stream_of(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_market_summary_across_restart(spark, tables, scratch_dir):
    raw = spark.read.parquet(f"{tables}/listings.parquet")
    chunks = _split_into_files(raw, os.path.join(scratch_dir, "chunks"), 3)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    state, checkpoint = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "checkpoint")

    def add_chunk(k):
        for name in os.listdir(chunks[k]):
            if name.endswith(".parquet"):
                os.link(os.path.join(chunks[k], name), os.path.join(source, f"c{k}-{name}"))

    add_chunk(0)
    I.maintain(_stream_of(spark, raw.schema, source), I.market_partials, state, checkpoint)
    add_chunk(1)
    add_chunk(2)
    I.maintain(_stream_of(spark, raw.schema, source), I.market_partials, state, checkpoint)
    I.maintain(_stream_of(spark, raw.schema, source), I.market_partials, state, checkpoint)

    got = I.market_summary(I.committed_partials(spark, state, I.MARKET_PARTIAL))
    want = market.market_summary_by_city(prepare.prepare_listings(raw))
    assert _rows(got) == _rows(want)
    batches = spark.read.parquet(os.path.join(state, "ledger")).select("batch_id").distinct().count()
    assert batches >= 3


def test_replayed_batch_is_not_counted_twice(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    batch = spark.createDataFrame([("a b",), ("b",)], "description string")
    partials = I.document_frequency_partials
    # A batch that was written and committed, then replayed after a restart.
    spark.createDataFrame([(0, "first")], I.LEDGER_SCHEMA).write.parquet(os.path.join(state, "ledger"))
    partials(batch).write.parquet(os.path.join(state, "partials", "batch_id=0", "attempt=first"))
    assert I._committed(spark, state, 0)
    # An attempt that died before its ledger entry is ignored.
    partials(batch).write.parquet(os.path.join(state, "partials", "batch_id=1", "attempt=lost"))
    got = dict(I.document_frequency_totals(I.committed_partials(spark, state, I.DF_PARTIAL)).collect())
    assert got == {"a": 1, "b": 2}


def test_stream_jobs_equal_batch_on_table_folder(spark, tables, scratch_dir):
    listings = prepare.prepare_listings(spark.read.parquet(f"{tables}/listings.parquet"))
    calendar_stream = I.table_stream(spark, tables, "calendar")
    state, checkpoint = os.path.join(scratch_dir, "s1"), os.path.join(scratch_dir, "c1")
    I.maintain(calendar_stream, I.host_income_partials(listings), state, checkpoint)
    got = I.host_income_totals(I.committed_partials(spark, state, I.HOST_PARTIAL)).select(
        "city", "host_id", "host_name", "income")
    want = rankings.host_income(listings, spark.read.parquet(f"{tables}/calendar.parquet"), None).select(
        "city", "host_id", "host_name", "income")
    assert _rows(got) == _rows(want)

    reviews_stream = I.table_stream(spark, tables, "reviews")
    state, checkpoint = os.path.join(scratch_dir, "s2"), os.path.join(scratch_dir, "c2")
    I.maintain(reviews_stream, I.guest_booking_partials(listings), state, checkpoint)
    got = I.guest_booking_totals(I.committed_partials(spark, state, I.GUEST_PARTIAL))
    want = rankings.guest_bookings(listings, spark.read.parquet(f"{tables}/reviews.parquet"), None)
    assert _rows(got) == _rows(want.select("city", "reviewer_id", "reviewer_name", "bookings"))

    listing_stream = I.table_stream(spark, tables, "listings")
    state, checkpoint = os.path.join(scratch_dir, "s3"), os.path.join(scratch_dir, "c3")
    I.maintain(listing_stream, I.document_frequency_partials, state, checkpoint)
    got = I.document_frequency_totals(I.committed_partials(spark, state, I.DF_PARTIAL))
    want = keywords.document_frequencies(listings).select("term", "df")
    assert _rows(got) == _rows(want)


def test_compaction_keeps_totals(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    batches = [spark.createDataFrame(rows, "description string") for rows in
               ([("a b",), ("b",)], [("b c",)], [("a",), ("c c",)])]
    for batch_id, batch in enumerate(batches[:2]):
        I.document_frequency_partials(batch).write.parquet(
            os.path.join(state, "partials", f"batch_id={batch_id}", "attempt=x"))
        spark.createDataFrame([(batch_id, "x")], I.LEDGER_SCHEMA).write.mode("append").parquet(
            os.path.join(state, "ledger"))
    before = dict(I.document_frequency_totals(I.committed_partials(spark, state, I.DF_PARTIAL)).collect())
    I.compact(spark, state, I.DF_PARTIAL, I.merge_by_sum(["term"]))
    after = dict(I.document_frequency_totals(I.committed_partials(spark, state, I.DF_PARTIAL)).collect())
    assert before == after == {"a": 1, "b": 3, "c": 1}
    # A batch committed after the compaction is read on top of the base.
    I.document_frequency_partials(batches[2]).write.parquet(os.path.join(state, "partials", "batch_id=2", "attempt=y"))
    spark.createDataFrame([(2, "y")], I.LEDGER_SCHEMA).write.mode("append").parquet(os.path.join(state, "ledger"))
    final = dict(I.document_frequency_totals(I.committed_partials(spark, state, I.DF_PARTIAL)).collect())
    assert final == {"a": 2, "b": 3, "c": 2}
    I.compact(spark, state, I.DF_PARTIAL, I.merge_by_sum(["term"]))
    assert dict(I.document_frequency_totals(I.committed_partials(spark, state, I.DF_PARTIAL)).collect()) == final


def test_table_folder_grows_by_part_files(spark, tables, scratch_dir):
    calendar = spark.read.parquet(f"{tables}/calendar.parquet")
    early = F.col("date") < "2016-12-10"
    folder = f"{scratch_dir}/calendar.parquet"
    listings = prepare.prepare_listings(spark.read.parquet(f"{tables}/listings.parquet"))
    state, checkpoint = f"{scratch_dir}/state", f"{scratch_dir}/checkpoint"
    for rows in (calendar.where(early).repartition(3), calendar.where(~early | F.col("date").isNull()).repartition(2)):
        rows.write.mode("append").parquet(folder)
        I.maintain(I.table_stream(spark, scratch_dir, "calendar"), I.taken_day_partials, state, checkpoint)
        got = I.listing_income_totals(I.committed_partials(spark, state, I.TAKEN_PARTIAL), listings)
        assert _rows(got) == _rows(rankings.listing_income(listings, spark.read.parquet(folder)))


def test_readers_see_the_last_finished_result(spark, scratch_dir):
    with pytest.raises(LookupError):
        I.current_result(spark, scratch_dir)
    first, second = spark.range(3), spark.range(5)
    assert I.publish_result(first, scratch_dir).count() == 3
    opened = I.current_result(spark, scratch_dir)
    # The next version has files but isn't recorded yet.
    second.write.parquet(f"{scratch_dir}/results/version-2-unfinished")
    assert I.current_result(spark, scratch_dir).count() == 3
    I.publish_result(second, scratch_dir)
    assert (opened.count(), I.current_result(spark, scratch_dir).count()) == (3, 5)
