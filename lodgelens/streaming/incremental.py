"""Incremental aggregations over appended rows with Structured Streaming.

Each job reads a table as a stream of appended files and keeps a result
table current.  Every micro-batch is reduced to partial aggregates (counts
and sums, which merge by addition); the partials of batch ``b`` are written
under ``<state>/partials/batch_id=b/attempt=<id>`` and then recorded in a
small commit ledger.  The result is the sum of the committed partials.

Exactly once, across stops and restarts:
  * the stream's checkpoint decides which files form batch ``b``, and a
    restarted query replays an unfinished batch with the same files;
  * a batch already in the ledger is skipped, so a replay never counts
    twice; an attempt that died before its ledger entry is ignored by
    readers, so a half-written attempt never counts at all.

No state lives in executor memory, so the number of keys (guests, terms)
is bounded only by storage, and late rows simply count when they arrive.
Readers merge partials with one aggregation that Spark combines map-side;
``compact`` folds committed batches into a base snapshot so the number of
files read stays bounded as batches accumulate.

After each run the merged result is published as a table of its own, in a new
version.  ``current_result`` opens the last one that was finished, so other
jobs can read it at any time, also while the next version is being written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import description_tokens, normalized_description
from lodgelens.operators import keywords, market, prepare, rankings
from lodgelens.operators.prepare import WITH_PREPARED

LEDGER_SCHEMA = "batch_id bigint, attempt string"


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of a table folder read as a stream of appended Parquet files.

    A table stored as a folder grows by part files, and each new one is new
    input.  A table that is one file, ``<name>.parquet``, is read once.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return (
        reader
        .option("pathGlobFilter", f"{name}.parquet")
        .parquet(tables_dir)
    )


def _ledger(spark: SparkSession, state: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{state}/ledger")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _committed(spark: SparkSession, state: str, batch_id: int) -> bool:
    return _ledger(spark, state).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def maintain(
    stream: DataFrame,
    partials: Callable[[DataFrame], DataFrame],
    state: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Run ``stream`` and store each batch's ``partials`` under ``state``.

    With ``available_now`` the query processes every file present and
    stops; otherwise it keeps running and the caller owns the handle.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _committed(spark, state, batch_id):
            return
        attempt = uuid.uuid4().hex
        partials(batch).write.mode("errorifexists").parquet(
            f"{state}/partials/batch_id={batch_id}/attempt={attempt}"
        )
        spark.createDataFrame([(batch_id, attempt)], LEDGER_SCHEMA).write.mode("append").parquet(
            f"{state}/ledger"
        )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


BASE_LEDGER_SCHEMA = "upto bigint, snapshot string"


def _bases(spark: SparkSession, state: str) -> DataFrame:
    try:
        return spark.read.schema(BASE_LEDGER_SCHEMA).parquet(f"{state}/bases")
    except AnalysisException:
        return spark.createDataFrame([], BASE_LEDGER_SCHEMA)


def committed_partials(spark: SparkSession, state: str, schema: str, through: int | None = None) -> DataFrame:
    """Partials of committed batches only (one attempt per batch), read on
    top of the newest compacted base, if any; ``through`` stops at a batch."""
    latest = _bases(spark, state).orderBy(F.col("upto").desc()).limit(1).collect()
    upto = latest[0]["upto"] if latest else -1
    ledger = _ledger(spark, state).where(F.col("batch_id") > upto)
    if through is not None:
        ledger = ledger.where(F.col("batch_id") <= through)
    winners = ledger.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    try:
        parts = spark.read.option("basePath", f"{state}/partials").schema(
            f"{schema}, batch_id bigint, attempt string").parquet(f"{state}/partials")
        parts = parts.join(winners, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
    except AnalysisException:
        parts = spark.createDataFrame([], schema)
    if latest:
        parts = spark.read.schema(schema).parquet(f"{state}/base/{latest[0]['snapshot']}").unionByName(parts)
    return parts


def compact(spark: SparkSession, state: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Fold every committed batch into one new base snapshot.

    ``merge`` combines partials into partials of the same schema (the job's
    sum by key).  The snapshot is written into a new folder and then
    recorded; readers switch to it only once it is recorded, and nothing
    earlier is removed, so a compaction that dies half way changes nothing.
    Run it between stream runs.
    """
    done = _ledger(spark, state).agg(F.max("batch_id")).first()[0]
    if done is None:
        return
    latest = _bases(spark, state).agg(F.max("upto")).first()[0]
    if latest is not None and latest >= done:
        return
    snapshot = f"upto-{done}-{uuid.uuid4().hex}"
    current = committed_partials(spark, state, schema, through=done)
    columns = [field.split()[0] for field in schema.split(", ")]
    merge(current).select(columns).write.mode("errorifexists").parquet(f"{state}/base/{snapshot}")
    spark.createDataFrame([(done, snapshot)], BASE_LEDGER_SCHEMA).write.mode("append").parquet(f"{state}/bases")


def compact_when_due(spark: SparkSession, state: str, schema: str, keys: list[str], every: int = 64) -> None:
    """Compact once ``every`` committed batches have accumulated on top of
    the newest base."""
    upto = _bases(spark, state).agg(F.max("upto")).first()[0]
    pending = _ledger(spark, state).where(F.col("batch_id") > (upto if upto is not None else -1)).count()
    if pending >= every:
        compact(spark, state, schema, merge_by_sum(keys))


def merge_by_sum(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge for ``compact``: partials summed per key, same columns."""
    def merge(partials: DataFrame) -> DataFrame:
        values = [c for c in partials.columns if c not in keys]
        return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])
    return merge


RESULT_LEDGER_SCHEMA = "version bigint, folder string"


def _versions(spark: SparkSession, state: str) -> DataFrame:
    try:
        return spark.read.schema(RESULT_LEDGER_SCHEMA).parquet(f"{state}/versions")
    except AnalysisException:
        return spark.createDataFrame([], RESULT_LEDGER_SCHEMA)


def publish_result(result: DataFrame, state: str) -> DataFrame:
    """Write ``result`` as the next version of the job's result table and return it.

    The version is recorded once all its files are there; earlier versions stay."""
    spark = result.sparkSession
    version = (_versions(spark, state).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"version-{version}-{uuid.uuid4().hex}"
    result.write.mode("errorifexists").parquet(f"{state}/results/{folder}")
    spark.createDataFrame([(version, folder)], RESULT_LEDGER_SCHEMA).write.mode("append").parquet(f"{state}/versions")
    return spark.read.schema(result.schema).parquet(f"{state}/results/{folder}")


def current_result(spark: SparkSession, state: str) -> DataFrame:
    """The job's result table as last published; an error if there is none."""
    latest = _versions(spark, state).orderBy(F.desc("version"), "folder").first()
    if latest is None:
        raise LookupError(f"no result has been published under {state}")
    return spark.read.parquet(f"{state}/results/{latest.folder}")


# -- the jobs ------------------------------------------------------------------

MARKET_PARTIAL = (
    "city string, listings bigint, price_sum double, price_n bigint, rate_sum double, rate_n bigint, "
    "nights double, spend double"
)


def market_partials(batch: DataFrame) -> DataFrame:
    """Per-city sums and counts of one batch of raw listing rows."""
    listings = prepare.prepare_listings(batch)
    return listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("price").alias("price_sum"), F.count("price").alias("price_n"),
        F.sum("reviews_per_month").alias("rate_sum"), F.count("reviews_per_month").alias("rate_n"),
        F.sum(market.nights_term()).alias("nights"), F.sum(market.spend_term()).alias("spend"),
    )


def market_summary(partials: DataFrame) -> DataFrame:
    """The per-city market table from merged partials."""
    merged = partials.groupBy("city").agg(
        F.sum("listings").alias("listings"),
        F.sum("price_sum").alias("price_sum"), F.sum("price_n").alias("price_n"),
        F.sum("rate_sum").alias("rate_sum"), F.sum("rate_n").alias("rate_n"),
        F.sum("nights").alias("nights_per_year"), F.sum("spend").alias("spend_per_year"),
    )
    return merged.select(
        "city", F.col("listings").cast("bigint"),
        F.try_divide("price_sum", "price_n").alias("avg_price"),
        F.try_divide("rate_sum", "rate_n").alias("avg_reviews_per_month"),
        "nights_per_year", "spend_per_year",
    )


DF_PARTIAL = "term string, df bigint"


def document_frequency_partials(batch: DataFrame) -> DataFrame:
    """Rows holding each term in one batch of raw listing rows."""
    terms = batch.select(
        F.explode(F.array_distinct(description_tokens(normalized_description("description")))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def document_frequency_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("term").agg(F.sum("df").cast("bigint").alias("df"))


GUEST_PARTIAL = "city string, reviewer_id bigint, reviewer_name string, bookings bigint"


def guest_booking_partials(listings: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Bookings per city and guest in one batch of review rows, against the
    typed listings read whole."""
    def partials(batch: DataFrame) -> DataFrame:
        return rankings.guest_bookings(listings, batch, None)
    return partials


def guest_booking_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("city", "reviewer_id", "reviewer_name").agg(
        F.sum("bookings").cast("bigint").alias("bookings"))


HOST_PARTIAL = "city string, host_id bigint, host_name string, taken_days bigint, income double"


def host_income_partials(listings: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Taken-day pairs and income per city and host in one batch of
    calendar rows."""
    def partials(batch: DataFrame) -> DataFrame:
        income = rankings.host_income(listings, batch, None)
        return income.select("city", "host_id", "host_name", F.col("taken_days").cast("bigint"), "income")
    return partials


def host_income_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("city", "host_id", "host_name").agg(
        F.sum("taken_days").cast("bigint").alias("taken_days"), F.sum("income").alias("income"))


TAKEN_PARTIAL = "listing_id bigint, taken_days bigint"


def taken_day_partials(batch: DataFrame) -> DataFrame:
    """Taken calendar rows per listing in one batch."""
    return rankings.taken_days(batch)


def listing_income_totals(partials: DataFrame, listings: DataFrame) -> DataFrame:
    days = partials.groupBy("listing_id").agg(F.sum("taken_days").cast("bigint").alias("taken_days"))
    prices = listings.groupBy("id").agg(F.sum("price").alias("price_sum"))
    joined = days.join(prices, days.listing_id == prices.id)
    return joined.select("listing_id", "taken_days", (F.col("taken_days") * F.col("price_sum")).alias("income"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): once every row has arrived, each result equals the
# batch computation over the whole table.

STREAMING_MARKET_SUMMARY_SQL = market.MARKET_SUMMARY_BY_CITY_SQL
STREAMING_DOCUMENT_FREQUENCIES_SQL = keywords.DOCUMENT_COUNTS_SQL
STREAMING_GUEST_BOOKINGS_SQL = WITH_PREPARED + (
    "SELECT l.city, r.reviewer_id, r.reviewer_name, count(*) AS bookings FROM reviews r "
    "JOIN prepared l ON r.listing_id = l.id GROUP BY l.city, r.reviewer_id, r.reviewer_name"
)
STREAMING_HOST_INCOME_SQL = WITH_PREPARED + (
    "SELECT l.city, l.host_id, l.host_name, count(*) AS taken_days, sum(l.price) AS income "
    "FROM prepared l JOIN calendar c ON c.listing_id = l.id WHERE c.available = 'f' "
    "GROUP BY l.city, l.host_id, l.host_name"
)
STREAMING_LISTING_INCOME_SQL = rankings.LISTING_INCOME_SQL
