"""Loading export files into tables.

Each job reads one export with its schema and writes a Parquet table into a
new folder given by the caller, then returns the table read back.  Calendar
tables are partitioned by date, so date filters (one stay date, one month)
read only their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators.prepare import PREPARED_COLUMNS, prepare_listings
from lodgelens.sources.geojson import read_polygons
from lodgelens.sources.tsv import read_tsv, read_tsv_with_schema

CALENDAR_COLUMNS = [("listing_id", "bigint"), ("date", "date"), ("available", "string")]
REVIEW_COLUMNS = [
    ("listing_id", "bigint"), ("id", "bigint"), ("date", "date"), ("reviewer_id", "bigint"),
    ("reviewer_name", "string"), ("comments", "string"),
]
VERTEX_COLUMNS = [
    ("feature_idx", "int"), ("neighbourhood", "string"), ("part_idx", "int"), ("ring_idx", "int"),
    ("vertex_idx", "int"), ("x", "double"), ("y", "double"),
]


# The most rows of a file.
RECORDS_PER_FILE = 50_000_000


def _ddl(columns) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)


def ingest_listings(spark: SparkSession, export_path: str, table_path: str) -> DataFrame:
    """Header-named listings export to the typed listings table.

    Only the header line is removed, quotes are plain text and a line with
    the wrong number of fields fails the run.
    """
    prepare_listings(read_tsv(spark, export_path)).write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(_ddl(PREPARED_COLUMNS)).parquet(table_path)


def ingest_calendar(spark: SparkSession, export_path: str, table_path: str) -> DataFrame:
    """Headerless calendar export to a calendar table partitioned by date.

    Each date's rows are gathered before writing, so that the number of files
    doesn't grow with the number of input tasks.  Adaptive execution splits a
    large date over as many tasks as its size asks for.
    """
    calendar = read_tsv_with_schema(spark, export_path, CALENDAR_COLUMNS)
    calendar.hint("rebalance", F.col("date")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).mode(
        "errorifexists").partitionBy("date").parquet(table_path)
    return spark.read.schema(_ddl(CALENDAR_COLUMNS)).parquet(table_path).select(
        *[name for name, _ in CALENDAR_COLUMNS])


def ingest_reviews(spark: SparkSession, export_path: str, table_path: str) -> DataFrame:
    """Headerless reviews export to a reviews table."""
    read_tsv_with_schema(spark, export_path, REVIEW_COLUMNS).write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(_ddl(REVIEW_COLUMNS)).parquet(table_path)


def ingest_neighbourhood_polygons(spark: SparkSession, geojson_path: str, table_path: str,
                                  name_property: str = "neighbourhood") -> DataFrame:
    """GeoJSON boundaries to the vertex table."""
    read_polygons(spark, geojson_path, name_property).write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(_ddl(VERTEX_COLUMNS)).parquet(table_path)


# Reference SQL (DuckDB): an ingested table equals the table it was exported from.
INGESTED_CALENDAR_SQL = "SELECT listing_id, date, available FROM calendar"
INGESTED_REVIEWS_SQL = "SELECT listing_id, id, date, reviewer_id, reviewer_name, comments FROM reviews"
