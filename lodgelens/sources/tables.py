"""Reading the rental tables from a folder of Parquet files.

A table folder holds one Parquet file (or directory) per table, named
``<table>.parquet``.  Parquet keeps column pruning and filter pushdown
available to every query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The rental tables a folder is expected to hold.
RENTAL_TABLES = (
    "listings", "calendar", "reviews", "neighbourhoods", "neighbourhood_truth",
    "alternative_requests", "keyword_requests", "listing_scrapes",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(table_path(base_dir, name))
