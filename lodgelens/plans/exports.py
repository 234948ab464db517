"""Published files: neighbourhood assignments, neighbourhood amenities, the
New York price map, and answers to request batches.

Each export writes UTF-8 tab-separated text with a header line into a new
run folder ``<root>/<job>/run-<UTC time>-<id>``.  Once all its files are there,
the run is recorded as finished.  The finished run that started last is the
job's current output: ``current_run`` finds it, ``current_assignments`` and
``read_current`` read it for later jobs.  A failed run is never recorded, and
earlier runs are left untouched for the caller's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators import neighbourhoods
from lodgelens.session import saved
from lodgelens.sources.tsv import read_tsv_with_schema, write_tsv


def new_run_folder(root: str, job: str) -> str:
    """A fresh, time-ordered folder for one run of ``job`` under ``root``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def record_run(spark: SparkSession, folder: str) -> None:
    """Record the run in ``folder`` as finished."""
    job_folder, run = folder.rsplit("/", 1)
    spark.range(0, 1, 1, 1).select(F.lit(run).alias("run")).write.mode("append").text(f"{job_folder}/finished")


def current_run(spark: SparkSession, root: str, job: str) -> str:
    """The folder of the job's current output; an error if no run has finished."""
    job_folder = f"{root.rstrip('/')}/{job}"
    return f"{job_folder}/{spark.read.text(f'{job_folder}/finished').agg(F.max('value')).first()[0]}"


def read_current(spark: SparkSession, root: str, job: str, schema: list[tuple[str, str]], part: str = "") -> DataFrame:
    """The job's current output, typed.  Request batches have the parts
    ``answers`` and ``rejected``."""
    return read_tsv_with_schema(spark, f"{current_run(spark, root, job)}/{part}".rstrip("/"), schema, header=True)


def publish(df: DataFrame, root: str, job: str, schema: list[tuple[str, str]], order_by: tuple[str, ...] = ()) -> DataFrame:
    """Make ``df`` the job's current output, in order of ``order_by`` if given, and return its typed rows.

    They are computed once, so what is returned is what was published, except
    that in the text a tab or line break inside a value is a blank."""
    typed = saved(df.select([F.col(name).cast(dtype).alias(name) for name, dtype in schema]), job)
    folder = new_run_folder(root, job)
    write_tsv(typed.orderBy(*order_by) if order_by else typed, folder, header=True)
    record_run(df.sparkSession, folder)
    return typed


ASSIGNMENT_SCHEMA = [("id", "bigint"), ("neighbourhood", "string"), ("city", "string")]
PRICE_MAP_SCHEMA = [("id", "bigint"), ("lat", "double"), ("lon", "double"), ("price", "double")]
AMENITY_SCHEMA = [("neighbourhood", "string"), ("city", "string"), ("amenities", "string")]
ALTERNATIVES_SCHEMA = [
    ("request_id", "bigint"), ("rank", "int"), ("listing_id", "bigint"), ("listing_name", "string"),
    ("number_of_common_amenities", "int"), ("distance", "double"), ("price", "double"),
]
KEYWORDS_SCHEMA = [("request_id", "bigint"), ("rank", "int"), ("term", "string"), ("tf_idf", "double")]
REJECTED_SCHEMA = [("request_id", "bigint"), ("reason", "string")]


def export_neighbourhood_assignments(listings: DataFrame, polygons: DataFrame, root: str) -> DataFrame:
    """Publish id, neighbourhood, city of every listing row."""
    assignments = neighbourhoods.assign_neighbourhoods(listings, polygons)
    return publish(assignments, root, "neighbourhood_assignments", ASSIGNMENT_SCHEMA)


def current_assignments(spark: SparkSession, root: str) -> DataFrame:
    """The neighbourhoods published last, for jobs that need them without
    locating every listing again, such as keywords or amenities per neighbourhood."""
    return read_current(spark, root, "neighbourhood_assignments", ASSIGNMENT_SCHEMA)


def export_neighbourhood_amenities(listings: DataFrame, polygons: DataFrame, root: str) -> DataFrame:
    """Publish the distinct amenities per neighbourhood and city, rows
    ordered by neighbourhood, each set joined by ','; return them as lists."""
    assignments = neighbourhoods.assign_neighbourhoods(listings, polygons)
    sets = saved(neighbourhoods.amenities_by_neighbourhood(listings, assignments), "amenity-sets")
    text = sets.select("neighbourhood", "city", F.array_join("amenities", ",").alias("amenities"))
    publish(text, root, "neighbourhood_amenities", AMENITY_SCHEMA, ("neighbourhood", "city"))
    return sets


def export_price_map(listings: DataFrame, root: str, city: str = "New York") -> DataFrame:
    """Publish id, lat, lon, price of one city's listings for a price map."""
    points = neighbourhoods.price_map_points(listings, city)
    return publish(points, root, "price_map", PRICE_MAP_SCHEMA)


def publish_request_answers(
    spark: SparkSession, answers: DataFrame, rejected: DataFrame, root: str, job: str,
    schema: list[tuple[str, str]],
) -> DataFrame:
    """Write a batch's answers and its rejected requests (with reasons)
    side by side in one run folder.  The answers returned are the typed rows:
    in the text, a tab or line break inside a value is a blank."""
    folder = new_run_folder(root, job)
    write_tsv(rejected.select([name for name, _ in REJECTED_SCHEMA]), f"{folder}/rejected", header=True)
    typed = saved(answers.select([F.col(name).cast(dtype).alias(name) for name, dtype in schema]), job)
    write_tsv(typed, f"{folder}/answers", header=True)
    record_run(spark, folder)
    return typed
