"""The batch rental report: every section of the market study in one run.

Sections: the cleaned listings, the column profile, listings per city, the
numeric summary, the market table per city, host statistics, the top hosts
by income and guests by bookings in the three report cities, the top
spender, neighbourhood assignments and their evaluation against truth
labels, amenities per neighbourhood and the New York price map.

The cleaned listings and the neighbourhood assignments feed most sections,
so each is written once as a table in the run folder and read back: later
sections start from those files instead of recomputing them, and the plan
lineage stays short, so a lost executor costs one stage, not the report.
Each section is written under the run folder; the report returns one row
per section with its row count and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators import market, neighbourhoods, prepare, rankings
from lodgelens.plans.exports import AMENITY_SCHEMA, ASSIGNMENT_SCHEMA, PRICE_MAP_SCHEMA, new_run_folder, record_run
from lodgelens.sources.tsv import write_tsv


def rental_report(
    spark: SparkSession,
    raw_listings: DataFrame,
    calendar: DataFrame,
    reviews: DataFrame,
    polygons: DataFrame,
    truth: DataFrame,
    output_root: str,
) -> DataFrame:
    """Run the whole report into a new run folder under ``output_root``.

    Returns section, rows and path for every section written.
    """
    run = new_run_folder(output_root, "rental_report")

    prepare.prepare_listings(raw_listings).write.parquet(f"{run}/listings")
    listings = spark.read.parquet(f"{run}/listings")
    neighbourhoods.assign_neighbourhoods(listings, polygons).write.parquet(f"{run}/assignments")
    assignments = spark.read.parquet(f"{run}/assignments")

    tables = {
        "distinct_counts": market.distinct_counts(listings),
        "listings_per_city": market.listings_per_city(listings),
        "numeric_summary": market.numeric_summary(listings),
        "market_summary_by_city": market.market_summary_by_city(listings),
        "avg_price_by_room_type": market.avg_price_by_room_type(listings),
        "host_summary": market.host_summary(listings),
        "top_hosts_by_income": rankings.top_hosts_by_income(listings, calendar),
        "top_guests_by_bookings": rankings.top_guests_by_bookings(listings, reviews),
        "top_guests_by_spend": rankings.top_guests_by_spend(listings, reviews),
        "neighbourhood_evaluation": neighbourhoods.label_agreement(
            assignments.where(F.col("city") == "Seattle"), truth),
    }
    for name, df in tables.items():
        df.write.parquet(f"{run}/{name}")

    sets = neighbourhoods.amenities_by_neighbourhood(listings, assignments)
    exports = {
        "neighbourhood_assignments": (assignments, ASSIGNMENT_SCHEMA),
        "neighbourhood_amenities": (
            sets.select("neighbourhood", "city", F.array_join("amenities", ",").alias("amenities"))
            .orderBy("neighbourhood", "city"),
            AMENITY_SCHEMA,
        ),
        "price_map": (neighbourhoods.price_map_points(listings), PRICE_MAP_SCHEMA),
    }
    for name, (df, schema) in exports.items():
        write_tsv(df.select([c for c, _ in schema]), f"{run}/{name}.tsv")
    record_run(spark, run)

    counts = [
        spark.read.parquet(f"{run}/{name}").select(
            F.lit(name).alias("section"), F.count(F.lit(1)).alias("rows"), F.lit(f"{run}/{name}").alias("path"))
        for name in ["listings", "assignments", *tables]
    ] + [
        spark.read.text(f"{run}/{name}.tsv").select(
            F.lit(name).alias("section"), (F.count(F.lit(1)) - 1).alias("rows"),
            F.lit(f"{run}/{name}.tsv").alias("path"))
        for name in exports
    ]
    summary = counts[0]
    for part in counts[1:]:
        summary = summary.unionByName(part)
    return summary
