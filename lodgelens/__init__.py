"""lodgelens: short-term rental analytics as Spark DataFrame jobs.

The package turns raw rental exports (listings, calendars, reviews and
neighbourhood boundaries) into typed tables, market and host statistics,
income and guest rankings, neighbourhood assignments, TF-IDF keywords and
listing recommendations.  Every operator is a function from DataFrames to a
DataFrame built from native Spark expressions, so Catalyst can prune, push
down and plan the work across a cluster.

Layout:
    sources/    readers and writers (tab-separated exports, GeoJSON, tables)
    functions/  column expressions shared by operators (cleaning, geometry)
    operators/  the relational building blocks
    plans/      multi-step jobs: request batches, exports, ingestion, report
    streaming/  incremental versions of the aggregations
    queries     one entry point per named query, taking a table folder
"""

__version__ = "0.1.0"
