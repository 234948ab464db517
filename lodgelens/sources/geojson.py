"""Neighbourhood boundaries: GeoJSON features to a vertex table.

The vertex table has one row per ring vertex and keeps everything the
containment test needs: feature order (the first containing feature wins),
parts of multi-part features and rings (outer ring first, then holes):

    feature_idx int, neighbourhood string, part_idx int, ring_idx int,
    vertex_idx int, x double (longitude), y double (latitude)

``Polygon`` and ``MultiPolygon`` nest their coordinates to different depths;
the coordinates are kept as JSON text, a ``Polygon`` is wrapped in one more
bracket, and both are parsed with one ``from_json`` schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MULTIPOLYGON = "array<array<array<array<double>>>>"
_FEATURES_SCHEMA = (
    "type string, features array<struct<type: string, properties: map<string, string>, "
    "geometry: struct<type: string, coordinates: string>>>"
)


def parse_coordinates(geometry_type: Column, coordinates: Column) -> Column:
    """GeoJSON coordinates text as MultiPolygon arrays (parts, rings,
    positions); a Polygon becomes a one-part MultiPolygon, other geometry
    types and unreadable text give null."""
    as_multi = (
        F.when(geometry_type == "MultiPolygon", coordinates)
        .when(geometry_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]")))
    )
    return F.from_json(as_multi, _MULTIPOLYGON)


def _vertices(features: DataFrame) -> DataFrame:
    """Vertex table from (feature_idx, neighbourhood, geometry_type, coordinates text)."""
    parts = features.select(
        F.col("feature_idx").cast("int").alias("feature_idx"),
        "neighbourhood",
        F.posexplode(parse_coordinates(F.col("geometry_type"), F.col("coordinates"))).alias("part_idx", "part"),
    )
    rings = parts.select("feature_idx", "neighbourhood", "part_idx",
                         F.posexplode("part").alias("ring_idx", "ring"))
    points = rings.select("feature_idx", "neighbourhood", "part_idx", "ring_idx",
                          F.posexplode("ring").alias("vertex_idx", "xy"))
    return points.select(
        "feature_idx", "neighbourhood",
        F.col("part_idx").cast("int"), F.col("ring_idx").cast("int"), F.col("vertex_idx").cast("int"),
        F.try_element_at("xy", F.lit(1)).alias("x"), F.try_element_at("xy", F.lit(2)).alias("y"),
    )


def polygon_vertices(neighbourhoods: DataFrame) -> DataFrame:
    """Vertex table from a neighbourhoods table (feature_idx, neighbourhood,
    geometry_type, coordinates as GeoJSON text)."""
    return _vertices(neighbourhoods)


def read_polygons(spark: SparkSession, path: str, name_property: str = "neighbourhood") -> DataFrame:
    """Vertex table from a GeoJSON FeatureCollection file.

    ``feature_idx`` is the feature's position in the file; the name is the
    property called ``name_property`` (not chosen by position).  A feature
    with empty coordinates gives no rows.  A FeatureCollection is one JSON
    document, so each file is read by one task; boundary files are small.
    """
    doc = spark.read.schema(_FEATURES_SCHEMA).option("multiLine", True).json(path)
    features = doc.select(F.posexplode("features").alias("feature_idx", "f")).select(
        "feature_idx",
        F.col("f.properties").getItem(name_property).alias("neighbourhood"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )
    return _vertices(features)


# Reference SQL (DuckDB) for the vertex table of a neighbourhoods table,
# used by the tests to check the readers above.
POLYGON_VERTICES_SQL = (
    "WITH geo AS (SELECT feature_idx, neighbourhood, json_transform(CASE WHEN geometry_type = 'Polygon' "
    "THEN '[' || coordinates || ']' ELSE coordinates END, '[[[[\"DOUBLE\"]]]]') AS g FROM neighbourhoods "
    "WHERE geometry_type IN ('Polygon', 'MultiPolygon')), "
    "parts AS (SELECT feature_idx, neighbourhood, g, unnest(range(1, len(g) + 1)) AS p FROM geo), "
    "rings AS (SELECT feature_idx, neighbourhood, g, p, unnest(range(1, len(g[p]) + 1)) AS r FROM parts), "
    "verts AS (SELECT feature_idx, neighbourhood, g, p, r, unnest(range(1, len(g[p][r]) + 1)) AS v FROM rings) "
    "SELECT feature_idx::INTEGER AS feature_idx, neighbourhood, (p - 1)::INTEGER AS part_idx, "
    "(r - 1)::INTEGER AS ring_idx, (v - 1)::INTEGER AS vertex_idx, g[p][r][v][1] AS x, g[p][r][v][2] AS y "
    "FROM verts"
)
