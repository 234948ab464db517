"""Point-in-polygon assignment of listings to neighbourhoods, and the reports
built on it.

Containment is the even-odd (ray casting) rule on rings read as closed: an
edge (x1, y1)-(x2, y2) counts for point (x, y) when
``min(y1,y2) < y <= max(y1,y2)``, ``x <= max(x1,x2)`` and either ``x1 = x2`` or
``x <= (y-y1)(x2-x1)/(y2-y1) + x1`` (in that arithmetic order); the point is
inside when an odd number of edges count.  A square's top and right edges are
inside, its bottom and left edges outside.

Plan: each polygon ("shape") gets a bounding box, and the box is exploded to
the grid cells it covers.  Cells with their shapes (sorted by feature order)
form a small table that is broadcast after its size is checked; listings are
joined to it on their own cell, so listings are never shuffled, duplicate
rows survive, and the parity test runs only against the few shapes of one
cell.  Above the size limit the same plan runs as a shuffle join on the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import amenity_export_pieces
from lodgelens.functions.skew import join_spreading_hot_keys
from lodgelens.operators.prepare import PREPARED_LISTINGS_SQL
from lodgelens.sources.geojson import parse_coordinates

# Grid cell size in degrees for the spatial join.  Cells about the size of
# a neighbourhood keep both the number of cells per shape and the number of
# shapes per cell small.
DEFAULT_CELL_DEG = 0.05
# Most polygon edges (summed over the cells that repeat them) that may be
# broadcast to every task; a city's boundaries hold a few thousand.
BROADCAST_EDGE_LIMIT = 2_000_000


def _ring_edges(ring: Column) -> Column:
    """Edges of a ring given as [x, y] positions, closing it from the last
    position back to the first; an empty ring has no edges."""
    n = F.size(ring)

    def coord(i: Column, axis: int) -> Column:
        return F.try_element_at(F.try_element_at(ring, i + 1), F.lit(axis + 1))

    edges = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.struct(
            coord(i, 0).alias("x1"), coord(i, 1).alias("y1"),
            coord(F.pmod(i + 1, n), 0).alias("x2"), coord(F.pmod(i + 1, n), 1).alias("y2"),
        ),
    )
    return F.when(n > 0, edges).otherwise(F.array().cast(
        "array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def _shapes_from_geometry(boundaries: DataFrame, full_geometry: bool) -> DataFrame:
    """Shapes straight from a boundaries table (coordinates as GeoJSON
    text): one row per polygon, built row by row without a shuffle."""
    parts = boundaries.select(
        F.col("feature_idx").cast("int").alias("feature_idx"), "neighbourhood",
        F.posexplode(parse_coordinates(F.col("geometry_type"), F.col("coordinates"))).alias("part_idx", "rings"),
    )
    if not full_geometry:
        parts = parts.where(F.col("part_idx") == 0).withColumn("rings", F.slice("rings", 1, 1))
    positions = F.flatten(F.col("rings"))
    xs = F.transform(positions, lambda p: F.try_element_at(p, F.lit(1)))
    ys = F.transform(positions, lambda p: F.try_element_at(p, F.lit(2)))
    return parts.select(
        "feature_idx", "neighbourhood", F.col("part_idx").cast("int").alias("part_idx"),
        F.flatten(F.transform("rings", _ring_edges)).alias("edges"),
        F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
        F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"),
    ).where(F.size("edges") > 0)


def _shapes_from_vertices(vertices: DataFrame, full_geometry: bool) -> DataFrame:
    """Shapes from a vertex table (one row per ring vertex)."""
    v = vertices if full_geometry else vertices.where((F.col("part_idx") == 0) & (F.col("ring_idx") == 0))
    rings = v.groupBy("feature_idx", "neighbourhood", "part_idx", "ring_idx").agg(
        F.array_sort(F.collect_list(F.struct("vertex_idx", "x", "y"))).alias("points"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
    )
    rings = rings.withColumn("edges", _ring_edges(F.transform("points", lambda p: F.array(p["x"], p["y"]))))
    return rings.groupBy("feature_idx", "neighbourhood", "part_idx").agg(
        F.flatten(F.collect_list("edges")).alias("edges"),
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"),
    )


def polygon_shapes(polygons: DataFrame, full_geometry: bool = False) -> DataFrame:
    """One row per polygon that takes part in containment tests:
    feature_idx, part_idx, neighbourhood, bounding box and edge list.

    ``polygons`` is either a boundaries table (feature_idx, neighbourhood,
    geometry_type, coordinates as GeoJSON text) or a vertex table
    (feature_idx, neighbourhood, part_idx, ring_idx, vertex_idx, x, y).
    By default only the first ring of each feature's first polygon counts.
    With ``full_geometry`` every part is a shape and its edges are those of
    all its rings (outer ring and holes), so a point in a hole is outside.
    """
    if "coordinates" in polygons.columns:
        return _shapes_from_geometry(polygons, full_geometry)
    return _shapes_from_vertices(polygons, full_geometry)


def shape_cells(shapes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Grid cells with the shapes whose bounding box touches them, sorted
    by feature order: cx, cy, shapes array."""
    size = F.lit(cell_deg)
    exploded = shapes.select(
        F.explode(F.sequence(F.floor(F.col("min_x") / size), F.floor(F.col("max_x") / size))).alias("cx"),
        F.sequence(F.floor(F.col("min_y") / size), F.floor(F.col("max_y") / size)).alias("cys"),
        F.struct("feature_idx", "part_idx", "neighbourhood", "min_x", "max_x", "min_y", "max_y", "edges")
        .alias("shape"),
    ).select("cx", F.explode("cys").alias("cy"), "shape")
    return exploded.groupBy("cx", "cy").agg(F.array_sort(F.collect_list("shape")).alias("shapes"))


def crossings(edges: Column, x: Column, y: Column) -> Column:
    """Number of ring edges a horizontal ray from (x, y) crosses under the
    even-odd rule above."""
    def counts(e: Column) -> Column:
        in_band = (F.least(e["y1"], e["y2"]) < y) & (y <= F.greatest(e["y1"], e["y2"]))
        left_of = x <= F.greatest(e["x1"], e["x2"])
        vertical = e["x1"] == e["x2"]
        # The band test guarantees y1 != y2 before the division is evaluated.
        x_cross = (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"]) + e["x1"]
        hit = F.when(in_band & left_of, vertical | (x <= x_cross)).otherwise(F.lit(False))
        return F.when(hit, 1).otherwise(0)
    return F.aggregate(edges, F.lit(0), lambda acc, e: acc + counts(e))


def _contains(shape: Column, x: Column, y: Column) -> Column:
    in_box = (
        (shape["min_x"] <= x) & (x <= shape["max_x"]) & (shape["min_y"] <= y) & (y <= shape["max_y"])
    )
    return F.when(in_box, F.pmod(crossings(shape["edges"], x, y), 2) == 1).otherwise(F.lit(False))


def _cell_table(polygons: DataFrame, full_geometry: bool, cell_deg: float) -> tuple[DataFrame, bool]:
    """The cell table, and whether it may be broadcast: the edges it repeats
    across cells are within BROADCAST_EDGE_LIMIT (checked on the shapes, before grouping)."""
    shapes = polygon_shapes(polygons, full_geometry)
    size = F.lit(cell_deg)
    span_x = F.floor(F.col("max_x") / size) - F.floor(F.col("min_x") / size) + 1
    span_y = F.floor(F.col("max_y") / size) - F.floor(F.col("min_y") / size) + 1
    repeated_edges = shapes.agg(F.sum(span_x * span_y * F.size("edges"))).first()[0] or 0
    return shape_cells(shapes, cell_deg), repeated_edges <= BROADCAST_EDGE_LIMIT


def with_neighbourhood(
    listings: DataFrame, polygons: DataFrame, full_geometry: bool = False, cell_deg: float = DEFAULT_CELL_DEG
) -> DataFrame:
    """Listings with a ``neighbourhood`` column: the name of the containing
    feature with the lowest feature_idx, '' when none contains the point or
    a coordinate is null.  Point (x, y) is (longitude, latitude).

    Listings stay where they are while the cell table is small.  Otherwise they
    move by cell; a cell that holds very many of them is split over several
    tasks, and listings without coordinates are spread over all."""
    size = F.lit(cell_deg)
    points = listings.withColumns({
        "__cx": F.floor(F.col("longitude") / size),
        "__cy": F.floor(F.col("latitude") / size),
    })
    cells, small = _cell_table(polygons, full_geometry, cell_deg)
    cells = cells.withColumnsRenamed({"cx": "__cx", "cy": "__cy"})
    if small:
        joined = points.join(F.broadcast(cells), ["__cx", "__cy"], "left")
    else:
        # A null row matches no cell, whatever its column; different columns keep such listings apart.
        lost = F.col("longitude").isNull() | F.col("latitude").isNull()
        spread = points.withColumns({
            "__cx": F.when(lost, F.xxhash64(*listings.columns)).otherwise(F.col("__cx")),
            "__cy": F.when(~lost, F.col("__cy")),
        })
        joined = join_spreading_hot_keys(spread, cells, ["__cx", "__cy"], how="left")
    x, y = F.col("longitude"), F.col("latitude")
    matches = F.filter("shapes", lambda s: _contains(s, x, y))
    name = F.coalesce(F.try_element_at(matches, F.lit(1))["neighbourhood"], F.lit(""))
    return joined.withColumn("neighbourhood", name).drop("__cx", "__cy", "shapes")


def assign_neighbourhoods(
    listings: DataFrame, polygons: DataFrame, full_geometry: bool = False, cell_deg: float = DEFAULT_CELL_DEG
) -> DataFrame:
    """id, neighbourhood, city for every listing row (repeats kept);
    ``polygons`` as in ``polygon_shapes``."""
    return with_neighbourhood(listings, polygons, full_geometry, cell_deg).select("id", "neighbourhood", "city")


def avg_price_by_neighbourhood(listings: DataFrame, polygons: DataFrame) -> DataFrame:
    """Listing rows and mean price per (neighbourhood, city); '' groups the
    unassigned listings."""
    assigned = with_neighbourhood(listings.select("id", "city", "price", "latitude", "longitude"), polygons)
    return assigned.groupBy("neighbourhood", "city").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price")
    )


def market_report(listings: DataFrame, calendar: DataFrame, reviews: DataFrame, polygons: DataFrame) -> DataFrame:
    """Per (neighbourhood, city): listing rows, hosts, mean price, taken and open
    calendar days, occupancy, income from taken days at list price, and bookings.

    Every listing row counts with every calendar and review row of its id.
    Both tables are reduced to one row a listing before they meet the listings.
    """
    days = calendar.groupBy(F.col("listing_id").alias("id")).agg(
        F.count_if(F.col("available") == "f").alias("taken"), F.count_if(F.col("available") == "t").alias("open"))
    booked = reviews.groupBy(F.col("listing_id").alias("id")).agg(F.count(F.lit(1)).alias("booked"))
    located = with_neighbourhood(listings.select("id", "host_id", "city", "price", "latitude", "longitude"), polygons)
    rows = located.join(days, "id", "left").join(booked, "id", "left")
    none = F.lit(0).cast("bigint")
    totals = rows.groupBy("neighbourhood", "city").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("host_id").alias("hosts"), F.avg("price").alias("avg_price"),
        F.coalesce(F.sum("taken"), none).alias("taken_days"), F.coalesce(F.sum("open"), none).alias("open_days"),
        F.sum(F.when(F.col("taken") > 0, F.col("price") * F.col("taken"))).alias("income"),
        F.coalesce(F.sum("booked"), none).alias("bookings"))
    occupancy = F.try_divide(F.col("taken_days").cast("double"), F.col("taken_days") + F.col("open_days"))
    return totals.select("neighbourhood", "city", "listings", "hosts", "avg_price", "taken_days", "open_days",
                         occupancy.alias("occupancy"), "income", "bookings")


def label_agreement(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """Compare predicted (id, neighbourhood) rows with truth labels.

    total: predicted rows; different: pairs of a predicted and a truth row
    with equal id and different labels; unmatched: predicted rows without a
    truth row (they count as agreeing); agreement: (total - different) /
    total; missing_labels: truth labels never predicted, sorted.  One
    aggregation over a union yields the single row without a cross join.
    """
    per_label = predicted.groupBy("id", "neighbourhood").agg(F.count(F.lit(1)).alias("n"))
    labels = truth.select("id", F.col("neighbourhood").alias("truth_label"))
    paired = per_label.join(labels, "id", "left")
    stats = paired.groupBy("id", "neighbourhood", "n").agg(
        F.count("truth_label").alias("truth_rows"),
        F.count_if(F.col("truth_label") != F.col("neighbourhood")).alias("differ_rows"),
    ).select(
        F.col("n").alias("total"),
        (F.col("n") * F.col("differ_rows")).alias("different"),
        F.when(F.col("truth_rows") == 0, F.col("n")).otherwise(F.lit(0)).alias("unmatched"),
        F.lit(None).cast("string").alias("label"),
    )
    predicted_labels = predicted.select(F.col("neighbourhood").alias("label")).distinct()
    missing = (
        truth.select(F.col("neighbourhood").alias("label")).where(F.col("label").isNotNull()).distinct()
        .join(predicted_labels, "label", "left_anti")
        .select(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("different"),
                F.lit(0).cast("bigint").alias("unmatched"), "label")
    )
    combined = stats.unionByName(missing).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("different"), F.lit(0)).cast("bigint").alias("different"),
        F.coalesce(F.sum("unmatched"), F.lit(0)).cast("bigint").alias("unmatched"),
        F.array_sort(F.collect_list("label")).alias("missing_labels"),
    )
    return combined.select(
        "total", "different", "unmatched",
        F.try_divide((F.col("total") - F.col("different")).cast("double"), F.col("total")).alias("agreement"),
        "missing_labels",
    )


def missing_labels(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """Distinct truth labels that no predicted row carries."""
    return truth.select("neighbourhood").distinct().subtract(predicted.select("neighbourhood").distinct())


def neighbourhood_evaluation(
    listings: DataFrame, polygons: DataFrame, truth: DataFrame, city: str = "Seattle"
) -> DataFrame:
    """Agreement of the computed neighbourhoods of one city with truth labels."""
    predicted = assign_neighbourhoods(listings.where(F.col("city") == city), polygons)
    return label_agreement(predicted, truth)


def amenities_by_neighbourhood(listings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Distinct amenities per (assigned neighbourhood, listing city).

    Each listing row pairs with every assignment row of its id.  Amenity
    text is split at commas with '"', '{' and '}' deleted; sets are sorted
    by code point.  Both sides are reduced to distinct rows before the join
    (sets do not depend on multiplicity) and pieces are deduplicated per
    group map-side before the final collect.
    """
    rows = listings.select("id", "city", "amenities").distinct()
    labels = assignments.select("id", "neighbourhood").distinct()
    pieces = rows.join(labels, "id").select(
        "neighbourhood", "city", F.explode(amenity_export_pieces("amenities")).alias("piece")
    ).distinct()
    return pieces.groupBy("neighbourhood", "city").agg(
        F.array_sort(F.collect_list("piece")).alias("amenities")
    )


def price_map_points(listings: DataFrame, city: str = "New York") -> DataFrame:
    """id, lat, lon, price of one city's listing rows, for a price map."""
    return listings.where(F.col("city") == city).select(
        "id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "price"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the operators above.  The
# containment test is written as an edge join with an odd-count filter.

def assignment_sql(full_geometry: bool) -> str:
    """WITH clauses ending in ``assigned``: every cleaned listing row with
    its neighbourhood, by an edge join with an odd-count filter."""
    ring_filter = "" if full_geometry else "WHERE part_idx = 1 AND ring_idx = 1"
    return (
        f"WITH prepared AS ({PREPARED_LISTINGS_SQL}), "
        "geo AS (SELECT feature_idx, neighbourhood, json_transform(CASE WHEN geometry_type = 'Polygon' "
        "THEN '[' || coordinates || ']' ELSE coordinates END, '[[[[\"DOUBLE\"]]]]') AS g FROM neighbourhoods "
        "WHERE geometry_type IN ('Polygon', 'MultiPolygon')), "
        "parts AS (SELECT feature_idx, neighbourhood, unnest(range(1, len(g) + 1)) AS part_idx, g FROM geo), "
        "rings AS (SELECT feature_idx, neighbourhood, part_idx, unnest(range(1, len(g[part_idx]) + 1)) AS ring_idx, "
        "g FROM parts), "
        "ring_pts AS (SELECT feature_idx, neighbourhood, part_idx, ring_idx, g[part_idx][ring_idx] AS ring "
        f"FROM rings {ring_filter}), "
        "edges AS (SELECT feature_idx, neighbourhood, part_idx, ring[i][1] AS x1, ring[i][2] AS y1, "
        "ring[(i % len(ring)) + 1][1] AS x2, ring[(i % len(ring)) + 1][2] AS y2 FROM "
        "(SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM ring_pts)), "
        "pts AS (SELECT row_number() OVER () AS rid, longitude AS x, latitude AS y, * FROM prepared), "
        "hits AS (SELECT p.rid, e.feature_idx, e.part_idx, min(e.neighbourhood) AS neighbourhood FROM pts p "
        "JOIN edges e ON least(e.y1, e.y2) < p.y AND p.y <= greatest(e.y1, e.y2) AND p.x <= greatest(e.x1, e.x2) "
        "AND (e.x1 = e.x2 OR p.x <= (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1) "
        "GROUP BY p.rid, e.feature_idx, e.part_idx HAVING count(*) % 2 = 1), "
        "first_hit AS (SELECT rid, arg_min(neighbourhood, feature_idx) AS neighbourhood FROM hits GROUP BY rid), "
        "assigned AS (SELECT p.*, coalesce(f.neighbourhood, '') AS neighbourhood "
        "FROM pts p LEFT JOIN first_hit f USING (rid)) "
    )


ASSIGN_NEIGHBOURHOODS_SQL = assignment_sql(False) + "SELECT id, neighbourhood, city FROM assigned"
ASSIGN_NEIGHBOURHOODS_FULL_GEOMETRY_SQL = assignment_sql(True) + "SELECT id, neighbourhood, city FROM assigned"
AVG_PRICE_BY_NEIGHBOURHOOD_SQL = assignment_sql(False) + (
    "SELECT neighbourhood, city, count(*) AS listings, avg(price) AS avg_price FROM assigned "
    "GROUP BY neighbourhood, city"
)
NEIGHBOURHOOD_MARKET_REPORT_SQL = assignment_sql(False) + (
    ", taken AS (SELECT a.rid, count(*) AS n FROM assigned a JOIN calendar c ON c.listing_id = a.id WHERE available = 'f' GROUP BY 1), "
    "opened AS (SELECT a.rid, count(*) AS n FROM assigned a JOIN calendar c ON c.listing_id = a.id WHERE available = 't' GROUP BY 1), "
    "booked AS (SELECT a.rid, count(*) AS n FROM assigned a JOIN reviews r ON r.listing_id = a.id GROUP BY 1), "
    "totals AS (SELECT neighbourhood, city, count(*) AS listings, count(DISTINCT host_id) AS hosts, avg(price) AS avg_price, "
    "coalesce(sum(t.n), 0)::BIGINT AS taken_days, coalesce(sum(o.n), 0)::BIGINT AS open_days, sum(price * t.n) AS income, "
    "coalesce(sum(b.n), 0)::BIGINT AS bookings FROM assigned a LEFT JOIN taken t USING (rid) LEFT JOIN opened o USING (rid) "
    "LEFT JOIN booked b USING (rid) GROUP BY neighbourhood, city) "
    "SELECT neighbourhood, city, listings, hosts, avg_price, taken_days, open_days, "
    "taken_days::DOUBLE / nullif(taken_days + open_days, 0) AS occupancy, income, bookings FROM totals"
)
NEIGHBOURHOOD_EVALUATION_SQL = assignment_sql(False) + (
    ", predicted AS (SELECT id, neighbourhood FROM assigned WHERE city = 'Seattle') "
    "SELECT (SELECT count(*) FROM predicted) AS total, "
    "(SELECT count(*) FROM predicted p JOIN neighbourhood_truth t ON p.id = t.id "
    "WHERE p.neighbourhood <> t.neighbourhood) AS different, "
    "(SELECT count(*) FROM predicted p WHERE p.id NOT IN (SELECT id FROM neighbourhood_truth)) AS unmatched, "
    "CASE WHEN (SELECT count(*) FROM predicted) > 0 THEN ((SELECT count(*) FROM predicted) - "
    "(SELECT count(*) FROM predicted p JOIN neighbourhood_truth t ON p.id = t.id "
    "WHERE p.neighbourhood <> t.neighbourhood))::DOUBLE / (SELECT count(*) FROM predicted) END AS agreement, "
    "coalesce((SELECT list(label ORDER BY label) FROM (SELECT DISTINCT neighbourhood AS label "
    "FROM neighbourhood_truth WHERE neighbourhood NOT IN (SELECT neighbourhood FROM predicted))), []) "
    "AS missing_labels"
)
NEIGHBOURHOOD_AMENITIES_SQL = assignment_sql(False) + (
    ", pieces AS (SELECT DISTINCT a.neighbourhood, l.city, "
    "unnest(string_split(translate(l.amenities, '\"{}', ''), ',')) AS piece "
    "FROM prepared l JOIN assigned a ON a.id = l.id) "
    "SELECT neighbourhood, city, list(piece ORDER BY piece) AS amenities FROM pieces GROUP BY neighbourhood, city"
)
PRICE_MAP_SQL = (
    f"WITH prepared AS ({PREPARED_LISTINGS_SQL}) "
    "SELECT id, latitude AS lat, longitude AS lon, price FROM prepared WHERE city = 'New York'"
)
