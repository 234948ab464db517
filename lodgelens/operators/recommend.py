"""Recommending alternative listings: distance, price, availability and
shared amenities.

A request names an anchor listing, a stay date, a price sensitivity (percent
above the anchor's price), a radius in km and a number of results.  The
anchor row is the anchor id's row with the highest price (nulls last).
Candidates are listing rows open ('t') on the date, of the anchor's room
type, priced at most ``anchor price x (1 + pct / 100)`` and within the
radius (inclusive).  They are ranked by number of shared amenities, then
name, distance and price (all descending), then id; an id keeps only its
best row; the first ``n`` are returned.

Plan: candidates meet anchors in one equi-join on (stay date, grid level,
grid cell, room type), so no pair is formed between listings farther apart
than a cell or of another room type; the exact haversine and price tests
then run on the few pairs left.  Cells with very many pairs are split over
several tasks.  Each task keeps n rows per request before anything is
shuffled; only ids with several different rows are ranked on their own first.
Availability is a distinct (listing, date)
table restricted to the requested dates before the join.  The same plan
serves one anchor and a batch of requests.  With every listing as an anchor,
pairs grow with the square of a city's listings; ``best_matches`` compares them in
blocks and passes on only those that can be among an anchor's best.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import amenity_tokens
from lodgelens.functions.geo import grid_level, haversine_km, level_cell_km, with_grid_cell, with_neighbour_cells
from lodgelens.functions.ranking import ranked
from lodgelens.functions.skew import join_spreading_dense_keys
from lodgelens.operators.best_matches import best_matches
from lodgelens.operators.prepare import PREPARED_LISTINGS_SQL, SQL_UPPER_AMENITY_PUNCT
from lodgelens.session import saved


def _anchor_key() -> Column:
    """The anchor-row order as one ascending struct: price descending with
    nulls last, then latitude, longitude, room type, amenities and name
    ascending with nulls last.  Each field is preceded by its null flag, so
    the smallest struct is the first row in that order."""
    fields = [F.col("price").isNull(), -F.col("price")]
    for name in ("latitude", "longitude", "room_type", "amenities", "name"):
        fields += [F.col(name).isNull(), F.col(name)]
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def anchor_rows(listings: DataFrame, anchor_ids: Sequence[int] | DataFrame | None = None) -> DataFrame:
    """One row per anchor id: its listing row with the highest price, nulls
    last (other columns break ties so the choice is deterministic).

    ``anchor_ids`` is a list of ids, a frame with an ``anchor_id`` column,
    or None for every listing id.  Columns: anchor_id, a_lat, a_lon,
    a_price, a_room_type, a_tokens.  The choice is one aggregation, so
    copies of a listing collapse in each task before the shuffle.
    """
    rows = listings
    if isinstance(anchor_ids, DataFrame):
        ids = anchor_ids.select(F.col("anchor_id").alias("id")).distinct()
        rows = rows.join(ids, "id", "left_semi")
    elif anchor_ids is not None:
        rows = rows.where(F.col("id").isin(list(anchor_ids)))
    keyed = rows.select("id", F.struct(
        _anchor_key().alias("key"), "latitude", "longitude", "price", "room_type", "amenities",
    ).alias("row"))
    best = keyed.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    return best.select(
        F.col("id").alias("anchor_id"), F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"),
        F.col("price").alias("a_price"), F.col("room_type").alias("a_room_type"),
        amenity_tokens("amenities").alias("a_tokens"),
    )


def shared_amenities(candidate_tokens: Column, anchor_tokens: Column) -> Column:
    """Entries of the candidate's list (repeats counted) found in the
    anchor's list; two lists [''] share 1."""
    return F.size(F.filter(candidate_tokens, lambda t: F.array_contains(anchor_tokens, t))).cast("int")


# Repeat levels kept per candidate: level k holds each token once for every
# occurrence beyond its k-th, so a token repeated c times lies in levels
# 0 .. c-1.  Deeper repeats fall back to a per-entry test.
REPEAT_LEVELS = 3


def with_repeat_levels(df: DataFrame, tokens: str) -> DataFrame:
    """Add ``<tokens>_r1`` .. ``<tokens>_r{REPEAT_LEVELS}``: the entries of
    the previous level that are not the first occurrence of their value."""
    prev = tokens
    for k in range(1, REPEAT_LEVELS + 1):
        name = f"{tokens}_r{k}"
        level = F.col(prev)
        df = df.withColumn(name, F.filter(level, lambda x, i: F.array_position(level, x) < i + 1))
        prev = name
    return df


def shared_amenities_by_levels(tokens: str, anchor_tokens: Column) -> Column:
    """Same count as ``shared_amenities`` from the repeat levels of
    ``with_repeat_levels``: a token occurring c times in the candidate
    list is counted once per level it reaches, so the sum over levels of
    distinct common tokens (a hash-based, code-generated intersection)
    equals the entries found in the anchor's list.  Only tokens repeated
    more than REPEAT_LEVELS times reach the per-entry test."""
    total = F.size(F.array_intersect(F.col(tokens), anchor_tokens))
    for k in range(1, REPEAT_LEVELS):
        total = total + F.size(F.array_intersect(F.col(f"{tokens}_r{k}"), anchor_tokens))
    deepest = F.col(f"{tokens}_r{REPEAT_LEVELS}")
    rest = F.when(F.size(deepest) > 0, shared_amenities(deepest, anchor_tokens)).otherwise(F.lit(0))
    return (total + rest).cast("int")


def amenity_overlap(listings: DataFrame, anchor_id: int) -> DataFrame:
    """anchor_id, id and shared amenity count for every listing row.

    The anchor's token list enters as a scalar subquery, so every listing
    row is scored in one pass with no join.
    """
    anchor = anchor_rows(listings, [anchor_id])
    anchor_key = anchor.select("anchor_id").scalar()
    anchor_tokens = anchor.select("a_tokens").scalar()
    with_anchor = listings.where(anchor_key.isNotNull()).select(
        anchor_key.alias("anchor_id"), "id", amenity_tokens("amenities").alias("tokens"),
        anchor_tokens.alias("a_tokens"),
    )
    return with_anchor.select(
        "anchor_id", "id", shared_amenities(F.col("tokens"), F.col("a_tokens")).alias("overlap")
    )


def _near_enough(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Pairs within ``radius_km`` (inclusive), with their ``distance``."""
    distance = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("latitude"), F.col("longitude"))
    return pairs.withColumn("distance", distance).where(F.col("distance") <= F.lit(radius_km))


def listings_within_radius(listings: DataFrame, anchor_ids: Sequence[int], radius_km: float) -> DataFrame:
    """anchor_id, id, distance for every listing row within the radius of
    an anchor row (the anchor's own rows included, repeats kept).  The
    anchor table holds one row per given id, so broadcasting it is safe."""
    anchors = anchor_rows(listings, anchor_ids).where(F.col("a_lat").isNotNull() & F.col("a_lon").isNotNull())
    cell_km = max(radius_km, 1e-3)
    cells = with_grid_cell(listings.select("id", "latitude", "longitude"), "latitude", "longitude", cell_km)
    probe = with_neighbour_cells(anchors, "a_lat", "a_lon", cell_km)
    pairs = cells.join(F.broadcast(probe), ["band", "cell"])
    return _near_enough(pairs, radius_km).select("anchor_id", "id", "distance")


def open_on(calendar: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct (listing_id, date) pairs open ('t') on one of ``dates``."""
    open_days = calendar.where(F.col("available") == "t").select("listing_id", "date")
    return open_days.join(dates.select("date").distinct(), "date", "left_semi").distinct()


def comparable_listings(
    listings: DataFrame, calendar: DataFrame, anchor_ids: Sequence[int], date: str, price_pct: float
) -> DataFrame:
    """anchor_id, id, name, room_type, price of listing rows open on the
    date, of the anchor's room type and priced at most pct percent above
    the anchor.  The anchor itself may qualify; a null anchor price gives
    no rows.  Several open calendar rows do not multiply a listing row."""
    stay = F.lit(date).cast("date")
    open_ids = calendar.where((F.col("available") == "t") & (F.col("date") == stay)).select(
        F.col("listing_id").alias("id"))
    candidates = listings.join(open_ids, "id", "left_semi").where(F.col("price").isNotNull())
    anchors = anchor_rows(listings, anchor_ids).where(F.col("a_price").isNotNull())
    cap = F.col("a_price") * (F.lit(1.0) + F.lit(float(price_pct)) / F.lit(100.0))
    anchors = anchors.select("anchor_id", F.col("a_room_type").alias("room_type"), cap.alias("cap"))
    pairs = candidates.join(F.broadcast(anchors), "room_type").where(F.col("price") <= F.col("cap"))
    return pairs.select("anchor_id", "id", "name", "room_type", "price")


def _acceptable(pairs: DataFrame) -> DataFrame:
    """Pairs within the request's price and radius, with their ``distance``."""
    distance = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("latitude"), F.col("longitude"))
    return pairs.withColumn("distance", distance).where(
        (F.col("price") <= F.col("cap")) & (F.col("distance") <= F.col("radius_km")))


def _pairs_of_few(rows: DataFrame, probe: DataFrame, open_days: DataFrame, cell_km: float) -> DataFrame:
    """Pairs of listing rows and a few requests, which are broadcast.  All tests
    of place, room and price come before anything moves."""
    placed = with_grid_cell(rows.withColumn("level", F.lit(0)), "latitude", "longitude", cell_km)
    near = _acceptable(placed.join(F.broadcast(probe), ["level", "band", "cell", "room_type"]))
    free = near.join(open_days, ["id", "date"], "left_semi")
    with_tokens = free.withColumn("tokens", amenity_tokens("amenities")).drop("amenities")
    return with_repeat_levels(with_tokens, "tokens").withColumn("several", F.lit(True))


def _open_rows(rows: DataFrame, open_days: DataFrame) -> DataFrame:
    """Different listing rows with every open day, their amenities as ``tokens``
    and ``several``, whether the id has several such rows."""
    # Identical copies of a listing row can only tie with each other and an
    # id keeps one row anyway, so they collapse (map-side) before pairing.
    rows = rows.distinct().select("id", "name", "room_type", "price", "latitude", "longitude",
                                  amenity_tokens("amenities").alias("tokens"))
    several = rows.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("several"))
    return rows.join(open_days.join(several.hint("merge"), "id").hint("merge"), "id")


def _pairs_of_many(rows: DataFrame, probe: DataFrame, open_days: DataFrame, radius_km: float | None,
                   levels: list[int] | None) -> DataFrame:
    """Pairs of listing rows and any number of requests, joined by grid cell."""
    candidates = with_repeat_levels(_open_rows(rows, open_days), "tokens")
    if levels is None:
        candidates = with_grid_cell(candidates.withColumn("level", F.lit(0)), "latitude", "longitude",
                                    max(radius_km, 1e-3))
    else:
        candidates = candidates.withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels] or [F.lit(0)])))
        candidates = with_grid_cell(candidates, "latitude", "longitude", level_cell_km(F.col("level")))

    # Both sides are counted per cell and dense cells split, so they are written
    # once and read from there.
    cell_key = ["date", "level", "band", "cell", "room_type"]
    pairs = join_spreading_dense_keys(
        saved(candidates, "candidates"), saved(probe, "requests"), cell_key)
    return _acceptable(pairs)


def alternatives(
    listings: DataFrame,
    calendar: DataFrame,
    requests: DataFrame,
    radius_km: float | None = None,
    n: int | None = None,
    bounded_requests: bool = False,
    every_listing: bool = False,
) -> DataFrame:
    """Ranked alternatives for a table of requests.

    ``requests`` columns: request_key, anchor_id, date (date), price_pct,
    radius_km, n.  With a single ``radius_km`` for all requests one grid
    is used; otherwise each request's radius picks a power-of-two grid
    level and candidates are keyed on each level in use.  A literal ``n``
    lets Spark cut each group to n rows before the shuffle.  Set
    ``bounded_requests`` only when the request table is known to be small
    (a few literal anchors with one radius): it is then broadcast, and listings
    move only if one of the requests can take them.  ``every_listing`` is for
    request tables as large as the listings, with one radius and one n: pairs
    that can't be among a request's best are never written.

    Output: request_key, rank, listing_id, listing_name,
    number_of_common_amenities, distance, price.
    """
    anchors = anchor_rows(listings, requests.select("anchor_id"))
    asks = requests.join(anchors, "anchor_id").where(
        F.col("a_price").isNotNull() & F.col("a_lat").isNotNull() & F.col("a_lon").isNotNull()
    ).withColumn("cap", F.col("a_price") * (F.lit(1.0) + F.col("price_pct") / F.lit(100.0)))

    # Per-request radii and limits need two small facts about the batch,
    # fetched in one job: the grid levels in use (a handful of small
    # integers, whatever the number of requests) and the largest n.
    batch = None
    if radius_km is None or n is None:
        batch = requests.agg(
            F.array_sort(F.collect_set(grid_level(F.col("radius_km")))).alias("levels"),
            F.max("n").alias("largest"),
        ).first()
    if radius_km is not None:
        levels = None
        asks = asks.withColumn("level", F.lit(0)).withColumn("cell_km", F.lit(max(radius_km, 1e-3)))
    else:
        asks = asks.withColumn("level", grid_level(F.col("radius_km")))
        asks = asks.withColumn("cell_km", level_cell_km(F.col("level")))
        levels = list(batch["levels"] or [])

    probe = with_neighbour_cells(asks, "a_lat", "a_lon", F.col("cell_km")).select(
        "request_key", "anchor_id", "date", "level", "radius_km", "n", "cap", "a_lat", "a_lon", "a_tokens",
        F.col("a_room_type").alias("room_type"), "band", "cell",
    )

    open_days = open_on(calendar, requests).withColumnRenamed("listing_id", "id")
    rows = listings.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("price").isNotNull()
    ).select("id", "name", "room_type", "price", "latitude", "longitude", "amenities")
    if bounded_requests:
        pairs = _pairs_of_few(rows, probe, open_days, max(radius_km, 1e-3))
    elif every_listing:
        placed = asks.select("request_key", "date", "radius_km", "n", "cap", "a_lat", "a_lon", "a_tokens",
                             F.col("a_room_type").alias("room_type"))
        # Used twice below.
        pairs = saved(_acceptable(best_matches(placed, _open_rows(rows, open_days), radius_km, n)), "best-matches")
    else:
        pairs = _pairs_of_many(rows, probe, open_days, radius_km, levels)
    common = F.col("common") if every_listing else shared_amenities_by_levels("tokens", F.col("a_tokens"))
    scored = pairs.select(
        "request_key", "n", F.col("id").alias("listing_id"), F.col("name").alias("listing_name"),
        common.alias("number_of_common_amenities"),
        "distance", "price", "several",
    )
    order = [F.col("number_of_common_amenities").desc(), F.col("listing_name").desc(),
             F.col("distance").desc(), F.col("price").desc()]
    # An id keeps only its best row.  Only ids with several rows need a ranking
    # for that; all others go straight on, so that each task cuts them to the
    # first n rows per request before the shuffle.
    best = scored.where(~F.col("several")).unionByName(
        ranked(scored.where("several"), ["request_key", "listing_id"], order, 1).drop("rank"))
    if n is None:
        # Per-request limits: cut every request to the batch's largest n
        # per task before the shuffle, then apply each request's own n.
        largest = batch["largest"] or 0
        top = ranked(best, ["request_key"], order + [F.col("listing_id").asc()], int(largest))
        top = top.where(F.col("rank") <= F.col("n"))
    else:
        top = ranked(best, ["request_key"], order + [F.col("listing_id").asc()], n)
    return top.select(
        "request_key", F.col("rank").cast("int"), "listing_id", "listing_name",
        "number_of_common_amenities", "distance", "price",
    )


def _fixed_requests(anchor_ids: DataFrame, date: str, price_pct: float, radius_km: float, n: int) -> DataFrame:
    return anchor_ids.select(
        F.col("anchor_id").alias("request_key"), "anchor_id", F.lit(date).cast("date").alias("date"),
        F.lit(float(price_pct)).alias("price_pct"), F.lit(float(radius_km)).alias("radius_km"),
        F.lit(int(n)).alias("n"),
    )


def alternative_listings(
    listings: DataFrame, calendar: DataFrame, anchor_ids: Sequence[int],
    date: str, price_pct: float, radius_km: float, n: int,
) -> DataFrame:
    """Up to ``n`` ranked alternatives for each given anchor id:
    anchor_id, rank, listing_id, listing_name, number_of_common_amenities,
    distance, price.  Fewer than one result wanted is an error."""
    if n < 1:
        raise ValueError("n must be at least 1")
    ids = listings.where(F.col("id").isin(list(anchor_ids))).select(F.col("id").alias("anchor_id")).distinct()
    requests = _fixed_requests(ids, date, price_pct, radius_km, n)
    out = alternatives(listings, calendar, requests, radius_km=radius_km, n=n, bounded_requests=True)
    return out.withColumnRenamed("request_key", "anchor_id")


def alternatives_for_all_listings(
    listings: DataFrame, calendar: DataFrame, date: str, price_pct: float, radius_km: float, n: int
) -> DataFrame:
    """Up to ``n`` alternatives for every distinct listing id at once."""
    ids = listings.where(F.col("id").isNotNull()).select(F.col("id").alias("anchor_id")).distinct()
    requests = _fixed_requests(ids, date, price_pct, radius_km, n)
    out = alternatives(listings, calendar, requests, radius_km=radius_km, n=n, every_listing=True)
    return out.withColumnRenamed("request_key", "anchor_id")


def nearby_listing_pairs(listings: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """id_a < id_b, distance for pairs of distinct (id, latitude, longitude)
    triples within ``radius_km``.  Every two neighbouring grid cells meet
    once, and cells with very many pairs are split over several tasks."""
    points = listings.where(
        F.col("id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("id", "latitude", "longitude").distinct()
    cell_km = max(radius_km, 1e-3)
    others = points.select(F.col("id").alias("a_id"), F.col("latitude").alias("a_lat"),
                           F.col("longitude").alias("a_lon"))
    pairs = join_spreading_dense_keys(
        with_grid_cell(points, "latitude", "longitude", cell_km),
        with_neighbour_cells(others, "a_lat", "a_lon", cell_km, onward=True), ["band", "cell"], method="merge")
    # Points of one cell meet in both directions, all others in one.
    once = F.when(F.col("own_cell"), F.col("a_id") < F.col("id")).otherwise(F.col("a_id") != F.col("id"))
    return _near_enough(pairs.where(once), radius_km).select(
        F.least("a_id", "id").alias("id_a"), F.greatest("a_id", "id").alias("id_b"), "distance")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the operators above.  It
# compares every pair directly, which is fine at test scale.

def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"2 * asin(least(sqrt({a}), 1.0)) * 6371.0"


_AMENITY_TOKENS_SQL = (
    "string_split(translate(amenities, '{}', 'abcdefghijklmnopqrstuvwxyz'), ',')"
)


def _anchor_sql(anchor: int | None) -> str:
    """Anchor rows of one id, or of every id when ``anchor`` is None."""
    tokens = _AMENITY_TOKENS_SQL.format(SQL_UPPER_AMENITY_PUNCT)
    where = "" if anchor is None else f"WHERE id = {int(anchor)}"
    return (
        f"WITH prepared AS ({PREPARED_LISTINGS_SQL}), "
        "anchor AS (SELECT anchor_id, a_lat, a_lon, a_price, a_room_type, a_tokens FROM ("
        f"SELECT id AS anchor_id, latitude AS a_lat, longitude AS a_lon, price AS a_price, "
        f"room_type AS a_room_type, {tokens} AS a_tokens, row_number() OVER (PARTITION BY id ORDER BY "
        "price DESC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, room_type ASC NULLS LAST, "
        f"amenities ASC NULLS LAST, name ASC NULLS LAST) AS k FROM prepared {where}) WHERE k = 1 "
        "AND anchor_id IS NOT NULL) "
    )


def listings_within_radius_sql(anchor: int, radius_km: float) -> str:
    d = _haversine_sql("a.a_lat", "a.a_lon", "l.latitude", "l.longitude")
    return _anchor_sql(anchor) + (
        f"SELECT a.anchor_id, l.id, {d} AS distance FROM anchor a, prepared l "
        f"WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND {d} <= {radius_km}"
    )


def comparable_listings_sql(anchor: int, date: str, pct: float) -> str:
    return _anchor_sql(anchor) + (
        "SELECT a.anchor_id, l.id, l.name, l.room_type, l.price FROM anchor a JOIN prepared l "
        f"ON l.room_type = a.a_room_type WHERE a.a_price IS NOT NULL AND l.price IS NOT NULL "
        f"AND l.price <= a.a_price * (1.0::DOUBLE + {float(pct)}::DOUBLE / 100.0::DOUBLE) "
        f"AND l.id IN (SELECT listing_id FROM calendar WHERE available = 't' AND date = DATE '{date}')"
    )


def amenity_overlap_sql(anchor: int) -> str:
    tokens = _AMENITY_TOKENS_SQL.format(SQL_UPPER_AMENITY_PUNCT)
    return _anchor_sql(anchor) + (
        f"SELECT a.anchor_id, l.id, len(list_filter({tokens}, lambda t: list_contains(a.a_tokens, t)))::INTEGER "
        "AS overlap FROM anchor a, prepared l"
    )


def alternative_listings_sql(anchor: int | None, date: str, pct: float, radius_km: float, n: int) -> str:
    """Alternatives of one anchor id, or of every listing id when None."""
    tokens = _AMENITY_TOKENS_SQL.format(SQL_UPPER_AMENITY_PUNCT)
    d = _haversine_sql("a.a_lat", "a.a_lon", "l.latitude", "l.longitude")
    return _anchor_sql(anchor) + (
        ", cand AS (SELECT a.anchor_id, l.id AS listing_id, l.name AS listing_name, "
        f"len(list_filter({tokens}, lambda t: list_contains(a.a_tokens, t)))::INTEGER AS overlap, "
        f"{d} AS distance, l.price FROM anchor a JOIN prepared l ON l.room_type = a.a_room_type "
        "WHERE a.a_price IS NOT NULL AND a.a_lat IS NOT NULL AND a.a_lon IS NOT NULL AND l.price IS NOT NULL "
        f"AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL "
        f"AND l.price <= a.a_price * (1.0::DOUBLE + {float(pct)}::DOUBLE / 100.0::DOUBLE) "
        f"AND {d} <= {float(radius_km)} "
        f"AND l.id IN (SELECT listing_id FROM calendar WHERE available = 't' AND date = DATE '{date}')), "
        "best AS (SELECT *, row_number() OVER (PARTITION BY anchor_id, listing_id ORDER BY overlap DESC, "
        "listing_name DESC, distance DESC, price DESC) AS k FROM cand) "
        "SELECT anchor_id, rank, listing_id, listing_name, overlap AS number_of_common_amenities, distance, price "
        "FROM (SELECT *, row_number() OVER (PARTITION BY anchor_id ORDER BY overlap DESC, listing_name DESC, "
        "distance DESC, price DESC, listing_id ASC) AS rank FROM best WHERE k = 1) "
        f"WHERE rank <= {int(n)}"
    )


def nearby_listing_pairs_sql(radius_km: float) -> str:
    d = _haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return (
        f"WITH prepared AS ({PREPARED_LISTINGS_SQL}), "
        "pts AS (SELECT DISTINCT id, latitude, longitude FROM prepared WHERE id IS NOT NULL "
        "AND latitude IS NOT NULL AND longitude IS NOT NULL) "
        f"SELECT a.id AS id_a, b.id AS id_b, {d} AS distance FROM pts a JOIN pts b ON a.id < b.id "
        f"WHERE {d} <= {float(radius_km)}"
    )
