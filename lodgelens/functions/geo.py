"""Great-circle distance and grid keys for distance joins.

A distance join between two large tables must not compare every pair.  The
grid below turns "within r km" into an equi-join on cell keys that Spark can
hash-partition: every pair of points within ``cell_km`` of each other shares
a key after the probing side is expanded to its neighbouring cells.  The cell
layout is exact (no pair within the radius is missed) everywhere on the
sphere, including near the poles and across the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# No two points are farther apart than half the circumference, so larger
# cells are never needed (and the cell-width formula assumes no more).
MAX_CELL_KM = math.pi * EARTH_RADIUS_KM
# Widen longitude cells by this relative margin so rounding in the cell
# computation can never split a qualifying pair across non-adjacent cells.
_CELL_MARGIN = 1e-9


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    The square root is clamped to 1 so rounding never pushes ``asin`` past
    its domain; a null coordinate gives a null distance.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return 2 * F.asin(root) * F.lit(EARTH_RADIUS_KM)


def _cells_in_band(band: Column, cell_km: Column) -> Column:
    """Number of longitude cells in a latitude band (1 near the poles).

    Cells are at least as wide as the largest longitude gap two points
    within ``cell_km`` can have when both lie in the band or its
    neighbours, so such points always fall in the same or adjacent cells.
    """
    step = F.degrees(cell_km / F.lit(EARTH_RADIUS_KM))
    low = F.lit(-90.0) + (band - 1) * step
    high = F.lit(-90.0) + (band + 2) * step
    phi_max = F.least(F.greatest(F.abs(low), F.abs(high)), F.lit(90.0))
    cos_max = F.cos(F.radians(phi_max))
    ratio = F.when(cos_max > 1e-12, F.sin(cell_km / F.lit(2 * EARTH_RADIUS_KM)) / cos_max)
    width = F.when(ratio < 1.0, F.degrees(2 * F.asin(ratio)) * F.lit(1 + _CELL_MARGIN))
    count = F.floor(F.lit(360.0) / width)
    return F.when(count >= 3, count).otherwise(F.lit(1)).cast("bigint")


def _cell_of(lon: Column, cells: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / cells)), cells).cast("bigint")


def _band_of(lat: Column, cell_km: Column) -> Column:
    step = F.degrees(cell_km / F.lit(EARTH_RADIUS_KM))
    return F.floor((lat + F.lit(90.0)) / step).cast("bigint")


def with_grid_cell(df: DataFrame, lat: str, lon: str, cell_km: Column | float) -> DataFrame:
    """Add ``band`` and ``cell``, the cell holding each point; rows with a
    null coordinate are dropped.  Built in stages so every generated
    expression stays small."""
    size = F.least(cell_km if isinstance(cell_km, Column) else F.lit(float(cell_km)), F.lit(MAX_CELL_KM))
    known = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    # Keys are declared non-null (coordinates were checked above), so the
    # join does not push not-null filters that would repeat the key
    # expressions below the projection.
    out = known.withColumn("band", F.coalesce(_band_of(F.col(lat), size), F.lit(0).cast("bigint")))
    out = out.withColumn("__cells", _cells_in_band(F.col("band"), size))
    cell = F.coalesce(_cell_of(F.col(lon), F.col("__cells")), F.lit(0).cast("bigint"))
    return out.withColumn("cell", cell).drop("__cells")


def with_neighbour_cells(df: DataFrame, lat: str, lon: str, cell_km: Column | float,
                         onward: bool = False) -> DataFrame:
    """One row per cell (up to 9) that can hold a point within ``cell_km``
    of the row's point, as ``band`` and ``cell`` columns; rows with a null
    coordinate are dropped.

    With ``onward``, only the point's own cell, the next one in its band and
    those in the next band: when points are paired with each other, every two
    neighbouring cells then meet once.  ``own_cell`` marks the point's own."""
    size = F.least(cell_km if isinstance(cell_km, Column) else F.lit(float(cell_km)), F.lit(MAX_CELL_KM))
    known = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    bands = known.withColumn("__offset", F.explode(F.array(*[F.lit(d) for d in ((0, 1) if onward else (-1, 0, 1))])))
    home = F.coalesce(_band_of(F.col(lat), size), F.lit(0).cast("bigint"))
    bands = bands.withColumn("band", home + F.col("__offset"))
    bands = bands.withColumn("__cells", _cells_in_band(F.col("band"), size))
    bands = bands.withColumn("__centre", _cell_of(F.col(lon), F.col("__cells")))
    back, here, ahead = [
        F.coalesce(F.pmod(F.col("__centre") + d, F.col("__cells")), F.lit(0).cast("bigint")) for d in (-1, 0, 1)]
    around = F.array(back, here, ahead)
    if onward:
        around = F.when(F.col("__offset") == 0, F.array(here, ahead)).otherwise(around)
    cells = bands.withColumn("cell", F.explode(F.array_distinct(around)))
    if onward:
        cells = cells.withColumn("own_cell", (F.col("__offset") == 0) & (F.col("cell") == F.col("__centre")))
    return cells.drop("__cells", "__centre", "__offset")


def grid_level(radius_km: Column) -> Column:
    """Power-of-two cell size level for a radius: cells of 2**level km are
    at least as large as the radius.  Lets requests with many radii share a
    handful of grids."""
    return F.ceil(F.log2(F.greatest(radius_km, F.lit(1e-3)))).cast("int")


def level_cell_km(level: Column) -> Column:
    return F.pow(F.lit(2.0), level)
