"""Distance expressions and grid cells for radius joins.

All of these are built-in column expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_000.0

# Kilometres per degree of latitude and of longitude in the planar
# approximation used to rank candidate sites for a parcel.
KM_PER_DEG_LAT = 111.0
KM_PER_DEG_LON = 64.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def planar_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Planar distance in km: degrees scaled by fixed km-per-degree factors."""
    dy = (_col(lat2) - _col(lat1)) * KM_PER_DEG_LAT
    dx = (_col(lon2) - _col(lon1)) * KM_PER_DEG_LON
    return F.sqrt(dy * dy + dx * dx)


def sphere_cell(lat: str | Column, lon: str | Column, cell_m: float) -> list[Column]:
    """Integer cell of a point on a 3-D grid of side ``cell_m`` metres.

    The point is placed on a sphere of the Earth's radius. Two points within
    great-circle distance ``cell_m`` are within chord distance ``cell_m`` too,
    so their cells differ by at most one step on each axis.
    """
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    xyz = (
        F.lit(EARTH_RADIUS_M) * F.cos(la) * F.cos(lo),
        F.lit(EARTH_RADIUS_M) * F.cos(la) * F.sin(lo),
        F.lit(EARTH_RADIUS_M) * F.sin(la),
    )
    return [F.floor(v / F.lit(float(cell_m))) for v in xyz]


def planar_cell(lat: str | Column, lon: str | Column, cell_km: float) -> list[Column]:
    """Integer cell of a point on the planar km grid of side ``cell_km``."""
    return [
        F.floor(_col(lat) * F.lit(KM_PER_DEG_LAT) / F.lit(float(cell_km))),
        F.floor(_col(lon) * F.lit(KM_PER_DEG_LON) / F.lit(float(cell_km))),
    ]


def neighbour_offsets(dims: int) -> Column:
    """Array of all offsets in {-1, 0, 1}^dims as structs ``d0 .. d{dims-1}``."""
    offsets = [()]
    for _ in range(dims):
        offsets = [o + (d,) for o in offsets for d in (-1, 0, 1)]
    return F.array(*[F.struct(*[F.lit(v).alias(f"d{i}") for i, v in enumerate(o)]) for o in offsets])
