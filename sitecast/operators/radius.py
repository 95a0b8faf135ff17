"""Radius join: all (point, site) pairs within a distance, as an equi-join.

Spark plans a distance predicate as a nested-loop join over all pairs. Here
both sides get an integer grid cell whose side equals the radius; the site
side is replicated to its neighbouring cells (27 on the sphere grid, 9 on the
planar grid) and the sides are equi-joined on the cell, then filtered by the
exact distance. Every pair within the radius meets exactly once, and the
work grows with the pairs found, not with the product of the sides.

Dense cells are the skew risk: adaptive execution splits a skewed cell
partition of the larger (unreplicated) side, and the replicated side should
be the smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.functions.geo import haversine_m, neighbour_offsets, planar_cell, planar_km, sphere_cell


def _cells(metric: str, lat: str, lon: str, radius: float):
    if metric == "sphere":
        return sphere_cell(lat, lon, radius)
    if metric == "planar":
        return planar_cell(lat, lon, radius)
    raise ValueError(f"unknown metric {metric!r}")


def radius_join(
    points: DataFrame,
    sites: DataFrame,
    radius: float,
    point_lat: str,
    point_lon: str,
    site_lat: str,
    site_lon: str,
    distance_col: str = "distance",
    metric: str = "sphere",
) -> DataFrame:
    """Pairs of ``points`` and ``sites`` rows within ``radius``.

    ``metric="sphere"``: great-circle distance in metres, radius in metres.
    ``metric="planar"``: planar km distance, radius in km.
    The two inputs must not share column names. Returns all columns of both
    plus ``distance_col``.
    """
    p_cells = _cells(metric, point_lat, point_lon, radius)
    s_cells = _cells(metric, site_lat, site_lon, radius)
    n = len(p_cells)
    keys = [f"_cell{i}" for i in range(n)]

    p = points.select("*", *[c.alias(k) for c, k in zip(p_cells, keys)])
    s = sites.select("*", *[c.alias(f"_home{i}") for i, c in enumerate(s_cells)], F.explode(neighbour_offsets(n)).alias("_off"))
    s = s.select(
        *[F.col(c) for c in sites.columns],
        *[(F.col(f"_home{i}") + F.col(f"_off.d{i}")).alias(keys[i]) for i in range(n)],
    )
    if metric == "sphere":
        dist = haversine_m(point_lat, point_lon, site_lat, site_lon)
    else:
        dist = planar_km(point_lat, point_lon, site_lat, site_lon)
    joined = p.join(s, keys, "inner").drop(*keys)
    return joined.withColumn(distance_col, dist).filter(F.col(distance_col) <= F.lit(float(radius)))
