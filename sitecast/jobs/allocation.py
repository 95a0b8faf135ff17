"""Allocation jobs: which sites can take a day's parcels, and who goes where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.operators import allocation as ops
from sitecast.session import shared_dir
from sitecast.sources.tables import read_table

# Business day allocated when none is given.
DEFAULT_DAY = "2025-06-02"


def _need(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """The day's parcels needing a site, materialised once (a reliable
    checkpoint in the shared folder): every distance tier and every
    assignment round reads it again."""
    shared_dir(spark)
    return _need_plan(spark, data_dir, day).checkpoint()


def _need_plan(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return ops.parcels_needing_site(
        read_table(spark, data_dir, "delivery_attempts", ["tracking_number", "attempt_date", "attempt_number", "delivery_status"]),
        read_table(spark, data_dir, "parcels", ["tracking_number", "created_date", "destination_lat", "destination_lon"]),
        day,
    )


def _empty_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sites with capacity at the start of a day, when no load is placed yet."""
    return ops.active_sites(read_table(spark, data_dir, "pickup_sites")).filter(F.col("capacity") > 0).withColumn(
        "load", F.lit(0).cast("bigint")
    )


def candidate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sites within 5 km of every parcel's destination."""
    return ops.candidate_sites(
        read_table(spark, data_dir, "parcels", ["tracking_number", "created_date", "destination_lat", "destination_lon"]),
        read_table(spark, data_dir, "pickup_sites"),
    )


def _available(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return ops.tiered_candidates(_need(spark, data_dir, day), _empty_sites(spark, data_dir))


def available_sites(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Each parcel needing a site on ``day`` with the free sites of its nearest tier."""
    return _available(spark, data_dir, day).select("tracking_number", "pudo_id", "distance_km", "tier_km")


def assignment_weights(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Normalised preference weights of each parcel's available sites on ``day``."""
    return ops.assignment_weights(_available(spark, data_dir, day)).select(
        "tracking_number", "pudo_id", "weight", "normalised_weight"
    )


def capacity_assignment(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One site per parcel needing one on ``day``, within capacity."""
    return ops.capacity_assignment(_need(spark, data_dir, day), read_table(spark, data_dir, "pickup_sites"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, source tables registered as views under their names)
# stating what the jobs above return, as cross joins with planar distance.

_PLANAR = "sqrt(pow(({lat2} - {lat1}) * 111.0, 2) + pow(({lon2} - {lon1}) * 64.0, 2))"

CANDIDATE_SITES_SQL = f"""
SELECT p.tracking_number, p.created_date, s.pudo_id,
    {_PLANAR.format(lat1="p.destination_lat", lon1="p.destination_lon", lat2="s.latitude", lon2="s.longitude")} AS distance_km
FROM (SELECT DISTINCT tracking_number, created_date, destination_lat, destination_lon FROM parcels) p
CROSS JOIN pickup_sites s
WHERE s.is_active AND {_PLANAR.format(lat1="p.destination_lat", lon1="p.destination_lon", lat2="s.latitude", lon2="s.longitude")} <= 5.0
"""

_NEED_CTE = """need AS (
    SELECT p.tracking_number, min((p.destination_lat, p.destination_lon)) AS d
    FROM (SELECT DISTINCT tracking_number, DATE '2025-06-02' - CAST(attempt_number - 1 AS INTEGER) AS created_date
          FROM delivery_attempts
          WHERE attempt_date = DATE '2025-06-02' AND delivery_status IN ('DELIVERED_TO_PUDO', 'FAILED_NO_CAPACITY')) a
    JOIN parcels p ON p.tracking_number = a.tracking_number AND p.created_date = a.created_date
    GROUP BY p.tracking_number)"""

_AVAILABLE_CTE = f"""{_NEED_CTE},
pairs AS (
    SELECT n.tracking_number, s.pudo_id, s.pudo_type,
        {_PLANAR.format(lat1="n.d[1]", lon1="n.d[2]", lat2="s.latitude", lon2="s.longitude")} AS distance_km
    FROM need n CROSS JOIN pickup_sites s WHERE s.is_active AND s.capacity > 0),
tiered AS (
    SELECT *, CAST(CASE WHEN distance_km <= 5.0 THEN 5.0 WHEN distance_km <= 10.0 THEN 10.0 WHEN distance_km <= 50.0 THEN 50.0 END AS DOUBLE) AS t
    FROM pairs),
best AS (SELECT tracking_number, min(t) AS tier_km FROM tiered WHERE t IS NOT NULL GROUP BY tracking_number),
available AS (
    SELECT p.tracking_number, p.pudo_id, p.pudo_type, p.distance_km, b.tier_km
    FROM tiered p JOIN best b ON p.tracking_number = b.tracking_number AND p.distance_km <= b.tier_km)"""

AVAILABLE_SITES_SQL = f"WITH {_AVAILABLE_CTE} SELECT tracking_number, pudo_id, distance_km, tier_km FROM available"

ASSIGNMENT_WEIGHTS_SQL = f"""
WITH {_AVAILABLE_CTE},
w AS (
    SELECT tracking_number, pudo_id,
        exp(-distance_km / 2.0) * CASE WHEN upper(trim(pudo_type)) = 'LOCKER' THEN 1.2 ELSE 1.0 END AS weight
    FROM available)
SELECT tracking_number, pudo_id, weight,
    CASE WHEN sum(weight) OVER (PARTITION BY tracking_number) <> 0 THEN weight / sum(weight) OVER (PARTITION BY tracking_number)
        ELSE 1.0 / count(*) OVER (PARTITION BY tracking_number) END AS normalised_weight
FROM w
"""
