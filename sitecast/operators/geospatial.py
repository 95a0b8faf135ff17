"""Geospatial features: neighbouring sites and parcel demand within a radius."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.operators.radius import radius_join

# Radius in metres for neighbours and demand.
NEIGHBOUR_RADIUS_M = 1000.0
# Added to the nearby capacity so an isolated site's ratio stays finite.
RATIO_EPSILON = 1e-9


def nearby_sites(sites: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M) -> DataFrame:
    """Per site, the number and total capacity of other sites within the radius.

    Sites are first grouped by their exact coordinates (sites sharing a
    building become one point with a count and a capacity total), and each
    site is radius-joined to those points; its own point is at distance 0,
    so the site itself is subtracted afterwards. Many sites at one address
    therefore never produce pairs of sites, only one pair per site and
    nearby point. One join feeds both figures; every site gets a row, with
    0 when it has no neighbour; active and inactive sites count alike.
    """
    points = sites.groupBy(F.col("latitude").alias("_olat"), F.col("longitude").alias("_olon")).agg(
        F.count("*").alias("_n"), F.sum(F.coalesce("capacity", F.lit(0))).alias("_cap")
    )
    left = sites.select(
        "pudo_id",
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
        F.coalesce("capacity", F.lit(0)).alias("_own"),
    )
    pairs = radius_join(left, points, radius_m, "_lat", "_lon", "_olat", "_olon", "_dist")
    agg = pairs.groupBy("pudo_id").agg(
        (F.sum("_n") - 1).alias("num_nearby_competing_pudos"),
        (F.sum("_cap") - F.first("_own")).alias("total_nearby_pudo_capacity"),
    )
    return (
        sites.select("pudo_id")
        .join(agg, "pudo_id", "left")
        .select(
            "pudo_id",
            F.coalesce("num_nearby_competing_pudos", F.lit(0)).cast("bigint").alias("num_nearby_competing_pudos"),
            F.coalesce("total_nearby_pudo_capacity", F.lit(0)).cast("bigint").alias("total_nearby_pudo_capacity"),
        )
    )


def daily_radius_demand(parcels: DataFrame, sites: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M) -> DataFrame:
    """Per site and created date, parcels whose destination lies within the radius.

    Every parcel row counts for every site in range, not only the nearest.
    Parcels are first counted per (date, destination), a map-side
    pre-aggregation that collapses repeated rows and shared destinations
    (such as unset (0, 0) coordinates) before anything is shuffled; the site
    side is the one replicated to neighbouring cells.
    """
    points = parcels.groupBy(
        F.col("created_date").alias("date"), F.col("destination_lat").alias("_plat"), F.col("destination_lon").alias("_plon")
    ).agg(F.count("*").alias("_n"))
    targets = sites.select("pudo_id", F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"))
    pairs = radius_join(points, targets, radius_m, "_plat", "_plon", "_slat", "_slon", "_dist")
    return pairs.groupBy("pudo_id", "date").agg(F.sum("_n").alias("daily_parcel_demand"))


def geospatial_features(demand: DataFrame, neighbours: DataFrame) -> DataFrame:
    """The geospatial feature view: one row per site-day with demand."""
    joined = demand.join(neighbours, "pudo_id", "left")
    cap = F.coalesce("total_nearby_pudo_capacity", F.lit(0)).cast("bigint")
    return joined.select(
        "pudo_id",
        "date",
        F.col("date").alias("updated_at"),
        F.coalesce("num_nearby_competing_pudos", F.lit(0)).cast("bigint").alias("num_nearby_competing_pudos"),
        cap.alias("total_nearby_pudo_capacity"),
        "daily_parcel_demand",
        (F.col("daily_parcel_demand") / (cap + F.lit(RATIO_EPSILON))).alias("demand_capacity_ratio"),
    )


# Statuses of an attempt at the customer's address: not at home, and handed over.
HOME_STATUSES = ("ATTEMPTED", "DELIVERED_TO_CUSTOMER")


def delivery_success_features(attempts: DataFrame, parcels: DataFrame, sites: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M) -> DataFrame:
    """Home attempts within the radius of each site and the share that reached the customer, per site-day.

    Repeated rows of an attempt (same parcel, day and number) are one attempt,
    successful if any of them is. Tracking numbers are used again, so the parcel
    is the one created ``attempt_number - 1`` days before; of several rows the
    smallest destination counts. Attempts are added up by day and destination
    before the radius join, so that a busy address is one point a day.
    """
    home = attempts.filter(F.col("delivery_status").isin(*HOME_STATUSES))
    once = home.groupBy("tracking_number", "attempt_date", "attempt_number").agg(F.max(F.col("delivery_status") == HOME_STATUSES[1]).alias("_reached"))
    created = F.expr("date_sub(attempt_date, cast(attempt_number - 1 AS int))")
    destinations = parcels.groupBy("tracking_number", "created_date").agg(F.min(F.struct("destination_lat", "destination_lon")).alias("_to"))
    placed = once.withColumn("created_date", created).join(destinations, ["tracking_number", "created_date"])
    points = placed.groupBy(F.col("attempt_date").alias("date"), F.col("_to.destination_lat").alias("_plat"), F.col("_to.destination_lon").alias("_plon")).agg(
        F.count("*").alias("_tried"), F.count_if("_reached").alias("_done")
    )
    targets = sites.select("pudo_id", F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"))
    near = radius_join(points, targets, radius_m, "_plat", "_plon", "_slat", "_slon", "_dist")
    sums = near.groupBy("pudo_id", "date").agg(F.sum("_tried").alias("home_attempts"), F.sum("_done").alias("home_deliveries"))
    return sums.select(
        "pudo_id", "date", F.col("date").alias("updated_at"), "home_attempts", "home_deliveries", (F.col("home_deliveries") / F.col("home_attempts")).alias("success_rate")
    )


GEOSPATIAL_COLUMNS = ["num_nearby_competing_pudos", "total_nearby_pudo_capacity", "daily_parcel_demand", "demand_capacity_ratio"]
