"""Allocating parcels to nearby pick-up sites under daily capacity.

Distances are planar km (degrees scaled by fixed km-per-degree factors), so
the radius joins use the exact 2-D grid of :mod:`sitecast.operators.radius`.
A parcel looks for sites in distance tiers: the first tier with any
available site is where it chooses.

The assignment runs in rounds, all of them Spark jobs: every unplaced parcel
proposes its best available site, each site accepts the best proposals up to
its free capacity, loads grow and the rest try again. A site only ever
fills, so a tier that runs out of space never reopens. Lineage is cut with a
reliable checkpoint of each round's acceptances.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecast.operators.radius import radius_join
from sitecast.session import shared_dir

# Search radii in km, nearest first.
TIERS_KM: tuple[float, ...] = (5.0, 10.0, 50.0)
# Search radii in km beyond the nearest tier when only the best site counts. They
# grow by about half, so a wider search costs little more than the sites it adds.
RINGS_KM: tuple[float, ...] = (10.0, 15.0, 23.0, 34.0, 50.0)
# Distance scale in km of the exponential preference for near sites.
DISTANCE_SCALE_KM = 2.0
# Preference factor of a locker over other site types.
LOCKER_BONUS = 1.2
# Statuses of attempts that needed a pick-up site.
SITE_STATUSES = ("DELIVERED_TO_PUDO", "FAILED_NO_CAPACITY")
# Salt buckets used to take a site's best proposals without sorting all of
# a hot site's proposals in one task.
ACCEPT_SALT_BUCKETS = 64
# Rounds after which the placed parcels are merged into one checkpoint, so
# plans stay short however many rounds a day needs.
CONSOLIDATE_EVERY = 8


def parcels_needing_site(attempts: DataFrame, parcels: DataFrame, day: str) -> DataFrame:
    """Parcels whose attempt on ``day`` needed a site, with their destination.

    The destination comes from the parcel row created ``attempt_number - 1``
    days before; if several match, the smallest (lat, lon) is used, and
    parcels without a matching row are dropped.
    """
    d = F.lit(day).cast("date")
    need = (
        attempts.filter((F.col("attempt_date") == d) & F.col("delivery_status").isin(*SITE_STATUSES))
        .select("tracking_number", F.date_sub(d, (F.col("attempt_number") - 1).cast("int")).alias("created_date"))
        .distinct()
    )
    # The creation dates these parcels can have: one per distinct attempt
    # number on the day, a handful of values. As a literal list they reach
    # the parcel scan, which then reads only those days.
    created = [r["created_date"] for r in need.select("created_date").distinct().collect()]
    dest = parcels.filter(F.col("created_date").isin(created)).select(
        "tracking_number", "created_date", "destination_lat", "destination_lon"
    )
    return (
        need.join(dest, ["tracking_number", "created_date"], "inner")
        .groupBy("tracking_number")
        .agg(F.min(F.struct("destination_lat", "destination_lon")).alias("_d"))
        .select("tracking_number", F.col("_d.destination_lat").alias("lat"), F.col("_d.destination_lon").alias("lon"))
    )


def active_sites(sites: DataFrame) -> DataFrame:
    """Active sites with their position, capacity and locker flag."""
    return sites.filter(F.col("is_active")).select(
        "pudo_id",
        F.col("latitude").alias("site_lat"),
        F.col("longitude").alias("site_lon"),
        "capacity",
        (F.upper(F.trim(F.col("pudo_type"))) == "LOCKER").alias("is_locker"),
    )


def candidate_sites(parcels: DataFrame, sites: DataFrame, radius_km: float = TIERS_KM[0]) -> DataFrame:
    """Active sites within ``radius_km`` of every distinct parcel destination."""
    points = parcels.select(
        "tracking_number", "created_date", F.col("destination_lat").alias("lat"), F.col("destination_lon").alias("lon")
    ).distinct()
    pairs = radius_join(points, active_sites(sites), radius_km, "lat", "lon", "site_lat", "site_lon", "distance_km", metric="planar")
    return pairs.select("tracking_number", "created_date", "pudo_id", "distance_km")


def near_pairs(parcels: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Parcels with every site within the radius, computed once."""
    shared_dir(parcels.sparkSession)
    pairs = radius_join(parcels, sites, radius_km, "lat", "lon", "site_lat", "site_lon", "distance_km", metric="planar")
    return pairs.withColumn("tier_km", F.lit(float(radius_km))).checkpoint()


def tiered_candidates(parcels: DataFrame, available: DataFrame, tiers: Sequence[float] = TIERS_KM) -> DataFrame:
    """For each parcel, the available sites within its nearest tier having any.

    ``parcels`` has ``tracking_number``, ``lat``, ``lon``; ``available`` has
    ``pudo_id``, ``site_lat``, ``site_lon`` and any further site columns.
    Each wider tier is searched only for the parcels the narrower ones left.
    """
    remaining = parcels
    found = []
    for tier in tiers:
        pairs = near_pairs(remaining, available, tier)
        found.append(pairs)
        remaining = remaining.join(pairs.select("tracking_number").distinct(), "tracking_number", "left_anti")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def preference_weight(distance_km, load, capacity, is_locker):
    """exp(-km / 2) x (1 - load / capacity) x (1.2 for a locker)."""
    bonus = F.when(is_locker, F.lit(LOCKER_BONUS)).otherwise(F.lit(1.0))
    return F.exp(-distance_km / F.lit(DISTANCE_SCALE_KM)) * (F.lit(1.0) - load / capacity) * bonus


def assignment_weights(candidates: DataFrame) -> DataFrame:
    """Weights of each parcel's candidates, normalised to sum to 1 per parcel.

    ``candidates`` needs ``tracking_number``, ``pudo_id``, ``distance_km``,
    ``load``, ``capacity`` and ``is_locker``. A parcel whose weights sum to 0
    gets equal shares. A parcel's group is bounded by the sites in its tier.
    """
    per_parcel = Window.partitionBy("tracking_number")
    w = candidates.withColumn(
        "weight", preference_weight(F.col("distance_km"), F.col("load"), F.col("capacity"), F.col("is_locker"))
    )
    total = F.sum("weight").over(per_parcel)
    n = F.count("*").over(per_parcel)
    return w.withColumn(
        "normalised_weight", F.when(total != 0, F.col("weight") / total).otherwise(F.lit(1.0) / n)
    )


def _available(sites: DataFrame, loads: DataFrame) -> DataFrame:
    return (
        sites.join(loads, "pudo_id", "left")
        .withColumn("load", F.coalesce("load", F.lit(0)).cast("bigint"))
        .filter(F.col("load") < F.col("capacity"))
    )


def best_sites(pairs: DataFrame) -> DataFrame:
    """Each parcel's site of highest weight, the smallest id among equals, and its free capacity."""
    weight = preference_weight(F.col("distance_km"), F.col("load"), F.col("capacity"), F.col("is_locker"))
    ranked = F.struct(weight.alias("weight"), (-F.col("pudo_id")).alias("neg_id"), "pudo_id", (F.col("capacity") - F.col("load")).alias("free"))
    return pairs.groupBy("tracking_number").agg(F.max(ranked).alias("_p")).select("tracking_number", "_p.weight", "_p.pudo_id", "_p.free")


def best_far_sites(parcels: DataFrame, available: DataFrame) -> DataFrame:
    """``best_sites`` beyond the nearest tier, searched in growing rings.

    At a tier's edge every parcel with a site is settled. In between, one is
    settled when no site further out could weigh more than its best one.
    """
    found = []
    for radius in RINGS_KM:
        best = best_sites(radius_join(parcels, available, radius, "lat", "lon", "site_lat", "site_lon", "distance_km", metric="planar"))
        if radius not in TIERS_KM:
            best = best.filter(F.col("weight") >= LOCKER_BONUS * math.exp(-radius / DISTANCE_SCALE_KM))
        found.append(best.checkpoint())
        parcels = parcels.join(found[-1].select("tracking_number"), "tracking_number", "left_anti")
        if parcels.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def _accept(proposals: DataFrame) -> DataFrame:
    """Each site's best proposals (weight desc, tracking number asc) up to its
    free capacity. Ranking runs first within salted slices of a site and then
    over the slices' survivors, so no task sorts all of a hot site's
    proposals; the result is exact because a site's global best are among
    its slices' best."""
    order = [F.col("weight").desc(), F.col("tracking_number").asc()]
    salted = proposals.withColumn("_salt", F.pmod(F.xxhash64("tracking_number"), F.lit(ACCEPT_SALT_BUCKETS)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("pudo_id", "_salt").orderBy(*order))).filter(
        F.col("_r") <= F.col("free")
    )
    second = first.withColumn("_r", F.row_number().over(Window.partitionBy("pudo_id").orderBy(*order))).filter(
        F.col("_r") <= F.col("free")
    )
    return second.select("tracking_number", "pudo_id")


def _union(spark, parts: list[DataFrame]) -> DataFrame:
    out = spark.createDataFrame([], "tracking_number string, pudo_id bigint")
    for part in parts:
        out = out.unionByName(part)
    return out


def capacity_assignment(need: DataFrame, sites: DataFrame) -> DataFrame:
    """One site per parcel by preference weight, never exceeding capacity.

    ``need`` has ``tracking_number``, ``lat``, ``lon``. Returns one row per
    parcel: ``tracking_number``, ``pudo_id`` (null when unplaced) and
    ``status`` (``DELIVERED_TO_PUDO`` or ``FAILED_NO_CAPACITY``). Rounds go
    on until no parcel can propose; each places at least one. Pairs of the nearest
    tier are computed once and only joined with the loads in each round; beyond it
    rings are searched for the parcels whose near sites are all full.
    """
    spark = need.sparkSession
    shared_dir(spark)
    site_rows = active_sites(sites).filter(F.col("capacity") > 0)
    parcels = need.select("tracking_number", "lat", "lon").checkpoint()
    placed_parts: list[DataFrame] = []
    nearest = near_pairs(parcels, site_rows, TIERS_KM[0])
    while True:
        placed = _union(spark, placed_parts)
        loads = placed.groupBy("pudo_id").agg(F.count("*").alias("load"))
        unplaced = parcels.join(placed.select("tracking_number"), "tracking_number", "left_anti")
        available = _available(site_rows, loads)
        near = nearest.join(unplaced.select("tracking_number"), "tracking_number", "left_semi").join(available.select("pudo_id", "load"), "pudo_id")
        proposals = best_sites(near).checkpoint()
        left = unplaced.join(proposals.select("tracking_number"), "tracking_number", "left_anti").checkpoint()
        if not left.isEmpty():
            proposals = proposals.unionByName(best_far_sites(left, available))
        # Every proposal goes to a site with free capacity, which accepts at
        # least one: no acceptance means no parcel could propose.
        accepted = _accept(proposals).checkpoint()
        if accepted.isEmpty():
            break
        placed_parts.append(accepted)
        if len(placed_parts) >= CONSOLIDATE_EVERY:
            placed_parts = [_union(spark, placed_parts).checkpoint()]
    placed = _union(spark, placed_parts)
    return parcels.select("tracking_number").join(placed, "tracking_number", "left").select(
        "tracking_number",
        "pudo_id",
        F.when(F.col("pudo_id").isNotNull(), F.lit("DELIVERED_TO_PUDO")).otherwise(F.lit("FAILED_NO_CAPACITY")).alias("status"),
    )
