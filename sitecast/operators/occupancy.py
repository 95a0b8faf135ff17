"""Daily site occupancy from delivery attempts.

A site-day's deliveries are the distinct attempts delivered to that site on
that day, so a row loaded twice or sent again counts once. Fill rate is
deliveries over the site's daily capacity, not capped at 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.functions.reduce import reduce_occupancy

# Status of an attempt that left the parcel at a pick-up site.
DELIVERED_TO_SITE = "DELIVERED_TO_PUDO"


def daily_occupancy(attempts: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per (pudo_id, date) with at least one site delivery.

    Only attempts whose status is exactly ``DELIVERED_TO_PUDO`` and whose site
    exists count; fill rate is null for a site of capacity 0. The distinct
    count is planned as a two-step aggregate (site, day, attempt) then (site,
    day), each pre-aggregated before its shuffle, so the hot central site does
    not land whole in one task. Sites join after the aggregation, when both
    sides are one row per key.
    """
    delivered = attempts.filter((F.col("delivery_status") == DELIVERED_TO_SITE) & F.col("pudo_id").isNotNull())
    counts = delivered.groupBy("pudo_id", F.col("attempt_date").alias("date")).agg(
        F.countDistinct("attempt_id").alias("daily_deliveries")
    )
    capacity = sites.select("pudo_id", "capacity")
    return counts.join(capacity, "pudo_id", "inner").select(
        "pudo_id",
        "date",
        "daily_deliveries",
        F.when(F.col("capacity") != 0, F.col("daily_deliveries") / F.col("capacity")).cast("double").alias("fill_rate"),
    )


def hourly_occupancy(attempts: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per (pudo_id, date) of :func:`daily_occupancy` and hour of the day.

    An attempt counts once, in the hour of the earliest valid time (H:MM or
    HH:MM) of its rows; one without a valid time counts in the last hour, since
    it is only known to be delivered when the day is closed. The 24 counts of a
    site-day are added up within one row, so hours without deliveries cost
    nothing before the end and need no window.
    """
    parts = [F.regexp_extract("attempt_time", r"^\s*([01]?\d|2[0-3]):([0-5]\d)\s*$", k) for k in (1, 2)]
    minute = F.when(parts[0] != "", parts[0].cast("int") * 60 + parts[1].cast("int"))
    delivered = attempts.filter((F.col("delivery_status") == DELIVERED_TO_SITE) & F.col("pudo_id").isNotNull() & F.col("attempt_id").isNotNull())
    once = delivered.groupBy("pudo_id", F.col("attempt_date").alias("date"), "attempt_id").agg(F.min(minute).alias("minute"))
    hour = F.coalesce((F.col("minute") / 60).cast("int"), F.lit(23))
    by_hour = F.array(*[F.count_if(hour == k) for k in range(24)]).alias("by_hour")
    counts = once.groupBy("pudo_id", "date").agg(by_hour).join(sites.select("pudo_id", "capacity"), "pudo_id")
    hours = counts.select("pudo_id", "date", "capacity", "by_hour", F.posexplode("by_hour").alias("hour", "deliveries"))
    so_far = F.expr("aggregate(slice(by_hour, 1, hour + 1), 0L, (sum, n) -> sum + n)")
    return hours.withColumn("deliveries_so_far", so_far).select(
        "pudo_id",
        "date",
        "hour",
        "deliveries",
        "deliveries_so_far",
        F.when(F.col("capacity") != 0, F.col("deliveries_so_far") / F.col("capacity")).cast("double").alias("fill_rate"),
    )


def occupancy_restatement(stored: DataFrame, attempts: DataFrame, sites: DataFrame) -> DataFrame:
    """Closed site-days whose stored deliveries differ from a recount.

    Stored rows are reduced to the latest per site-day; the recount is
    :func:`daily_occupancy`. Only dates up to the latest stored date are
    compared, and a site-day missing on one side counts as different.
    """
    last_stored = stored.select(F.max("date")).scalar()
    kept = reduce_occupancy(stored).filter(F.col("date") <= last_stored).select(
        "pudo_id", "date", F.col("daily_deliveries").alias("stored_deliveries")
    )
    current = (
        daily_occupancy(attempts.filter(F.col("attempt_date") <= last_stored), sites)
        .select("pudo_id", "date", F.col("daily_deliveries").alias("current_deliveries"), F.col("fill_rate").alias("current_fill_rate"))
    )
    both = kept.join(current, ["pudo_id", "date"], "full_outer")
    return both.filter(~F.col("stored_deliveries").eqNullSafe(F.col("current_deliveries"))).select(
        "pudo_id", "date", "stored_deliveries", "current_deliveries", "current_fill_rate"
    )
