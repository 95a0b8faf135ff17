"""DataFrame logic of the daily cycle: what to load or score next, how
actuals flow back into predictions, and how scores become prediction rows.

The jobs in :mod:`sitecast.jobs.daily` apply these to the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecast.plans.monitoring import actuals

# Next business date when nothing has been loaded yet.
FIRST_BUSINESS_DATE = "2024-01-01"
MORNING, EVENING = "morning", "evening"


def load_status(load_log: DataFrame, parcels: DataFrame) -> DataFrame:
    """Days logged, last morning and evening dates and the next date to load."""
    last_parcel = parcels.select(F.max("created_date")).scalar()
    return load_log.agg(
        F.countDistinct("simulation_date").alias("days_logged"),
        F.max(F.when(F.col("phase") == MORNING, F.col("simulation_date"))).alias("last_morning"),
        F.max(F.when(F.col("phase") == EVENING, F.col("simulation_date"))).alias("last_evening"),
    ).select(
        "days_logged",
        "last_morning",
        "last_evening",
        F.coalesce(F.date_add(last_parcel, 1), F.date_add(F.col("last_morning"), 1), F.lit(FIRST_BUSINESS_DATE).cast("date")).alias(
            "next_date"
        ),
    )


def pending_dates(load_log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Dates with a morning load and no predictions in any version; the
    earliest is flagged."""
    mornings = load_log.filter(F.col("phase") == MORNING).select("simulation_date").distinct()
    scored = predictions.select(F.col("prediction_date").alias("simulation_date"))
    pending = mornings.join(scored, "simulation_date", "left_anti")
    earliest = pending.select(F.min("simulation_date")).scalar()
    return pending.select("simulation_date", (F.col("simulation_date") == earliest).alias("is_earliest"))


def with_actuals(predictions: DataFrame, occupancy: DataFrame, overwrite: bool = False) -> DataFrame:
    """Predictions with actual fill rate and error written from occupancy.

    A prediction matches the latest occupancy row of its site and date. With
    ``overwrite`` every matched row is set, otherwise only rows whose actual
    is still null. Unmatched rows keep their values; every row is kept.
    """
    act = actuals(occupancy).select("pudo_id", F.col("date").alias("prediction_date"), F.col("fill_rate").alias("_actual"))
    joined = predictions.join(act, ["pudo_id", "prediction_date"], "left")
    matched = F.col("_actual").isNotNull()
    set_ = matched if overwrite else matched & F.col("actual_fill_rate").isNull()
    return joined.select(
        *[
            F.when(set_, F.col("_actual")).otherwise(F.col("actual_fill_rate")).alias(c)
            if c == "actual_fill_rate"
            else F.when(set_, F.col("predicted_fill_rate") - F.col("_actual")).otherwise(F.col("prediction_error")).alias(c)
            if c == "prediction_error"
            else F.col(c)
            for c in predictions.columns
        ]
    )


def prediction_id(pudo_id: Column, date: Column, version: Column) -> Column:
    """64-bit id of a prediction, distinct per site, date and model version."""
    return F.xxhash64(pudo_id, date, version)


def prediction_records(scores: DataFrame, date: str | None, version: str, clock) -> DataFrame:
    """Shape ``scores`` (``pudo_id``, ``prediction``) into prediction rows for
    ``date``, or, with ``date`` None, for each row's own ``date`` column."""
    d = F.lit(date).cast("date") if date is not None else F.col("date")
    v = F.lit(version)
    return scores.select(
        prediction_id(F.col("pudo_id"), d, v).alias("prediction_id"),
        "pudo_id",
        d.alias("prediction_date"),
        F.col("prediction").cast("double").alias("predicted_fill_rate"),
        v.alias("model_version"),
        F.lit(clock).cast("timestamp_ntz").alias("prediction_timestamp"),
        F.lit(None).cast("double").alias("actual_fill_rate"),
        F.lit(None).cast("double").alias("prediction_error"),
    )


def last_known_rate(sites: DataFrame, occupancy: DataFrame, date: str) -> DataFrame:
    """Per site, the fill rate of its latest occupancy row before ``date``
    (ties on date: largest fill rate), clipped to [0, 1]; 0 when none."""
    before = occupancy.filter(F.col("date") < F.lit(date).cast("date"))
    last = before.groupBy("pudo_id").agg(F.max(F.struct("date", "fill_rate")).getField("fill_rate").alias("_rate"))
    return sites.select("pudo_id").join(last, "pudo_id", "left").select(
        "pudo_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce("_rate", F.lit(0.0)))).alias("prediction")
    )
