"""Working off business days that have not been through the whole daily cycle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.jobs.daily import append_logs, now
from sitecast.jobs.model import score_date
from sitecast.operators.occupancy import daily_occupancy
from sitecast.plans import daily as plans
from sitecast.schemas import TABLES
from sitecast.sources.warehouse import Warehouse


def due_days(load_log: DataFrame, predictions: DataFrame) -> DataFrame:
    """(simulation_date, closed, scored): loaded days without an evening close or without predictions."""
    days = load_log.groupBy("simulation_date").agg(*[F.max(F.col("phase") == phase).alias(phase) for phase in (plans.MORNING, plans.EVENING)])
    scored = predictions.select(F.col("prediction_date").alias("simulation_date")).distinct().withColumn("scored", F.lit(True))
    state = days.filter(plans.MORNING).join(scored, "simulation_date", "left")
    return state.select("simulation_date", F.col(plans.EVENING).alias("closed"), F.coalesce("scored", F.lit(False)).alias("scored")).filter("NOT (closed AND scored)")


def _on(column: str, days: list[str]) -> F.Column:
    return F.col(column).isin([F.lit(day).cast("date") for day in days])


def daily_catch_up(spark: SparkSession, data_dir: str, store_dir: str | None = None, clock: datetime | None = None) -> DataFrame:
    """Close, score and evaluate every due day; one row per day with what this run wrote.

    All days of a step go through it in one pass. Days are closed first, so that
    the features of later days see them. A repeated run is safe at any point:
    whole days are replaced, new predictions are written with their actuals, and the
    log, which ends a day's backlog, comes last. A day without attempts stays open.
    """
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=TABLES)
    stamp = clock or now()
    # As many rows as the log has days.
    due = due_days(wh.read("load_log"), wh.read("fill_predictions")).collect()
    days = [str(row.simulation_date) for row in due]
    to_close = [str(row.simulation_date) for row in due if not row.closed]
    to_score = [str(row.simulation_date) for row in due if not row.scored]

    attempts = wh.read("delivery_attempts").filter(_on("attempt_date", to_close))
    closing = {str(row[0]): 0 for row in attempts.select("attempt_date").distinct().collect()} if to_close else {}
    if closing:
        occupancy = daily_occupancy(attempts, wh.read("pickup_sites")).withColumn("created_at", F.lit(stamp).cast("timestamp_ntz"))
        closing |= wh.replace_days("site_occupancy", occupancy, closing)

    actual = wh.read("site_occupancy").filter(_on("date", days))
    predicted = {}
    if to_score:
        version, scores = score_date(wh, wh, to_score, fallback=False)
        records = plans.prediction_records(scores, None, version, stamp)
        predicted = wh.replace_days("fill_predictions", plans.with_actuals(records, actual), to_score)
    earlier = wh.read("fill_predictions").filter(_on("prediction_date", [day for day in days if day not in to_score]))
    if len(days) > len(to_score):
        wh.replace_partitions("fill_predictions", plans.with_actuals(earlier, actual))
    if closing:
        append_logs(wh, closing, plans.EVENING, stamp)

    stored = wh.read("fill_predictions").filter(_on("prediction_date", days)).groupBy(F.col("prediction_date").alias("simulation_date"))
    evaluated = stored.agg(F.count("actual_fill_rate").alias("predictions_evaluated"), F.avg(F.when(F.col("actual_fill_rate").isNotNull(), F.abs("prediction_error"))).alias("mae"))
    written = [(row.simulation_date, predicted.get(str(row.simulation_date), 0), closing.get(str(row.simulation_date), 0)) for row in due]
    return (
        spark.createDataFrame(written, "simulation_date date, predictions_added bigint, occupancy_rows bigint")
        .join(evaluated, "simulation_date", "left")
        .select("simulation_date", "predictions_added", "occupancy_rows", F.coalesce("predictions_evaluated", F.lit(0)).alias("predictions_evaluated"), "mae")
    )
