"""Prediction monitoring: errors against actual occupancy, alerts, accuracy.

Scalars such as "the latest prediction date" are uncorrelated scalar
subqueries (``DataFrame.scalar()``): Spark computes them once as a separate
one-row aggregate and filters with the value, without a join or a trip
through the Python driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.functions.reduce import latest_per_key

# Predicted fill rate above which a site-day raises an alert.
ALERT_THRESHOLD = 0.85
# Mean absolute error limits of the accuracy grades.
GRADE_EXCELLENT_MAE, GRADE_GOOD_MAE = 0.10, 0.20
# Alerts listed by the current-alerts report.
TOP_ALERTS = 20


def actuals(occupancy: DataFrame) -> DataFrame:
    """One actual fill rate per (pudo_id, date): latest created_at, then largest fill rate."""
    return latest_per_key(occupancy, ["pudo_id", "date"], ["created_at", "fill_rate"]).select(
        "pudo_id", "date", "fill_rate"
    )


def prediction_errors(predictions: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Every prediction with an actual on its site and date, with its error."""
    act = actuals(occupancy).select("pudo_id", F.col("date").alias("prediction_date"), F.col("fill_rate").alias("actual_fill_rate"))
    stored = predictions.select("prediction_id", "pudo_id", "prediction_date", "model_version", "predicted_fill_rate")
    return stored.join(act, ["pudo_id", "prediction_date"], "inner").select(
        "prediction_id",
        "pudo_id",
        "prediction_date",
        "model_version",
        "predicted_fill_rate",
        "actual_fill_rate",
        (F.col("predicted_fill_rate") - F.col("actual_fill_rate")).alias("prediction_error"),
    )


def site_error_breakdown(predictions: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Absolute and signed error of each site over all its evaluated predictions, worst first."""
    error = F.col("prediction_error")
    return (
        prediction_errors(predictions, occupancy)
        .groupBy("pudo_id")
        .agg(
            F.count_distinct("prediction_date").alias("evaluated_dates"),
            F.count("*").alias("predictions_evaluated"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("mean_error"),
        )
        .orderBy(F.desc("mae"))
    )


def alert_outcomes(predictions: DataFrame, occupancy: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alerts raised, evaluated, confirmed and missed per date and model version."""
    actual = actuals(occupancy).select("pudo_id", F.col("date").alias("prediction_date"), F.col("fill_rate").alias("actual"))
    raised, over = F.col("predicted_fill_rate") > threshold, F.col("actual") > threshold
    return (
        predictions.select("pudo_id", "prediction_date", "model_version", "predicted_fill_rate")
        .join(actual, ["pudo_id", "prediction_date"], "left")
        .groupBy("prediction_date", "model_version")
        .agg(
            F.count_if(raised).alias("alerts_raised"),
            F.count_if(raised & F.col("actual").isNotNull()).alias("alerts_evaluated"),
            F.count_if(raised & over).alias("alerts_confirmed"),
            F.count_if(~raised & over).alias("alerts_missed"),
        )
    )


def _with_site(alerts: DataFrame, sites: DataFrame) -> DataFrame:
    site = sites.select("pudo_id", "pudo_name", "pudo_type", "capacity")
    return alerts.join(site, "pudo_id", "inner").withColumn(
        "predicted_occupancy", F.round(F.col("predicted_fill_rate") * F.col("capacity")).cast("bigint")
    )


def open_alerts(predictions: DataFrame, sites: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Predictions above the threshold still without an actual, highest first."""
    open_ = predictions.filter((F.col("predicted_fill_rate") > threshold) & F.col("actual_fill_rate").isNull())
    return (
        _with_site(open_, sites)
        .select(
            "prediction_id",
            "pudo_id",
            "pudo_name",
            "pudo_type",
            "prediction_date",
            "predicted_fill_rate",
            "capacity",
            "predicted_occupancy",
            "model_version",
            "prediction_timestamp",
        )
        .orderBy(F.col("predicted_fill_rate").desc())
    )


def current_alerts(predictions: DataFrame, sites: DataFrame, threshold: float = ALERT_THRESHOLD, k: int = TOP_ALERTS) -> DataFrame:
    """Top ``k`` alerts of the latest date that has any alert."""
    alerts = _with_site(predictions.filter(F.col("predicted_fill_rate") > threshold), sites)
    latest = alerts.select(F.max("prediction_date")).scalar()
    return (
        alerts.filter(F.col("prediction_date") == latest)
        .orderBy(
            F.col("predicted_fill_rate").desc(),
            F.col("pudo_id").asc(),
            F.col("model_version").asc(),
            F.col("prediction_timestamp").asc(),
        )
        .limit(k)
        .select(
            "pudo_id",
            "pudo_name",
            "pudo_type",
            "prediction_date",
            "predicted_fill_rate",
            "capacity",
            "predicted_occupancy",
            "model_version",
        )
    )


def prediction_run_stats(predictions: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """For the latest prediction date, predictions and alerts per model version."""
    latest = predictions.select(F.max("prediction_date")).scalar()
    return (
        predictions.filter(F.col("prediction_date") == latest)
        .groupBy("prediction_date", "model_version")
        .agg(
            F.count("*").alias("pudos_predicted"),
            F.count_if(F.col("predicted_fill_rate") > threshold).alias("high_risk_count"),
        )
    )


def latest_evaluable_date(predictions: DataFrame, occupancy: DataFrame) -> DataFrame:
    """The latest prediction date with at least one matching occupancy row."""
    occ = occupancy.select("pudo_id", F.col("date").alias("prediction_date"))
    matched = predictions.select("pudo_id", "prediction_date").join(occ, ["pudo_id", "prediction_date"], "left_semi")
    return matched.agg(F.max("prediction_date").alias("prediction_date"))


def _grade(mae):
    return (
        F.when(mae < GRADE_EXCELLENT_MAE, F.lit("excellent"))
        .when(mae < GRADE_GOOD_MAE, F.lit("good"))
        .otherwise(F.lit("retrain"))
    )


def evaluation_metrics(
    predictions: DataFrame, occupancy: DataFrame, date: str | None = None, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """One day's accuracy: count, MAE, RMSE, bias, alert precision and grade.

    ``date`` defaults to the latest evaluable date. A day without matched
    predictions raises an error when the result is computed.
    """
    errors = prediction_errors(predictions, occupancy)
    if date is None:
        day = latest_evaluable_date(predictions, occupancy).scalar()
    else:
        day = F.lit(date).cast("date")
    e = F.col("prediction_error")
    agg = errors.filter(F.col("prediction_date") == day).agg(
        F.count("*").alias("predictions_evaluated"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("mean_error"),
        F.count_if(F.col("predicted_fill_rate") > threshold).alias("total_alerts"),
        F.count_if((F.col("predicted_fill_rate") > threshold) & (F.col("actual_fill_rate") > threshold)).alias("correct_alerts"),
        F.max("prediction_date").alias("prediction_date"),
    )
    return agg.select(
        F.when(F.col("predictions_evaluated") > 0, F.col("prediction_date"))
        .otherwise(F.raise_error(F.lit("no predictions with actual occupancy for the evaluated date")))
        .cast("date")
        .alias("prediction_date"),
        "predictions_evaluated",
        "mae",
        "rmse",
        "mean_error",
        "total_alerts",
        "correct_alerts",
        F.try_divide(F.col("correct_alerts"), F.col("total_alerts")).cast("double").alias("alert_precision"),
        _grade(F.col("mae")).alias("grade"),
    )


def inference_metrics(predictions: DataFrame) -> DataFrame:
    """Per prediction date and model version, accuracy of predictions with actuals."""
    e = F.col("prediction_error")
    return (
        predictions.filter(F.col("actual_fill_rate").isNotNull())
        .groupBy("prediction_date", "model_version")
        .agg(
            F.count("*").alias("total_predictions"),
            F.count("actual_fill_rate").alias("predictions_with_actuals"),
            F.avg(e).alias("mean_error"),
            F.avg(F.abs(e)).alias("mean_absolute_error"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            F.min(e).alias("min_error"),
            F.max(e).alias("max_error"),
            F.count_if(e > 0).alias("over_predictions"),
            F.count_if(e < 0).alias("under_predictions"),
        )
    )


def recent_metrics(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest per-date, per-version accuracy rows."""
    return metrics.orderBy(F.col("prediction_date").desc(), F.col("model_version").asc()).limit(n)


def metrics_summary(metrics: DataFrame) -> DataFrame:
    """Days evaluated and unweighted means of per-date, per-version MAE and RMSE."""
    return metrics.agg(
        F.countDistinct("prediction_date").alias("days_evaluated"),
        F.avg("mean_absolute_error").alias("avg_mae"),
        F.avg("rmse").alias("avg_rmse"),
    )
