"""Monitoring jobs over stored predictions and occupancy below ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecast.jobs import features
from sitecast.plans import drift
from sitecast.plans import monitoring as plans
from sitecast.sources.tables import read_table


def _pred(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fill_predictions")


def _occ(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_occupancy")


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pickup_sites")


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions matched to actual occupancy, with their errors."""
    return plans.prediction_errors(_pred(spark, data_dir), _occ(spark, data_dir))


def site_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction error per site, to find the sites that the model serves badly."""
    return plans.site_error_breakdown(_pred(spark, data_dir), _occ(spark, data_dir))


def alert_outcomes(spark: SparkSession, data_dir: str, threshold: float = plans.ALERT_THRESHOLD) -> DataFrame:
    """How many alerts actual occupancy confirmed, and how many full site-days had none."""
    return plans.alert_outcomes(_pred(spark, data_dir), _occ(spark, data_dir), threshold)


def open_alerts(spark: SparkSession, data_dir: str, threshold: float = plans.ALERT_THRESHOLD) -> DataFrame:
    """Alerts without an actual yet, on any date, highest first."""
    return plans.open_alerts(_pred(spark, data_dir), _sites(spark, data_dir), threshold)


def current_alerts(spark: SparkSession, data_dir: str, threshold: float = plans.ALERT_THRESHOLD, k: int = plans.TOP_ALERTS) -> DataFrame:
    """Top alerts of the latest date with any alert."""
    return plans.current_alerts(_pred(spark, data_dir), _sites(spark, data_dir), threshold, k)


def prediction_run_stats(spark: SparkSession, data_dir: str, threshold: float = plans.ALERT_THRESHOLD) -> DataFrame:
    """Predictions and alerts per model version on the latest prediction date."""
    return plans.prediction_run_stats(_pred(spark, data_dir), threshold)


def latest_evaluable_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest prediction date with a matching occupancy row."""
    return plans.latest_evaluable_date(_pred(spark, data_dir), _occ(spark, data_dir))


def evaluation_metrics(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """One day's accuracy and alert precision, graded."""
    return plans.evaluation_metrics(_pred(spark, data_dir), _occ(spark, data_dir), date)


def inference_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per prediction date and model version."""
    return plans.inference_metrics(_pred(spark, data_dir))


def recent_metrics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest per-date, per-version accuracy rows."""
    return plans.recent_metrics(plans.inference_metrics(_pred(spark, data_dir)), n)


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days evaluated and mean MAE and RMSE over them."""
    return plans.metrics_summary(plans.inference_metrics(_pred(spark, data_dir)))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature and the label moved from the training period to the latest days."""
    return drift.drift_report(*_dataset_periods(spark, data_dir))


def concept_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the fill rate's dependence on each model feature changed between the same periods."""
    return drift.concept_drift_report(*_dataset_periods(spark, data_dir))


def _dataset_periods(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return features.leak_free_training_dataset(spark, data_dir), features.split_bounds(spark, data_dir)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, source tables registered as views under their names)
# stating what the jobs above return. Tests compare each job with its SQL.

_ACTUALS_CTE = """actuals AS (
    SELECT pudo_id, date, fill_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY pudo_id, date ORDER BY created_at DESC NULLS LAST, fill_rate DESC) AS rn
        FROM site_occupancy) WHERE rn = 1)"""

_ERRORS_CTE = f"""{_ACTUALS_CTE},
errors AS (
    SELECT p.prediction_id, p.pudo_id, p.prediction_date, p.model_version, p.predicted_fill_rate,
        a.fill_rate AS actual_fill_rate, p.predicted_fill_rate - a.fill_rate AS prediction_error
    FROM fill_predictions p JOIN actuals a ON p.pudo_id = a.pudo_id AND p.prediction_date = a.date)"""

PREDICTION_ERRORS_SQL = f"WITH {_ERRORS_CTE} SELECT * FROM errors"

OPEN_ALERTS_SQL = """
SELECT p.prediction_id, p.pudo_id, s.pudo_name, s.pudo_type, p.prediction_date, p.predicted_fill_rate, s.capacity,
    CAST(round(p.predicted_fill_rate * s.capacity) AS BIGINT) AS predicted_occupancy, p.model_version, p.prediction_timestamp
FROM fill_predictions p JOIN pickup_sites s ON p.pudo_id = s.pudo_id
WHERE p.predicted_fill_rate > 0.85 AND p.actual_fill_rate IS NULL
ORDER BY p.predicted_fill_rate DESC
"""

CURRENT_ALERTS_SQL = """
WITH alerts AS (
    SELECT p.*, s.pudo_name, s.pudo_type, s.capacity
    FROM fill_predictions p JOIN pickup_sites s ON p.pudo_id = s.pudo_id
    WHERE p.predicted_fill_rate > 0.85)
SELECT pudo_id, pudo_name, pudo_type, prediction_date, predicted_fill_rate, capacity,
    CAST(round(predicted_fill_rate * capacity) AS BIGINT) AS predicted_occupancy, model_version
FROM alerts WHERE prediction_date = (SELECT max(prediction_date) FROM alerts)
ORDER BY predicted_fill_rate DESC, pudo_id, model_version, prediction_timestamp
LIMIT 20
"""

PREDICTION_RUN_STATS_SQL = """
SELECT prediction_date, model_version, count(*) AS pudos_predicted, count(*) FILTER (WHERE predicted_fill_rate > 0.85) AS high_risk_count
FROM fill_predictions WHERE prediction_date = (SELECT max(prediction_date) FROM fill_predictions)
GROUP BY prediction_date, model_version
"""

LATEST_EVALUABLE_DATE_SQL = """
SELECT max(p.prediction_date) AS prediction_date
FROM fill_predictions p WHERE EXISTS (SELECT 1 FROM site_occupancy o WHERE o.pudo_id = p.pudo_id AND o.date = p.prediction_date)
"""

EVALUATION_METRICS_SQL = f"""
WITH {_ERRORS_CTE},
day AS ({LATEST_EVALUABLE_DATE_SQL}),
e AS (SELECT * FROM errors WHERE prediction_date = (SELECT prediction_date FROM day)),
m AS (
    SELECT max(prediction_date) AS prediction_date, count(*) AS predictions_evaluated,
        avg(abs(prediction_error)) AS mae, sqrt(avg(prediction_error * prediction_error)) AS rmse, avg(prediction_error) AS mean_error,
        count(*) FILTER (WHERE predicted_fill_rate > 0.85) AS total_alerts,
        count(*) FILTER (WHERE predicted_fill_rate > 0.85 AND actual_fill_rate > 0.85) AS correct_alerts
    FROM e)
SELECT prediction_date, predictions_evaluated, mae, rmse, mean_error, total_alerts, correct_alerts,
    CASE WHEN total_alerts > 0 THEN CAST(correct_alerts AS DOUBLE) / total_alerts END AS alert_precision,
    CASE WHEN mae < 0.10 THEN 'excellent' WHEN mae < 0.20 THEN 'good' ELSE 'retrain' END AS grade
FROM m
"""

INFERENCE_METRICS_SQL = """
SELECT prediction_date, model_version, count(*) AS total_predictions, count(actual_fill_rate) AS predictions_with_actuals,
    avg(prediction_error) AS mean_error, avg(abs(prediction_error)) AS mean_absolute_error,
    sqrt(avg(prediction_error * prediction_error)) AS rmse, min(prediction_error) AS min_error, max(prediction_error) AS max_error,
    count(*) FILTER (WHERE prediction_error > 0) AS over_predictions, count(*) FILTER (WHERE prediction_error < 0) AS under_predictions
FROM fill_predictions WHERE actual_fill_rate IS NOT NULL
GROUP BY prediction_date, model_version
"""

RECENT_METRICS_SQL = f"SELECT * FROM ({INFERENCE_METRICS_SQL}) ORDER BY prediction_date DESC, model_version LIMIT 10"

METRICS_SUMMARY_SQL = f"""
SELECT count(DISTINCT prediction_date) AS days_evaluated, avg(mean_absolute_error) AS avg_mae, avg(rmse) AS avg_rmse
FROM ({INFERENCE_METRICS_SQL})
"""

# evaluate_day returns the metrics row of evaluation_metrics before it writes actuals back.
EVALUATE_DAY_SQL = EVALUATION_METRICS_SQL

SITE_ERROR_BREAKDOWN_SQL = f"""
WITH {_ACTUALS_CTE}
SELECT pudo_id, count(DISTINCT prediction_date) AS evaluated_dates, count(*) AS predictions_evaluated,
    avg(abs(predicted_fill_rate - fill_rate)) AS mae, sqrt(avg((predicted_fill_rate - fill_rate) ** 2)) AS rmse,
    avg(predicted_fill_rate - fill_rate) AS mean_error
FROM fill_predictions p JOIN (SELECT pudo_id, date AS prediction_date, fill_rate FROM actuals) a USING (pudo_id, prediction_date)
GROUP BY pudo_id ORDER BY mae DESC
"""

ALERT_OUTCOMES_SQL = f"""
WITH {_ACTUALS_CTE}
SELECT prediction_date, model_version, count(*) FILTER (predicted_fill_rate > 0.85) AS alerts_raised,
    count(*) FILTER (predicted_fill_rate > 0.85 AND fill_rate IS NOT NULL) AS alerts_evaluated,
    count(*) FILTER (predicted_fill_rate > 0.85 AND fill_rate > 0.85) AS alerts_confirmed,
    count(*) FILTER (predicted_fill_rate <= 0.85 AND fill_rate > 0.85) AS alerts_missed
FROM fill_predictions p LEFT JOIN (SELECT pudo_id, date AS prediction_date, fill_rate FROM actuals) a USING (pudo_id, prediction_date)
GROUP BY ALL
"""

_PERIODS_CTE = f"""dataset AS ({features.LEAK_FREE_TRAINING_DATASET_SQL}),
bounds AS ({features.SPLIT_BOUNDS_SQL}),
long AS (
    SELECT b.split, u.* FROM (
        UNPIVOT (SELECT date, fill_rate AS label, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in drift.DRIFT_COLUMNS)} FROM dataset)
        ON {", ".join(drift.DRIFT_COLUMNS)} INTO NAME feature VALUE x) u
    JOIN bounds b ON u.date BETWEEN b.start_date AND b.end_date WHERE b.split IN ('train', 'test')),
names AS (SELECT unnest({drift.DRIFT_COLUMNS}) AS feature)"""

DRIFT_REPORT_SQL = f"""
WITH {_PERIODS_CTE},
stats AS (
    SELECT feature, count(*) FILTER (WHERE split = 'train') AS n1, count(*) FILTER (WHERE split = 'test') AS n2,
        avg(x) FILTER (WHERE split = 'train') AS m1, avg(x) FILTER (WHERE split = 'test') AS m2,
        count(DISTINCT x) FILTER (WHERE split = 'train') AS different, stddev_pop(x) FILTER (WHERE split = 'train') AS deviation
    FROM long GROUP BY feature),
points AS (
    SELECT feature, x, sum(count(*) FILTER (WHERE split = 'train')) OVER up AS c1, sum(count(*) FILTER (WHERE split = 'test')) OVER up AS c2,
        lead(x) OVER (PARTITION BY feature ORDER BY x) - x AS width
    FROM long GROUP BY feature, x WINDOW up AS (PARTITION BY feature ORDER BY x)),
areas AS (SELECT feature, sum(abs(c1 / nullif(n1, 0) - c2 / nullif(n2, 0)) * width) AS area FROM points JOIN stats USING (feature) GROUP BY feature)
SELECT feature, coalesce(n1, 0) AS baseline_values, coalesce(n2, 0) AS recent_values, m1 AS baseline_mean, m2 AS recent_mean,
    CASE WHEN different > 1 AND n2 > 0 THEN coalesce(area, 0) / deviation END AS drift
FROM names LEFT JOIN stats USING (feature) LEFT JOIN areas USING (feature)
"""

CONCEPT_DRIFT_REPORT_SQL = f"""
WITH {_PERIODS_CTE},
lines AS (
    SELECT feature, split, count(*) AS n, CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(label, x) END AS slope,
        avg(label) - regr_slope(label, x) * avg(x) AS base, stddev_pop(label) AS deviation, count(DISTINCT label) AS different
    FROM long GROUP BY feature, split),
gaps AS (
    SELECT r.feature, sqrt(avg(pow((b.base + b.slope * r.x) - (t.base + t.slope * r.x), 2))) AS gap
    FROM long r JOIN lines b ON b.feature = r.feature AND b.split = 'train' JOIN lines t ON t.feature = r.feature AND t.split = 'test'
    WHERE r.split = 'test' GROUP BY r.feature)
SELECT feature, coalesce(b.n, 0) AS baseline_rows, coalesce(t.n, 0) AS recent_rows, b.slope AS baseline_slope, t.slope AS recent_slope,
    CASE WHEN b.slope IS NOT NULL AND t.slope IS NOT NULL AND b.different > 1 THEN gap / b.deviation END AS drift
FROM (SELECT * FROM names WHERE feature <> 'fill_rate') LEFT JOIN (FROM lines WHERE split = 'train') b USING (feature)
    LEFT JOIN (FROM lines WHERE split = 'test') t USING (feature) LEFT JOIN gaps USING (feature)
"""
