"""Training, evaluation and scoring jobs.

Training builds the leak-free training set, stores it as an immutable
dataset version (which also cuts the lineage the boosting passes re-read),
splits it by time, fits the regressor on the train split, measures every
split and promotes the model when the test error passes the gate.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.jobs.daily import now, snapshot
from sitecast.plans import daily as daily_plans
from sitecast.plans import model as mdl
from sitecast.plans.features import inference_spine, leak_free_dataset, split_bounds, temporal_split, training_spine
from sitecast.plans.monitoring import ALERT_THRESHOLD
from sitecast.sources.tables import read_table
from sitecast.sources.warehouse import Warehouse

log = logging.getLogger("sitecast")

DEFAULT_PREDICTION_DATE = "2025-06-28"


@dataclass
class TrainingResult:
    warehouse: Warehouse
    model: PipelineModel
    version: str
    splits: DataFrame
    bounds: list
    errors: dict
    promoted: bool


def _tables(spark: SparkSession, src: str | Warehouse):
    if isinstance(src, Warehouse):
        return src.read("pickup_sites"), src.read("parcels"), src.read("site_occupancy")
    return (
        read_table(spark, src, "pickup_sites"),
        read_table(spark, src, "parcels", ["created_date", "destination_lat", "destination_lon"]),
        read_table(spark, src, "site_occupancy"),
    )


TRAINING_TABLES = ("pickup_sites", "parcels", "site_occupancy")


def inputs_version(source: str, tables: tuple[DataFrame, ...]) -> str:
    """A dataset version that changes with the place or any file of its inputs."""
    files = [t.agg(F.max("_metadata.file_modification_time"), F.count("*")).first() for t in tables]
    latest = max((f[0] for f in files if f[0]), default=None)
    digest = hashlib.sha256(repr((source, files)).encode()).hexdigest()[:12]
    return f"v{latest:%Y%m%d_%H%M%S}_{digest}" if latest else f"v0_{digest}"


def current_dataset(wh: Warehouse, data_dir: str, version: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Occupancy and the leak-free training set, stored once for each state of the tables.

    Each table is read from the warehouse if it is there, so that days closed there
    are learned from, else from the landing folder. ``version`` pins a stored set.
    """
    sites, parcels, occ = tables = tuple(wh.current(name, data_dir) for name in TRAINING_TABLES)
    version = version or inputs_version(f"{wh.root} {data_dir}", tables)
    return occ, snapshot(wh, "leak_free_training_dataset", version, leak_free_dataset(training_spine(occ), sites, parcels, occ))


def train(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    gate_mse: float = mdl.PROMOTION_MSE,
    periods: dict[str, int] | None = None,
    dataset: str | None = None,
    params: dict | None = None,
) -> TrainingResult:
    """Build, split, fit, evaluate, save and (if it passes) promote a model.

    ``periods`` sets the lengths of
    the splits (``train_days``, ``val_days``, ``test_days``), ``dataset`` pins a
    stored dataset version and ``params`` changes the boosting settings.
    """
    wh = Warehouse.open(spark, store_dir)
    occ, stored = current_dataset(wh, data_dir, dataset)
    bounds_df = split_bounds(occ, **(periods or {}))
    bounds = bounds_df.collect()
    splits = temporal_split(stored, bounds_df)
    model = mdl.fit(splits.filter(F.col("split") == "train"), params=params)
    errors = {r["split"]: (r["rows"], r["mse"]) for r in mdl.split_errors(model, splits).collect()}
    test_mse = errors.get("test", (0, None))[1]
    promoted = test_mse is not None and test_mse <= gate_mse
    version = mdl.new_version()
    mdl.save_model(wh, model, version, test_mse, promoted)
    if not promoted:
        mdl.write_alert(wh, version, test_mse if test_mse is not None else float("nan"), gate_mse)
        log.warning("model %s not promoted: test mse %s above %s", version, test_mse, gate_mse)
    return TrainingResult(wh, model, version, splits, bounds, errors, promoted)


def training_run(spark: SparkSession, data_dir: str, store_dir: str | None = None, **options) -> DataFrame:
    """Train and gate a model; one row per split with its period, rows and error.
    ``options`` are those of :func:`train`."""
    res = train(spark, data_dir, store_dir, **options)
    rows = [
        (b["split"], b["start_date"], b["end_date"], res.errors.get(b["split"], (0, None))[0], res.errors.get(b["split"], (0, None))[1], res.promoted)
        for b in res.bounds
    ]
    return spark.createDataFrame(
        rows, "split string, start_date date, end_date date, rows bigint, mse double, promoted boolean"
    )


def train_regressor(spark: SparkSession, data_dir: str, store_dir: str | None = None, **options) -> DataFrame:
    """Train a model and return its clipped predictions on the test split."""
    res = train(spark, data_dir, store_dir, **options)
    test = res.splits.filter(F.col("split") == "test")
    return mdl.predict(res.model, test).select("pudo_id", "date", "fill_rate", "prediction")


def evaluate_model(spark: SparkSession, data_dir: str, store_dir: str | None = None, **options) -> DataFrame:
    """Held-out errors of a newly trained model and the promotion decision.
    ``options`` are those of :func:`train`."""
    res = train(spark, data_dir, store_dir, **options)
    decision = "promote" if res.promoted else "alert"
    rows = [(s, res.errors.get(s, (0, None))[0], res.errors.get(s, (0, None))[1], decision) for s in ("validation", "test")]
    return spark.createDataFrame(rows, "split string, rows bigint, mse double, decision string")


def score_date(wh: Warehouse, src, day: str | list[str], fallback: bool = True) -> tuple[str, DataFrame]:
    """Model version and clipped scores of every site for ``day`` (or for
    each of several days, in one pass)."""
    spark = wh.spark
    version, model = mdl.choose_model(wh, fallback)
    sites, parcels, occ = _tables(spark, src)
    features = leak_free_dataset(inference_spine(sites, day), sites, parcels, occ, score_date=day)
    return version, mdl.predict(model, features).select("pudo_id", "date", "prediction")


def batch_score(
    spark: SparkSession, data_dir: str, store_dir: str, day: str = DEFAULT_PREDICTION_DATE, fallback: bool = True
) -> DataFrame:
    """Score every site for ``day`` with the promoted (or, with fallback, newest) model."""
    wh = Warehouse.open(spark, store_dir)
    version, scores = score_date(wh, data_dir, day, fallback)
    return scores.select(
        "pudo_id", F.col("date").alias("prediction_date"), F.col("prediction").alias("predicted_fill_rate"), F.lit(version).alias("model_version")
    )


# Tables the daily scoring reads from the warehouse.
SCORING_TABLES = ("pickup_sites", "parcels", "site_occupancy", "fill_predictions", "load_log")

PREDICTION_COLUMNS = ["prediction_id", "pudo_id", "prediction_date", "predicted_fill_rate", "model_version"]


def promoted_version(wh: Warehouse) -> str:
    """Version of the model daily scoring uses (the newest promoted one)."""
    return mdl.choose_model(wh, fallback=False)[0]


def score_days(wh: Warehouse, days: list[str], clock: datetime | None = None, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Score every site for each of ``days`` with the promoted model in one
    pass and append the predictions; returns the appended rows. Days that this
    model version has scored before are left as they are."""
    version = promoted_version(wh)
    scored = wh.read("fill_predictions").filter(
        F.col("prediction_date").isin([F.lit(d).cast("date") for d in days]) & (F.col("model_version") == version)
    )
    done = {str(row[0]) for row in scored.select("prediction_date").distinct().collect()}
    days = [day for day in days if day not in done]
    if not days:
        return scored.select(*PREDICTION_COLUMNS).limit(0)
    version, scores = score_date(wh, wh, days, fallback=False)
    records = daily_plans.prediction_records(scores, None, version, clock or now())
    wh.append("fill_predictions", records)
    appended = wh.read("fill_predictions").filter(
        F.col("prediction_date").isin([F.lit(d).cast("date") for d in days]) & (F.col("model_version") == version)
    )
    alerts = appended.filter(F.col("predicted_fill_rate") > threshold).count()
    log.log(logging.WARNING if alerts else logging.INFO, "scored %s with %s: %d predictions above %.2f", ", ".join(days), version, alerts, threshold)
    return appended.select(*PREDICTION_COLUMNS)


def score_day(wh: Warehouse, day: str, clock: datetime | None = None, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Score ``day`` with the promoted model and append the predictions."""
    return score_days(wh, [day], clock, threshold)


def score_pending(
    spark: SparkSession, data_dir: str, store_dir: str, day: str | None = None, clock: datetime | None = None, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Score the earliest date with a morning load and no predictions.

    Returns the appended rows, or no rows (and writes nothing) when no date
    is pending.
    """
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=SCORING_TABLES)
    if day is None:
        pending = daily_plans.pending_dates(wh.read("load_log"), wh.read("fill_predictions"))
        first = pending.filter(F.col("is_earliest")).first()
        if first is None:
            return wh.read("fill_predictions").select(*PREDICTION_COLUMNS).limit(0)
        day = str(first["simulation_date"])
    return score_day(wh, day, clock, threshold)
