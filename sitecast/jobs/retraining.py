"""Deciding when and whether a new model replaces the one in use."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.jobs.model import current_dataset, train
from sitecast.plans import model as mdl
from sitecast.plans.drift import drift_report
from sitecast.plans.features import TEST_DAYS, split_bounds
from sitecast.plans.monitoring import evaluation_metrics, latest_evaluable_date
from sitecast.sources.warehouse import Warehouse

# Mean absolute error from which, and drift above which, a model is trained anew.
MAX_MAE, MAX_DRIFT = 0.20, 0.1
# Days between the cutoffs of a backtest, and models that are trained side by side.
STEP_DAYS = 15
FOLDS_AT_ONCE = 2


def _period(stored: DataFrame, bounds: dict[str, tuple[date, date]], split: str) -> DataFrame:
    """Rows of one period, both bounds included; the dates reach the Parquet scan."""
    start, end = bounds[split]
    return stored.filter(F.col("date").between(F.lit(start), F.lit(end)))


def _bounds(occupancy: DataFrame, cutoff: date | None = None) -> dict[str, tuple[date, date]]:
    return {row.split: (row.start_date, row.end_date) for row in split_bounds(occupancy, cutoff=cutoff and str(cutoff)).collect()}


def _squared_errors(scored: DataFrame, *predictions: str) -> tuple:
    """Number of rows and the mean squared error of each prediction column."""
    return scored.agg(F.count("*"), *[F.avg(F.pow(F.col(p) - F.col(mdl.LABEL), 2)) for p in predictions]).first()


def retrain_when_due(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, max_mae: float = MAX_MAE, max_drift: float = MAX_DRIFT, **options
) -> DataFrame:
    """Train, evaluate and gate a new model if recent errors or data drift ask for it.

    ``options`` are those of :func:`sitecast.jobs.model.train`. Returns one row with
    the figures that decided, and the new model's error and promotion.
    """
    wh = Warehouse.open(spark, store_dir)
    predictions, occupancy, dataset = wh.current("fill_predictions", data_dir), *current_dataset(wh, data_dir)
    day = latest_evaluable_date(predictions, occupancy).first()[0]
    mae = evaluation_metrics(predictions, occupancy, str(day)).first()["mae"] if day else None
    drift = drift_report(dataset, split_bounds(occupancy)).agg(F.max("drift")).first()[0]
    due = mae is not None and mae >= max_mae or drift is not None and drift > max_drift
    result = train(spark, data_dir, wh.root, **options) if due else None
    test_mse = result.errors.get("test", (0, None))[1] if result else None
    row = (day, mae, drift, due, test_mse, bool(result and result.promoted))
    return spark.createDataFrame([row], "prediction_date date, mae double, drift double, retrained boolean, test_mse double, promoted boolean")


def model_backtest(spark: SparkSession, data_dir: str, store_dir: str | None = None, folds: int = 4, params: dict | None = None) -> DataFrame:
    """Errors of the method at several past cutoffs, beside those of last week's average.

    Every cutoff has a model of its own, trained on the days before its test period.
    None is saved, so the model in use stays as it is. ``params`` changes the
    boosting settings.
    """
    wh = Warehouse.open(spark, store_dir)
    occupancy, dataset = current_dataset(wh, data_dir)
    last = occupancy.agg(F.max("date")).first()[0]

    def fold(cutoff: date) -> tuple:
        bounds = _bounds(occupancy, cutoff)
        known, asked = _period(dataset, bounds, "train"), _period(dataset, bounds, "test").filter(F.col("fill_rate_7d_avg").isNotNull())
        if known.isEmpty():
            return (cutoff, *bounds["test"], 0, None, None)
        return (cutoff, *bounds["test"], *_squared_errors(mdl.predict(mdl.fit(known, params=params), asked), "prediction", "fill_rate_7d_avg"))

    cutoffs = [last - timedelta(days=STEP_DAYS * k) for k in range(folds)] if last else []
    with ThreadPoolExecutor(FOLDS_AT_ONCE) as pool:
        rows = list(pool.map(fold, cutoffs))
    return spark.createDataFrame(rows, "cutoff date, test_start date, test_end date, rows bigint, model_mse double, naive_mse double")


def challenger_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, gate_mse: float = mdl.PROMOTION_MSE, params: dict | None = None
) -> DataFrame:
    """Train a challenger and promote it only if it beats the model in use on the same held-out days.

    Without a promoted model, one trained as of ``TEST_DAYS`` earlier is promoted
    first. A challenger that does not win is saved, and an alert is written.
    """
    wh = Warehouse.open(spark, store_dir)
    occupancy, dataset = current_dataset(wh, data_dir)
    bounds = _bounds(occupancy)
    if mdl.registry(wh).filter("promoted").isEmpty():
        before = _bounds(occupancy, bounds["test"][1] - timedelta(days=TEST_DAYS))
        first = mdl.fit(_period(dataset, before, "train"), params=params)
        mse = _squared_errors(mdl.predict(first, _period(dataset, before, "test")), "prediction")[1]
        mdl.save_model(wh, first, mdl.new_version(), mse, promoted=True)
    used, champion = mdl.choose_model(wh, fallback=False)
    challenger, version = mdl.fit(_period(dataset, bounds, "train"), params=params), mdl.new_version()
    test = _period(dataset, bounds, "test")
    (rows, used_mse), (_, new_mse) = (_squared_errors(mdl.predict(model, test), "prediction") for model in (champion, challenger))
    better = new_mse is not None and new_mse <= gate_mse and new_mse < used_mse
    mdl.save_model(wh, challenger, version, new_mse, better)
    if not better:
        mdl.write_alert(wh, version, float("nan") if new_mse is None else new_mse, min(gate_mse, gate_mse if used_mse is None else used_mse))
    return spark.createDataFrame(
        [("champion", used, rows, used_mse, not better), ("challenger", version, rows, new_mse, better)],
        "role string, model_version string, rows bigint, mse double, promoted boolean",
    )


