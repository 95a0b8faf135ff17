"""Fill-rate model: an MLlib gradient-boosted tree regressor.

The model is a ``Pipeline`` of null handling, ``VectorAssembler`` and
``GBTRegressor`` with squared loss and a fixed seed, trained on the executors;
only tree parameters and metrics reach the Spark driver. MLlib trees reject
missing values, so every feature that can be null is replaced by a sentinel
and paired with a 0/1 "missing" column, which lets the trees split on
absence. Predictions are clipped to [0, 1].

Saved models live under ``models/<version>`` of the warehouse; the registry
table records each version, its test error and whether it was promoted. The
newest promoted version is the default for scoring.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecast.plans.features import FEATURE_COLUMNS
from sitecast.sources.warehouse import Warehouse, path_exists

LABEL = "fill_rate"
# Value standing in for a missing feature.
MISSING = -1.0
# Highest test mean squared error at which a model is promoted.
PROMOTION_MSE = 0.7
# Default boosting settings: shallow, regularised trees (at least 10 rows per
# leaf) over all training rows and a fixed seed. Deeper trees overfit the small
# early history of a site. Jobs take other settings as ``params``.
GBT_PARAMS = {
    "maxDepth": 2,
    "maxIter": 40,
    "stepSize": 0.1,
    "minInstancesPerNode": 10,
    "subsamplingRate": 1.0,
    "seed": 42,
    "lossType": "squared",
    "maxBins": 32,
}

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("test_mse", T.DoubleType()),
        T.StructField("promoted", T.BooleanType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("test_mse", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("message", T.StringType()),
    ]
)


def _fill_statement(features: list[str]) -> str:
    cols = ", ".join(
        [f"coalesce(cast(`{c}` as double), {MISSING}) as `f_{c}`, cast(`{c}` is null as double) as `m_{c}`" for c in features]
    )
    return f"SELECT *, {cols} FROM __THIS__"


def build_pipeline(features: list[str] = FEATURE_COLUMNS, label: str = LABEL, params: dict | None = None) -> Pipeline:
    """Null handling, feature vector and boosted trees as one pipeline."""
    filled = [f"f_{c}" for c in features] + [f"m_{c}" for c in features]
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="raw_prediction", **{**GBT_PARAMS, **(params or {})})
    return Pipeline(
        stages=[
            SQLTransformer(statement=_fill_statement(list(features))),
            VectorAssembler(inputCols=filled, outputCol="features"),
            gbt,
        ]
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input rows with ``prediction`` in [0, 1]."""
    scored = model.transform(df)
    return scored.select(*df.columns, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("raw_prediction"))).alias("prediction"))


def split_errors(model: PipelineModel, splits: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and mean squared error (4 places) per split."""
    scored = predict(model, splits)
    return scored.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.round(F.avg(F.pow(F.col("prediction") - F.col(label), 2)), 4).alias("mse"),
    )


def new_version(prefix: str = "v") -> str:
    """A version label from the current UTC time, unique to the microsecond."""
    return prefix + datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_%f")


def save_model(wh: Warehouse, model: PipelineModel, version: str, test_mse: float | None, promoted: bool) -> None:
    """Save the model under its version and add it to the registry."""
    model.write().save(wh.path("models", version))
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    row = wh.spark.createDataFrame([(version, now, test_mse, promoted)], REGISTRY_SCHEMA)
    row.write.mode("append").parquet(wh.path("model_registry"))


def write_alert(wh: Warehouse, version: str, test_mse: float, threshold: float) -> None:
    """Record that a model failed the promotion gate."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    msg = f"model {version} not promoted: test mse {test_mse} above {threshold}"
    wh.spark.createDataFrame([(version, now, float(test_mse), float(threshold), msg)], ALERT_SCHEMA).write.mode("append").parquet(
        wh.path("model_alerts")
    )


def registry(wh: Warehouse) -> DataFrame:
    path = wh.path("model_registry")
    if not path_exists(wh.spark, path):
        return wh.spark.createDataFrame([], REGISTRY_SCHEMA)
    return wh.spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def choose_model(wh: Warehouse, fallback: bool = True) -> tuple[str, PipelineModel]:
    """The newest promoted model, else (with ``fallback``) the newest saved one."""
    reg = registry(wh)
    best = reg.agg(
        F.max_by("model_version", F.struct(F.col("promoted").cast("int"), "created_at", "model_version")).alias("any_version"),
        F.max_by("model_version", F.when(F.col("promoted"), F.struct("created_at", "model_version"))).alias("promoted_version"),
    ).first()
    version = best["promoted_version"] or (best["any_version"] if fallback else None)
    if version is None:
        raise RuntimeError("no promoted model" + ("" if fallback else " and fallback is off") + " in the warehouse")
    return version, PipelineModel.load(wh.path("models", version))


def fit(train: DataFrame, features: list[str] = FEATURE_COLUMNS, label: str = LABEL, params: dict | None = None) -> PipelineModel:
    return build_pipeline(features, label, params).fit(train)

