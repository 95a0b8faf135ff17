"""Structured Streaming versions of the daily cycle.

Both streams use ``foreachBatch`` with idempotent writes, so a batch that is
replayed after a failure (Spark's file source and checkpoint give
at-least-once delivery to ``foreachBatch``) leaves the same state:

* :func:`close_day_stream` keeps occupancy current while attempts arrive.
  Each batch's rows are stored in a partition keyed by their date and the
  batch id (a replay rewrites the same partition), then every date the batch
  touched is recomputed from all rows stored for it and its occupancy
  partition replaced. Late rows therefore just touch their own date again;
  no watermark is needed, and the state lives in the date partitions.
* :func:`score_stream` follows the load log and scores every morning date
  that has no predictions yet, all dates of a batch in one pass; a date
  scored before a restart already has predictions and is skipped.

Source progress is kept in the checkpoint folder. Runs use
``trigger(availableNow=True)``: process what has arrived, then stop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecast.jobs.daily import now
from sitecast.jobs.features import DAILY_OCCUPANCY_SQL
from sitecast.jobs.model import PREDICTION_COLUMNS, SCORING_TABLES, promoted_version, score_days
from sitecast.operators.occupancy import daily_occupancy
from sitecast.plans.daily import MORNING
from sitecast.schemas import DELIVERY_ATTEMPTS, LOAD_LOG
from sitecast.sources.tables import read_table, stream_path
from sitecast.sources.warehouse import Warehouse, cluster_by_date, path_exists

RECEIVED_SCHEMA = T.StructType([*DELIVERY_ATTEMPTS.fields, T.StructField("batch_id", T.LongType())])
SCORED_SCHEMA = T.StructType(
    [
        T.StructField("prediction_date", T.DateType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)


def _run_available(stream_writer, query_name: str) -> None:
    query = stream_writer.queryName(query_name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query_name} failed: {query.exception()}")


def close_day_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    checkpoint_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Maintain daily occupancy from a stream of delivery attempts.

    ``source_path`` is a folder (or file) of attempt Parquet files, by
    default the landing table. Returns the warehouse's occupancy after all
    available input is processed.
    """
    wh = Warehouse.open(spark, store_dir)
    sites = read_table(spark, data_dir, "pickup_sites").select("pudo_id", "capacity")
    received_path = wh.path("stream", "attempts_received")
    checkpoint = checkpoint_dir or wh.path("_checkpoints", "close_day_stream")
    reader = spark.readStream.schema(DELIVERY_ATTEMPTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    attempts = reader.parquet(source_path or stream_path(data_dir, "delivery_attempts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            (
                cluster_by_date(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "attempt_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("attempt_date", "batch_id")
                .parquet(received_path)
            )
            # The dates a batch touches: at most one per day of history. As a
            # literal list they prune the stored partitions, so a batch reads
            # only its own dates, never the whole history.
            touched = [r["attempt_date"] for r in batch.select("attempt_date").distinct().collect()]
            stored = spark.read.schema(RECEIVED_SCHEMA).parquet(received_path).filter(F.col("attempt_date").isin(touched))
            recount = daily_occupancy(stored, sites)
            stamp = F.lit(clock or now()).cast("timestamp_ntz")
            wh.replace_partitions("site_occupancy", recount.withColumn("created_at", stamp))
        finally:
            batch.unpersist()

    _run_available(attempts.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), "close_day_stream")
    if not wh.exists("site_occupancy"):
        return spark.createDataFrame([], "pudo_id bigint, date date, daily_deliveries bigint, fill_rate double")
    return wh.read("site_occupancy").select("pudo_id", "date", "daily_deliveries", "fill_rate")


def score_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    checkpoint_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score each morning date of the load log that has no predictions yet.

    Returns the predictions this stream appended (over all its runs on the
    same warehouse and checkpoint).
    """
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=SCORING_TABLES)
    scored_path = wh.path("stream", "scored_dates")
    checkpoint = checkpoint_dir or wh.path("_checkpoints", "score_stream")
    reader = spark.readStream.schema(LOAD_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log_rows = reader.parquet(source_path or stream_path(data_dir, "load_log"))

    def process(batch: DataFrame, batch_id: int) -> None:
        mornings = batch.filter(F.col("phase") == MORNING).select("simulation_date").distinct()
        done = wh.read("fill_predictions").select(F.col("prediction_date").alias("simulation_date"))
        pending = mornings.join(done, "simulation_date", "left_anti")
        # The dates of one batch of log rows: at most one per log row.
        days = sorted(r["simulation_date"] for r in pending.collect())
        if not days:
            return
        # The marker goes first: if the job stops before the predictions are
        # written, the replay finds the dates still unscored and scores them
        # with the same model, so the stream's result never misses them.
        version = promoted_version(wh)
        marks = [(d, version, now()) for d in days]
        spark.createDataFrame(marks, SCORED_SCHEMA).write.mode("append").parquet(scored_path)
        score_days(wh, [str(d) for d in days])

    _run_available(log_rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), "score_stream")
    if not path_exists(spark, scored_path):
        return spark.createDataFrame([], "pudo_id bigint, prediction_date date, predicted_fill_rate double, model_version string")
    scored = spark.read.schema(SCORED_SCHEMA).parquet(scored_path).select("prediction_date", "model_version").distinct()
    return (
        wh.read("fill_predictions")
        .join(scored, ["prediction_date", "model_version"], "left_semi")
        .select("pudo_id", "prediction_date", "predicted_fill_rate", "model_version")
    )


# Expected-result SQL of the occupancy stream: after all input, the same rows
# as the batch computation over the whole attempts table.
CLOSE_DAY_STREAM_SQL = DAILY_OCCUPANCY_SQL

__all__ = ["close_day_stream", "score_stream", "PREDICTION_COLUMNS", "CLOSE_DAY_STREAM_SQL"]
