"""Loading, export and daily-cycle jobs.

``data_dir`` is the landing folder of source tables; ``store_dir`` is the
managed warehouse the jobs write to (a fresh one below the shared scratch
folder when not given). A warehouse opened by these jobs is seeded from the
landing folder with any table it does not have yet.
"""

from __future__ import annotations

import re
from dataclasses import fields
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecast.operators.occupancy import daily_occupancy, occupancy_restatement
from sitecast.plans import daily as plans
from sitecast.plans.features import FeatureViews, build_feature_views, training_dataset, training_spine
from sitecast.plans.monitoring import actuals, evaluation_metrics
from sitecast.schemas import DATE_PARTITION, LOAD_LOG, TABLES
from sitecast.session import new_run_dir, shared_dir
from sitecast.sources.tables import read_table
from sitecast.sources.warehouse import Warehouse, children, cluster_by_date, path_exists

SUCCESS = "SUCCESS"


def now() -> datetime:
    """The job clock: current UTC time without zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _lit_date(day) -> F.Column:
    return F.lit(str(day)).cast("date")


def append_log(wh: Warehouse, day, phase: str, records: int, clock: datetime, notes: str | None = None) -> int:
    """Append one load-log row (log id = largest + 1) and return its id."""
    return append_logs(wh, {str(day): records}, phase, clock, notes)


def append_logs(wh: Warehouse, records: dict[str, int], phase: str, clock: datetime, notes: str | None = None) -> int:
    """Append one load-log row for each day of ``records`` in one write; returns the first one's id."""
    first = int(wh.read("load_log").agg(F.coalesce(F.max("log_id"), F.lit(0)) + 1).first()[0])
    rows = [(first + k, date.fromisoformat(day), clock, phase, int(n), SUCCESS, notes) for k, (day, n) in enumerate(sorted(records.items()))]
    wh.append("load_log", wh.spark.createDataFrame(rows, LOAD_LOG))
    return first


# -- read-only reports of the cycle ------------------------------------------


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days logged, last morning and evening, and the next business date."""
    return plans.load_status(read_table(spark, data_dir, "load_log"), read_table(spark, data_dir, "parcels", ["created_date"]))


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with a morning load and no predictions yet."""
    return plans.pending_dates(read_table(spark, data_dir, "load_log"), read_table(spark, data_dir, "fill_predictions", ["prediction_date"]))


def prediction_records(
    spark: SparkSession, data_dir: str, day: str = "2025-06-28", version: str = "stand_in", clock: datetime | None = None
) -> DataFrame:
    """Prediction rows for ``day`` from stand-in scores: each site's last
    known fill rate before the day, clipped to [0, 1]."""
    scores = plans.last_known_rate(read_table(spark, data_dir, "pickup_sites"), read_table(spark, data_dir, "site_occupancy"), day)
    return plans.prediction_records(scores, day, version, clock or now())


# -- loading -------------------------------------------------------------------


def load_overwrite(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, name: str = "pickup_sites", clock: datetime | None = None
) -> DataFrame:
    """Replace a managed table with the landing rows minus ``created_at``;
    the omitted column takes the clock value. Returns the table read back."""
    wh = Warehouse.open(spark, store_dir)
    rows = read_table(spark, data_dir, name).drop("created_at")
    stamp = F.lit(clock or now()).cast("timestamp_ntz")
    wh.overwrite(name, wh.conform(name, rows, {"created_at": stamp}))
    return wh.read(name)


def load_append(
    spark: SparkSession,
    data_dir: str,
    day: str,
    store_dir: str | None = None,
    name: str = "delivery_attempts",
    phase: str = plans.MORNING,
    clock: datetime | None = None,
) -> DataFrame:
    """Append the landing rows of ``day`` to a managed table and log the run.

    The rows appended are counted while they are written. Returns the new
    log row.
    """
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=(name, "load_log"))
    date_col = DATE_PARTITION[name]
    batch = read_table(spark, data_dir, name).filter(F.col(date_col) == _lit_date(day))
    appended = wh.append(name, batch)
    log_id = append_log(wh, day, phase, appended, clock or now())
    return wh.read("load_log").filter(F.col("log_id") == log_id).select("log_id", "simulation_date", "phase", "records_added", "status")


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every source table as header-led CSV, one folder per table.

    Nulls are empty fields and empty strings are quoted, text with
    separators, quotes or line breaks is quoted, quotes are doubled, surrounding white space is
    kept and timestamps keep their microseconds, so reading back with
    :func:`read_csv_export` gives the original rows. An existing folder is
    never replaced: the export fails instead.
    """
    out_dir = out_dir or new_run_dir(spark, "csv")
    counts = []
    for name in TABLES:
        obs = Observation(f"csv_{name}")
        df = read_table(spark, data_dir, name).observe(obs, F.count(F.lit(1)).alias("rows"))
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .csv(f"{out_dir.rstrip('/')}/{name}")
        )
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


# Timestamp format of the CSV export, with microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv_export(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read back one table of a CSV export with its declared schema."""
    return (
        spark.read.schema(TABLES[name])
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0001")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(f"{out_dir.rstrip('/')}/{name}")
    )


def dataset_version(spark: SparkSession, data_dir: str, source_table: str = "site_occupancy") -> str:
    """'v' + yyyyMMdd_HHmmss of the latest modification of the source files."""
    ts = read_table(spark, data_dir, source_table).select(
        F.date_format(F.max("_metadata.file_modification_time"), "yyyyMMdd_HHmmss")
    ).first()[0]
    return f"v{ts}"


def snapshot(wh: Warehouse, name: str, version: str, source: DataFrame) -> DataFrame:
    """Read dataset (name, version) if it was written completely, else write ``source``."""
    path = wh.path("datasets", name, version)
    if not path_exists(wh.spark, path):
        source.write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def dataset_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, name: str = "training_spine", version: str | None = None
) -> DataFrame:
    """A named, versioned copy of the training spine, written at most once."""
    wh = Warehouse.open(spark, store_dir)
    version = version or dataset_version(spark, data_dir)
    return snapshot(wh, name, version, training_spine(read_table(spark, data_dir, "site_occupancy")))


def backfill_actuals(spark: SparkSession, data_dir: str, store_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write actuals and errors into stored predictions from occupancy.

    Only prediction dates with something to fill in are rewritten: a matching
    occupancy row for a prediction without an actual, or, with ``overwrite``,
    for any.
    Returns the whole predictions table afterwards.
    """
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=("fill_predictions", "site_occupancy"))
    preds = wh.read("fill_predictions")
    occ = wh.read("site_occupancy")
    to_fill = preds if overwrite else preds.filter(F.col("actual_fill_rate").isNull())
    known = actuals(occ).filter(F.col("fill_rate").isNotNull()).select("pudo_id", F.col("date").alias("prediction_date"))
    touched = to_fill.join(known, ["pudo_id", "prediction_date"], "left_semi").select("prediction_date").distinct()
    affected = preds.join(touched, "prediction_date", "left_semi")
    wh.replace_partitions("fill_predictions", plans.with_actuals(affected, occ, overwrite))
    return wh.read("fill_predictions")


def rollback_days(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Delete parcels, attempts and occupancy of every logged date and empty
    the predictions and the load log. Returns counts per table."""
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=("parcels", "delivery_attempts", "site_occupancy", "fill_predictions", "load_log"))
    # One row per logged date: bounded by the days the log covers.
    logged = [str(row[0]) for row in wh.read("load_log").select("simulation_date").distinct().collect()]
    results = []
    for name in ("parcels", "delivery_attempts", "site_occupancy"):
        table = wh.read(name)
        before = table.count()
        wh.empty_days(name, logged)
        after = wh.read(name).count()
        results.append((name, before, before - after, after))
    for name in ("fill_predictions", "load_log"):
        table = wh.read(name)
        before = table.count()
        wh.overwrite(name, spark.createDataFrame([], TABLES[name]))
        results.append((name, before, before, 0))
    return spark.createDataFrame(results, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def late_data_repair(spark: SparkSession, data_dir: str, store_dir: str | None = None, clock: datetime | None = None) -> DataFrame:
    """Correct stored occupancy that late, repeated or missing attempts made wrong.

    Each site-day whose stored deliveries differ from a recount gets one row with
    the recount, or none; its predictions get the corrected actual and error.
    Returns one row per date. Predictions are written before occupancy: a run that
    stops in between finds the same site-days again.
    """
    shared_dir(spark)
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=("pickup_sites", "delivery_attempts", "site_occupancy", "fill_predictions"))
    stored = wh.read("site_occupancy")
    wrong = occupancy_restatement(stored, wh.read("delivery_attempts"), wh.read("pickup_sites")).checkpoint()
    keys = wrong.select("pudo_id", F.col("date").alias("prediction_date"), F.col("current_fill_rate").alias("_rate"), F.lit(True).alias("_wrong"))
    dates = wrong.select(F.col("date").alias("prediction_date")).distinct()
    preds = wh.read("fill_predictions").join(dates, "prediction_date", "left_semi").join(keys, ["pudo_id", "prediction_date"], "left")
    error = F.when(F.col("_wrong"), F.col("predicted_fill_rate") - F.col("_rate")).otherwise(F.col("prediction_error"))
    of_predictions = preds.groupBy(F.col("prediction_date").alias("date")).agg(
        F.count("_wrong").alias("predictions_updated"), F.avg(F.abs("prediction_error")).alias("mae_before"), F.avg(F.abs(error)).alias("mae_after")
    )
    before, after = F.col("stored_deliveries").isNotNull(), F.col("current_deliveries").isNotNull()
    counts = {"site_days_added": after & ~before, "site_days_changed": after & before, "site_days_removed": before & ~after}
    report = wrong.groupBy("date").agg(*[F.count_if(c).alias(n) for n, c in counts.items()]).join(of_predictions, "date", "left")
    report = report.select("date", *counts, F.coalesce("predictions_updated", F.lit(0)).alias("predictions_updated"), "mae_before", "mae_after")
    rows = report.collect()  # one a date
    if rows:
        actual = F.when(F.col("_wrong"), F.col("_rate")).otherwise(F.col("actual_fill_rate"))
        wh.replace_partitions("fill_predictions", preds.withColumns({"actual_fill_rate": actual, "prediction_error": error}))
        right = stored.join(wrong, "date", "left_semi").join(wrong, ["pudo_id", "date"], "left_anti")
        recounted = wrong.filter(after).select(
            "pudo_id",
            "date",
            F.col("current_deliveries").alias("daily_deliveries"),
            F.col("current_fill_rate").alias("fill_rate"),
            F.lit(clock or now()).cast("timestamp_ntz").alias("created_at"),
        )
        wh.replace_days("site_occupancy", right.unionByName(recounted), [row.date for row in rows])
    return spark.createDataFrame(rows, report.schema)


def initial_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the six landing tables whole into the warehouse, replacing what
    was there, and check every loaded table against its source count.

    Raises naming the tables whose count does not match or is zero.
    """
    wh = Warehouse.open(spark, store_dir)
    results = []
    for name in TABLES:
        src = read_table(spark, data_dir, name)
        expected = wh.overwrite(name, src)
        loaded = wh.read(name).count()
        results.append((name, expected, loaded, loaded == expected and loaded > 0))
    bad = [r[0] for r in results if not r[3]]
    if bad:
        raise RuntimeError(f"initial load failed for: {', '.join(bad)}")
    return spark.createDataFrame(results, "table_name string, rows_expected bigint, rows_loaded bigint, ok boolean")


def morning_load(
    spark: SparkSession, data_dir: str, day: str, store_dir: str | None = None, clock: datetime | None = None
) -> DataFrame:
    """Load one business day's parcels and attempts from the landing folder,
    replacing any earlier batch of that day, then log a morning run."""
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=("parcels", "delivery_attempts", "load_log"))
    d = _lit_date(day)
    parcels = read_table(spark, data_dir, "parcels").filter(F.col("created_date") == d)
    attempts = read_table(spark, data_dir, "delivery_attempts").filter(F.col("attempt_date") == d)
    n_parcels = wh.replace_day("parcels", parcels, day)
    n_attempts = wh.replace_day("delivery_attempts", attempts, day)
    log_id = append_log(wh, day, plans.MORNING, n_parcels + n_attempts, clock or now())
    return spark.createDataFrame(
        [(datetime.strptime(day, "%Y-%m-%d").date(), n_parcels, n_attempts, n_parcels + n_attempts, log_id)],
        "simulation_date date, parcels_added bigint, attempts_added bigint, records_added bigint, log_id bigint",
    )


def _last_morning(wh: Warehouse):
    return wh.read("load_log").filter(F.col("phase") == plans.MORNING).agg(F.max("simulation_date")).first()[0]


def close_day(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, day: str | None = None, clock: datetime | None = None
) -> DataFrame:
    """Evening close of ``day`` (default: the last morning load).

    Recomputes the day's occupancy from all its stored attempts, replaces
    that date's occupancy, fills actuals into the day's predictions where
    still null and logs an evening run. Re-running leaves the same occupancy
    and predictions, and adds another log row.
    """
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=("pickup_sites", "delivery_attempts", "site_occupancy", "fill_predictions", "load_log"))
    day = str(day or _last_morning(wh))
    d = _lit_date(day)
    attempts = wh.read("delivery_attempts").filter(F.col("attempt_date") == d)
    if attempts.isEmpty():
        raise RuntimeError(f"no delivery attempts stored for {day}")
    stamp = F.lit(clock or now()).cast("timestamp_ntz")
    occ = daily_occupancy(attempts, wh.read("pickup_sites")).withColumn("created_at", stamp)
    written = wh.replace_day("site_occupancy", occ, day)
    new_occ = wh.read("site_occupancy").filter(F.col("date") == d)
    preds = wh.read("fill_predictions").filter(F.col("prediction_date") == d)
    if not preds.isEmpty():
        wh.replace_partitions("fill_predictions", plans.with_actuals(preds, new_occ, overwrite=False))
    append_log(wh, day, plans.EVENING, written, clock or now())
    return wh.read("site_occupancy").filter(F.col("date") == d).select("pudo_id", "date", "daily_deliveries", "fill_rate")


def evaluate_day(spark: SparkSession, data_dir: str, store_dir: str | None = None, day: str | None = None) -> DataFrame:
    """Evaluate one day's predictions, then overwrite their actuals and errors.

    Fails when no prediction of the day has an actual.
    """
    wh = Warehouse.open(spark, store_dir, seed_dir=data_dir, tables=("fill_predictions", "site_occupancy"))
    occ = wh.read("site_occupancy")
    metrics = evaluation_metrics(wh.read("fill_predictions"), occ, day)
    row = metrics.first()
    schema = metrics.schema
    evaluated = row["prediction_date"]
    preds = wh.read("fill_predictions").filter(F.col("prediction_date") == F.lit(evaluated))
    wh.replace_partitions("fill_predictions", plans.with_actuals(preds, occ, overwrite=True))
    return spark.createDataFrame([tuple(row)], schema)


# Column by which the rows of a published view are stored, as in 202506.
STORED_MONTH = "stored_month"


def write_view(df: DataFrame, path: str, mode: str = "static") -> None:
    """Write rows of a feature view, stored by month; with ``dynamic`` only the months of ``df`` are replaced."""
    stored = cluster_by_date(df.withColumn(STORED_MONTH, F.year("date") * 100 + F.month("date")), STORED_MONTH)
    stored.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(STORED_MONTH).parquet(path)


def feature_view_publish(
    spark: SparkSession, data_dir: str, version: str, store_dir: str | None = None, allow_overwrite: bool = False
) -> DataFrame:
    """Publish the three feature views under ``version``; an existing version
    is kept unless ``allow_overwrite``."""
    wh = Warehouse.open(spark, store_dir)
    views = build_feature_views(
        read_table(spark, data_dir, "pickup_sites"),
        read_table(spark, data_dir, "parcels", ["created_date", "destination_lat", "destination_lon"]),
        read_table(spark, data_dir, "site_occupancy"),
    )
    results = []
    for view_name, df in views.as_dict().items():
        path = wh.path("features", view_name, version)
        existed = path_exists(spark, path)
        written = allow_overwrite or not existed
        if written:
            write_view(df, path)
        rows = spark.read.parquet(path).count()
        results.append((view_name, version, rows, written))
    return spark.createDataFrame(
        results, T.StructType([
            T.StructField("view_name", T.StringType()),
            T.StructField("version", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("written", T.BooleanType()),
        ])
    )


def newest_version(versions: list[str]) -> str:
    """The newest version, numbers inside compared as numbers (1.10 after 1.9)."""
    return max(versions, key=lambda v: [(part.isdigit(), int(part) if part.isdigit() else 0, part) for part in re.split(r"(\d+)", v)])


def published_training_dataset(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, pins: dict[str, str] | None = None
) -> DataFrame:
    """Training set from published feature views, so a model can be retrained on
    unchanged features.

    ``pins`` names a version per view; others are read in their newest one. A
    missing view or version is an error. A store without any view is filled
    from the tables first.
    """
    wh = Warehouse.open(spark, store_dir)
    names = [field.name for field in fields(FeatureViews)]
    unknown = set(pins or {}) - {f"{name}_features" for name in names}
    if unknown:
        raise ValueError(f"no feature view is called {', '.join(sorted(unknown))}")
    published = {name: children(spark, wh.path("features", f"{name}_features")) for name in names}
    if not any(published.values()):
        feature_view_publish(spark, data_dir, "1.0", wh.root)
        published = dict.fromkeys(names, ["1.0"])
    views = {}
    for name, versions in published.items():
        view = f"{name}_features"
        version = (pins or {}).get(view) or (newest_version(versions) if versions else None)
        if version not in versions:
            raise ValueError(f"feature view {view} has no version {version or 'at all'}")
        views[name] = spark.read.parquet(wh.path("features", view, version))
    return training_dataset(training_spine(read_table(spark, data_dir, "site_occupancy")), FeatureViews(**views))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, source tables registered as views under their names)
# stating what the read-only jobs above return.

LOAD_STATUS_SQL = """
SELECT count(DISTINCT simulation_date) AS days_logged,
    max(simulation_date) FILTER (WHERE phase = 'morning') AS last_morning,
    max(simulation_date) FILTER (WHERE phase = 'evening') AS last_evening,
    CAST(coalesce((SELECT max(created_date) FROM parcels) + 1,
        max(simulation_date) FILTER (WHERE phase = 'morning') + 1, DATE '2024-01-01') AS DATE) AS next_date
FROM load_log
"""

PENDING_DATES_SQL = """
WITH pending AS (
    SELECT DISTINCT simulation_date FROM load_log l
    WHERE phase = 'morning' AND NOT EXISTS (SELECT 1 FROM fill_predictions p WHERE p.prediction_date = l.simulation_date))
SELECT simulation_date, simulation_date = (SELECT min(simulation_date) FROM pending) AS is_earliest FROM pending
"""


# Expected-result SQL of the jobs that write: what each returns, stated over
# the source tables they start from.

_SIX_TABLES = ("pickup_sites", "parcels", "delivery_attempts", "site_occupancy", "fill_predictions", "load_log")

INITIAL_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_expected, count(*) AS rows_loaded, count(*) > 0 AS ok FROM {t}" for t in _SIX_TABLES
)

CSV_EXPORT_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {t}" for t in _SIX_TABLES)

DATASET_SNAPSHOT_SQL = "SELECT DISTINCT pudo_id, date, fill_rate FROM site_occupancy WHERE date >= DATE '2024-07-01'"

CLOSE_DAY_SQL = """
SELECT a.pudo_id, a.attempt_date AS date, count(DISTINCT a.attempt_id) AS daily_deliveries,
    CASE WHEN s.capacity <> 0 THEN CAST(count(DISTINCT a.attempt_id) AS DOUBLE) / s.capacity END AS fill_rate
FROM delivery_attempts a JOIN pickup_sites s ON a.pudo_id = s.pudo_id
WHERE a.delivery_status = 'DELIVERED_TO_PUDO'
  AND a.attempt_date = (SELECT max(simulation_date) FROM load_log WHERE phase = 'morning')
GROUP BY a.pudo_id, a.attempt_date, s.capacity
"""

BACKFILL_ACTUALS_SQL = """
WITH actuals AS (
    SELECT pudo_id, date, fill_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY pudo_id, date ORDER BY created_at DESC NULLS LAST, fill_rate DESC) AS rn
        FROM site_occupancy) WHERE rn = 1)
SELECT p.prediction_id, p.pudo_id, p.prediction_date, p.predicted_fill_rate, p.model_version, p.prediction_timestamp,
    CASE WHEN a.fill_rate IS NOT NULL AND p.actual_fill_rate IS NULL THEN a.fill_rate ELSE p.actual_fill_rate END AS actual_fill_rate,
    CASE WHEN a.fill_rate IS NOT NULL AND p.actual_fill_rate IS NULL THEN p.predicted_fill_rate - a.fill_rate
        ELSE p.prediction_error END AS prediction_error
FROM fill_predictions p LEFT JOIN actuals a ON p.pudo_id = a.pudo_id AND p.prediction_date = a.date
"""

_LOGGED = "(SELECT DISTINCT simulation_date FROM load_log)"

ROLLBACK_DAYS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{t}' AS table_name, count(*) AS rows_before,
    count(*) FILTER (WHERE {c} IN {_LOGGED}) AS rows_deleted,
    count(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN {_LOGGED}) AS rows_after FROM {t}"""
        for t, c in (("parcels", "created_date"), ("delivery_attempts", "attempt_date"), ("site_occupancy", "date"))
    ]
    + [f"SELECT '{t}' AS table_name, count(*) AS rows_before, count(*) AS rows_deleted, CAST(0 AS BIGINT) AS rows_after FROM {t}" for t in ("fill_predictions", "load_log")]
)
