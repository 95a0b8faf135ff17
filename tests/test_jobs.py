"""Sink, daily-cycle, streaming and model jobs on a fresh warehouse per test.

Each test writes below its own temporary folder; the source tables are
never modified (a test that needs changed sources writes a changed copy).
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sitecast.jobs import daily, features, model
from sitecast.plans.daily import last_known_rate, prediction_records
from sitecast.schemas import TABLES
from sitecast.sources.tables import read_table
from sitecast.sources.warehouse import Warehouse
from sitecast.streaming.daily_streams import close_day_stream, score_stream
from tests.conftest import assert_same_rows, data_dir

CLOCK = datetime(2025, 7, 1, 6, 0, 0)


@pytest.fixture(scope="module")
def small(data_root):
    return data_dir(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return data_dir(data_root, "odd")


def store(tmp_path, name="wh"):
    return str(tmp_path / name)


def test_load_overwrite_is_repeatable(spark, small, tmp_path):
    first = daily.load_overwrite(spark, small, store(tmp_path), clock=CLOCK).collect()
    second = daily.load_overwrite(spark, small, store(tmp_path), clock=CLOCK).collect()
    assert len(first) == read_table(spark, small, "pickup_sites").count()
    assert all(r.created_at == CLOCK for r in first)
    assert_same_rows(first, second)


def test_initial_load_twice_leaves_same_tables(spark, odd, tmp_path):
    a = daily.initial_load(spark, odd, store(tmp_path)).collect()
    b = daily.initial_load(spark, odd, store(tmp_path)).collect()
    assert all(r.ok for r in a) and sorted(a) == sorted(b)
    wh = Warehouse(spark, store(tmp_path))
    for name in TABLES:
        assert_same_rows(wh.read(name).collect(), read_table(spark, odd, name).collect())


def test_load_append_logs_counted_rows(spark, small, tmp_path):
    row = daily.load_append(spark, small, "2025-06-30", store(tmp_path), clock=CLOCK).first()
    expected = read_table(spark, small, "delivery_attempts").filter(F.col("attempt_date") == "2025-06-30").count()
    last_id = read_table(spark, small, "load_log").agg(F.max("log_id")).first()[0]
    assert (row.log_id, row.records_added, row.phase, row.status) == (last_id + 1, expected, "morning", "SUCCESS")


def test_morning_load_replaces_a_day(spark, small, tmp_path):
    day = "2025-06-30"
    daily.morning_load(spark, small, day, store(tmp_path), clock=CLOCK).collect()
    out = daily.morning_load(spark, small, day, store(tmp_path), clock=CLOCK).first()
    wh = Warehouse(spark, store(tmp_path))
    n_att = read_table(spark, small, "delivery_attempts").filter(F.col("attempt_date") == day).count()
    assert out.attempts_added == n_att
    assert wh.read("delivery_attempts").filter(F.col("attempt_date") == day).count() == n_att
    assert wh.read("delivery_attempts").count() == read_table(spark, small, "delivery_attempts").count()
    assert wh.read("load_log").count() == read_table(spark, small, "load_log").count() + 2


def test_morning_load_empties_a_day_without_parcels(spark, small, tmp_path):
    day, landing = "2025-06-30", str(tmp_path / "landing")
    daily.morning_load(spark, small, day, store(tmp_path), clock=CLOCK)
    read_table(spark, small, "parcels").filter(F.col("created_date") != day).write.parquet(f"{landing}/parcels.parquet")
    for name in ("delivery_attempts", "load_log"):
        read_table(spark, small, name).write.parquet(f"{landing}/{name}.parquet")
    assert daily.morning_load(spark, landing, day, store(tmp_path), clock=CLOCK).first().parcels_added == 0
    stored = Warehouse(spark, store(tmp_path)).read("parcels")
    assert stored.filter(F.col("created_date") == day).count() == 0
    assert stored.count() == read_table(spark, landing, "parcels").count()


def test_unfinished_write_is_repeated(spark, small, tmp_path):
    (tmp_path / "wh" / "tables" / "pickup_sites" / "_temporary").mkdir(parents=True)
    wh = Warehouse.open(spark, store(tmp_path), seed_dir=small, tables=["pickup_sites"])
    assert wh.read("pickup_sites").count() == read_table(spark, small, "pickup_sites").count()


def test_second_backfill_rewrites_nothing(spark, small, tmp_path):
    daily.backfill_actuals(spark, small, store(tmp_path)).collect()
    table = tmp_path / "wh" / "tables" / "fill_predictions"
    before = {f: f.stat().st_mtime_ns for f in table.rglob("part-*")}
    daily.backfill_actuals(spark, small, store(tmp_path)).collect()
    assert {f: f.stat().st_mtime_ns for f in table.rglob("part-*")} == before


def test_published_views_are_pinned_or_newest(spark, small, tmp_path):
    live = features.training_dataset(spark, small).collect()
    assert_same_rows(daily.published_training_dataset(spark, small, store(tmp_path)).collect(), live)
    assert daily.newest_version(["v9", "v10", "v1"]) == "v10" and daily.newest_version(["1.9", "1.10"]) == "1.10"
    with pytest.raises(ValueError):
        daily.published_training_dataset(spark, small, store(tmp_path), {"temporal_features": "2.0"})


def test_close_day_is_repeatable_and_fills_actuals(spark, small, tmp_path):
    day = "2025-06-12"
    first = daily.close_day(spark, small, store(tmp_path), day, CLOCK).collect()
    expected = features.daily_occupancy(spark, small).filter(F.col("date") == day).collect()
    assert_same_rows(first, expected)
    second = daily.close_day(spark, small, store(tmp_path), day, CLOCK).collect()
    assert_same_rows(first, second)
    wh = Warehouse(spark, store(tmp_path))
    preds = wh.read("fill_predictions").filter(F.col("prediction_date") == day).collect()
    rates = {r.pudo_id: r.fill_rate for r in first}
    for p in preds:
        if p.pudo_id in rates:
            assert p.actual_fill_rate is not None
    with pytest.raises(Exception):
        daily.close_day(spark, small, store(tmp_path, "other"), "2030-01-01", CLOCK)


def test_rollback_twice_deletes_nothing_more(spark, small, tmp_path):
    first = {r.table_name: r for r in daily.rollback_days(spark, small, store(tmp_path)).collect()}
    assert first["load_log"].rows_after == 0 and first["fill_predictions"].rows_after == 0
    assert all(r.rows_after == r.rows_before - r.rows_deleted for r in first.values())
    second = {r.table_name: r for r in daily.rollback_days(spark, small, store(tmp_path)).collect()}
    assert all(r.rows_deleted == 0 for r in second.values())


def test_csv_export_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "csv")
    counts = {r.table_name: r.rows_written for r in daily.csv_export(spark, odd, out).collect()}
    for name in TABLES:
        original = read_table(spark, odd, name).collect()
        assert counts[name] == len(original)
        assert_same_rows(daily.read_csv_export(spark, out, name).collect(), original, rel=0, abs_tol=0)


def test_dataset_snapshot_is_immutable(spark, small, tmp_path):
    src = str(tmp_path / "src")
    for name in TABLES:
        read_table(spark, small, name).write.parquet(f"{src}/{name}.parquet")
    first = daily.dataset_snapshot(spark, src, store(tmp_path), version="v1").collect()
    assert_same_rows(first, features.training_spine(spark, small).collect())
    # Change the source: every fill rate doubles.
    changed = read_table(spark, src, "site_occupancy").withColumn("fill_rate", F.col("fill_rate") * 2)
    changed.write.mode("overwrite").parquet(str(tmp_path / "changed"))
    spark.read.parquet(str(tmp_path / "changed")).write.mode("overwrite").parquet(f"{src}/site_occupancy.parquet")
    again = daily.dataset_snapshot(spark, src, store(tmp_path), version="v1").collect()
    assert_same_rows(first, again)


@pytest.mark.parametrize("overwrite", [False, True])
def test_backfill_keeps_every_row(spark, odd, tmp_path, overwrite):
    from sitecast.plans.daily import with_actuals

    before = read_table(spark, odd, "fill_predictions")
    after = daily.backfill_actuals(spark, odd, store(tmp_path), overwrite=overwrite).collect()
    assert len(after) == before.count()
    expected = with_actuals(before, read_table(spark, odd, "site_occupancy"), overwrite).collect()
    assert_same_rows(after, expected)
    untouched = {tuple(r) for r in before.collect()}
    for r in after:
        if tuple(r) not in untouched:
            assert abs(r.prediction_error - (r.predicted_fill_rate - r.actual_fill_rate)) < 1e-12


def test_evaluate_day_overwrites_actuals(spark, small, tmp_path):
    metrics = daily.evaluate_day(spark, small, store(tmp_path)).first()
    wh = Warehouse(spark, store(tmp_path))
    errs = {(r.pudo_id, r.model_version, r.prediction_timestamp): r for r in features_errors(spark, small, metrics.prediction_date)}
    for p in wh.read("fill_predictions").filter(F.col("prediction_date") == metrics.prediction_date).collect():
        key = (p.pudo_id, p.model_version, p.prediction_timestamp)
        if key in errs:
            assert p.actual_fill_rate == errs[key].actual_fill_rate


def features_errors(spark, folder, day):
    from sitecast.plans.monitoring import actuals

    act = actuals(read_table(spark, folder, "site_occupancy"))
    preds = read_table(spark, folder, "fill_predictions").filter(F.col("prediction_date") == day)
    return preds.join(act.withColumnRenamed("date", "prediction_date").withColumnRenamed("fill_rate", "a"), ["pudo_id", "prediction_date"]).select(
        "pudo_id", "model_version", "prediction_timestamp", F.col("a").alias("actual_fill_rate")
    ).collect()


def test_feature_view_publish_keeps_versions(spark, small, tmp_path):
    first = {r.view_name: r for r in daily.feature_view_publish(spark, small, "v1", store(tmp_path)).collect()}
    second = {r.view_name: r for r in daily.feature_view_publish(spark, small, "v1", store(tmp_path)).collect()}
    assert all(r.written for r in first.values()) and not any(r.written for r in second.values())
    assert {k: r.rows for k, r in first.items()} == {k: r.rows for k, r in second.items()}
    assert first["historical_features"].rows == features.historical_features(spark, small).count()


def test_close_day_stream_survives_restarts(spark, odd, tmp_path):
    src = str(tmp_path / "incoming")
    attempts = read_table(spark, odd, "delivery_attempts").withColumn("_part", F.pmod(F.xxhash64("attempt_id", "created_at"), F.lit(3)))
    for part in range(3):
        attempts.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(src)
    wh, ckpt = store(tmp_path), str(tmp_path / "ckpt")
    # First run sees one file per batch; a later run with the same checkpoint resumes.
    close_day_stream(spark, odd, wh, ckpt, source_path=src, max_files_per_trigger=1).collect()
    extra = read_table(spark, odd, "delivery_attempts").filter(F.col("attempt_date") >= "2025-06-01")
    extra.coalesce(1).write.mode("append").parquet(src)
    result = close_day_stream(spark, odd, wh, ckpt, source_path=src, max_files_per_trigger=2).collect()
    assert_same_rows(result, features.daily_occupancy(spark, odd).collect())


@pytest.fixture(scope="module")
def trained(spark, small, tmp_path_factory):
    wh = str(tmp_path_factory.mktemp("trained") / "wh")
    run = {r.split: r for r in model.training_run(spark, small, wh).collect()}
    return wh, run


def test_training_run_beats_the_mean(spark, small, trained):
    wh, run = trained
    assert set(run) == {"train", "validation", "test"}
    splits = {r.split: r for r in features.temporal_split(spark, small).groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert all(run[s].rows == splits[s].n for s in run)
    train_mean = features.temporal_split(spark, small).filter(F.col("split") == "train").agg(F.avg("fill_rate")).first()[0]
    val = features.temporal_split(spark, small).filter(F.col("split") == "validation")
    baseline = val.agg(F.avg(F.pow(F.col("fill_rate") - F.lit(train_mean), 2))).first()[0]
    assert run["validation"].mse < baseline
    assert all(r.promoted == (run["test"].mse <= 0.7) for r in run.values())


def test_scoring_appends_each_pending_date_once(spark, small, trained):
    wh, _ = trained
    scored = model.score_pending(spark, small, wh, clock=CLOCK).collect()
    sites = read_table(spark, small, "pickup_sites").count()
    assert len(scored) == sites and all(0.0 <= r.predicted_fill_rate <= 1.0 for r in scored)
    assert len({r.prediction_id for r in scored}) == sites
    streamed = score_stream(spark, small, wh).collect()
    again = score_stream(spark, small, wh).collect()
    assert_same_rows(streamed, again)
    dates = {r.prediction_date for r in streamed}
    assert scored[0].prediction_date not in dates
    assert len(streamed) == sites * len(dates)
    # The same model version scores a day once.
    assert model.score_pending(spark, small, wh, day=str(scored[0].prediction_date), clock=CLOCK).count() == 0
    # Nothing pending any more: no rows and no writes.
    assert model.score_pending(spark, small, wh).count() == 0


def test_training_sees_changed_parcels_and_given_periods(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    for name in model.TRAINING_TABLES:
        rows = read_table(spark, small, name)
        (rows.unionAll(rows) if name == "parcels" else rows).write.parquet(f"{landing}/{name}.parquet")
    periods = {"train_days": 90, "val_days": 20, "test_days": 20}
    once = model.train(spark, small, store(tmp_path), 0.65, periods, params={"maxIter": 2})
    twice = model.train(spark, landing, store(tmp_path), 0.65, periods, params={"maxIter": 2})
    demand = [r.splits.agg(F.sum("daily_parcel_demand")).first()[0] for r in (once, twice)]
    assert demand[1] == 2 * demand[0] > 0
    assert [(b.end_date - b.start_date).days for b in once.bounds] == [90, 20, 20]


def test_batch_score_is_deterministic(spark, small, trained):
    wh, _ = trained
    a = model.batch_score(spark, small, wh).collect()
    b = model.batch_score(spark, small, wh).collect()
    assert_same_rows(a, b)
    assert len(a) == read_table(spark, small, "pickup_sites").count()


def test_failed_gate_writes_an_alert_and_promotes_nothing(spark, small, tmp_path):
    with pytest.raises(RuntimeError):
        model.batch_score(spark, small, store(tmp_path)).collect()  # no model at all
    errors = {r.split: r for r in model.evaluate_model(spark, small, store(tmp_path), gate_mse=0.0, params={"maxIter": 2}).collect()}
    assert set(errors) == {"validation", "test"} and all(r.decision == "alert" for r in errors.values())
    alert = spark.read.parquet(store(tmp_path) + "/model_alerts").first()
    assert (alert.test_mse, alert.threshold) == (errors["test"].mse, 0.0)
    # The newest model serves as a fallback; without it there is none to score with.
    scored = model.batch_score(spark, small, store(tmp_path)).collect()
    assert {r.model_version for r in scored} == {alert.model_version}
    with pytest.raises(RuntimeError):
        model.batch_score(spark, small, store(tmp_path), fallback=False)


def test_regressor_beats_the_train_mean(spark, small, tmp_path):
    rows = model.train_regressor(spark, small, store(tmp_path)).collect()
    mean = features.temporal_split(spark, small).filter("split = 'train'").agg(F.avg("fill_rate")).first()[0]
    assert sum((r.prediction - r.fill_rate) ** 2 for r in rows) < sum((mean - r.fill_rate) ** 2 for r in rows)


def test_prediction_records_of_sites_with_and_without_history(spark):
    sites = spark.createDataFrame([(1,), (2,), (3,)], "pudo_id bigint")
    history = [(1, "2025-06-01", 0.2), (1, "2025-06-26", 0.4), (1, "2025-06-28", 0.9), (2, "2025-06-27", 1.5)]
    occupancy = spark.createDataFrame(history, "pudo_id bigint, date string, fill_rate double").withColumn("date", F.to_date("date"))
    rows = prediction_records(last_known_rate(sites, occupancy, "2025-06-28"), "2025-06-28", "v1", CLOCK).collect()
    assert {r.pudo_id: r.predicted_fill_rate for r in rows} == {1: 0.4, 2: 1.0, 3: 0.0}
    assert len({r.prediction_id for r in rows}) == 3
    assert {(str(r.prediction_date), r.model_version, r.prediction_timestamp, r.actual_fill_rate, r.prediction_error) for r in rows} == {
        ("2025-06-28", "v1", CLOCK, None, None)
    }


def test_leak_free_features_ignore_later_rows(spark, odd, tmp_path):
    cut = "2025-03-01"
    src = str(tmp_path / "src")
    for name in TABLES:
        df = read_table(spark, odd, name)
        if name == "site_occupancy":
            # Rows on or after the cut are changed: every later fill rate becomes 5.
            df = df.withColumn("fill_rate", F.when(F.col("date") >= cut, F.lit(5.0)).otherwise(F.col("fill_rate")))
        df.write.parquet(f"{src}/{name}.parquet")
    before = features.leak_free_training_dataset(spark, odd).filter(F.col("date") <= cut).drop("fill_rate").distinct()
    after = features.leak_free_training_dataset(spark, src).filter(F.col("date") <= cut).drop("fill_rate").distinct()
    assert_same_rows(before.collect(), after.collect())


WRITING_JOBS = {
    "initial_load": (lambda spark, d, wh: daily.initial_load(spark, d, wh), "INITIAL_LOAD_SQL"),
    "csv_export": (lambda spark, d, wh: daily.csv_export(spark, d, wh + "-csv"), "CSV_EXPORT_SQL"),
    "dataset_snapshot": (lambda spark, d, wh: daily.dataset_snapshot(spark, d, wh), "DATASET_SNAPSHOT_SQL"),
    "close_day": (lambda spark, d, wh: daily.close_day(spark, d, wh, clock=CLOCK), "CLOSE_DAY_SQL"),
    "backfill_actuals": (lambda spark, d, wh: daily.backfill_actuals(spark, d, wh), "BACKFILL_ACTUALS_SQL"),
    "rollback_days": (lambda spark, d, wh: daily.rollback_days(spark, d, wh), "ROLLBACK_DAYS_SQL"),
    "evaluate_day": (lambda spark, d, wh: daily.evaluate_day(spark, d, wh), "EVALUATE_DAY_SQL"),
    "close_day_stream": (lambda spark, d, wh: close_day_stream(spark, d, wh), "CLOSE_DAY_STREAM_SQL"),
}


@pytest.mark.parametrize("name", sorted(WRITING_JOBS))
def test_writing_job_matches_sql(spark, odd, tmp_path, name):
    from sitecast.jobs import monitoring
    from sitecast.streaming import daily_streams
    from tests.conftest import duck

    job, const = WRITING_JOBS[name]
    sql = next(getattr(m, const) for m in (daily, monitoring, daily_streams) if hasattr(m, const))
    got = job(spark, odd, store(tmp_path))
    rel = duck(odd).execute(sql)
    assert got.columns == [d[0] for d in rel.description]
    assert_same_rows(got.collect(), rel.fetchall(), got.columns)
