"""Jobs that repair, catch up, refresh and retrain, on the latest weeks of the small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitecast.jobs import backlog, daily, model, refresh, retraining
from sitecast.operators.occupancy import occupancy_restatement
from sitecast.plans.features import build_feature_views
from sitecast.plans.model import choose_model, registry
from sitecast.schemas import DATE_PARTITION, TABLES
from sitecast.sources.tables import read_table
from sitecast.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir

QUICK = {"maxIter": 3}


def landing(spark, source: str, target: str, since: str, **changed) -> str:
    """A copy of the source tables from a date on, some of them ``changed``."""
    for name in TABLES:
        table = read_table(spark, source, name)
        if DATE_PARTITION[name]:
            table = table.filter(F.col(DATE_PARTITION[name]) >= since)
        changed.get(name, lambda t: t)(table).coalesce(1).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.fixture(scope="module")
def recent(spark, data_root, tmp_path_factory):
    return landing(spark, data_dir(data_root, "sf0.001"), str(tmp_path_factory.mktemp("recent")), "2025-06-01")


@pytest.fixture(scope="module")
def season(spark, data_root, tmp_path_factory):
    return landing(spark, data_dir(data_root, "sf0.001"), str(tmp_path_factory.mktemp("season")), "2025-03-01")


def test_interrupted_replacement_keeps_the_old_rows(spark, recent, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    log = read_table(spark, recent, "load_log")
    wh.overwrite("load_log", log)
    # What a write that stopped half-way leaves behind.
    os.makedirs(tmp_path / "tables/load_log/2/_temporary/0")
    assert wh.read("load_log").count() == log.count()
    assert wh.overwrite("load_log", wh.read("load_log").limit(3)) == 3 and wh.read("load_log").count() == 3


def test_repair_leaves_nothing_to_restate(spark, recent, tmp_path):
    before = read_table(spark, recent, "site_occupancy")
    wrong = occupancy_restatement(before, read_table(spark, recent, "delivery_attempts"), read_table(spark, recent, "pickup_sites"))
    first = daily.late_data_repair(spark, recent, str(tmp_path)).collect()
    assert sum(r.site_days_added + r.site_days_changed + r.site_days_removed for r in first) == wrong.count() > 0
    wh = Warehouse(spark, str(tmp_path))
    occupancy = wh.read("site_occupancy")
    assert occupancy_restatement(occupancy, wh.read("delivery_attempts"), wh.read("pickup_sites")).isEmpty()
    assert_same_rows(occupancy.join(wrong, ["pudo_id", "date"], "left_anti").collect(), before.join(wrong, ["pudo_id", "date"], "left_anti").collect())
    checked = wh.read("fill_predictions").join(wrong.withColumnRenamed("date", "prediction_date"), ["pudo_id", "prediction_date"])
    assert checked.filter("NOT (actual_fill_rate <=> current_fill_rate)").isEmpty() and not checked.isEmpty()
    assert daily.late_data_repair(spark, recent, str(tmp_path)).isEmpty()


def test_interrupted_catch_up_ends_like_an_undisturbed_one(spark, season, tmp_path, monkeypatch):
    tables = {}
    for store in ("straight", "stopped"):
        path = str(tmp_path / store)
        model.train(spark, season, path, params=QUICK)
        if store == "stopped":
            with monkeypatch.context() as patch:
                patch.setattr(backlog, "append_logs", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    backlog.daily_catch_up(spark, season, path)
        report = {str(r.simulation_date): r for r in backlog.daily_catch_up(spark, season, path).collect()}
        assert report["2025-06-30"].predictions_evaluated > 0 and report["2025-06-30"].mae is not None
        wh = Warehouse(spark, path)
        tables[store] = [
            wh.read("site_occupancy").drop("created_at").collect(),
            wh.read("fill_predictions").drop("prediction_id", "model_version", "prediction_timestamp").collect(),
            wh.read("load_log").select("simulation_date", "phase", "records_added").collect(),
        ]
        assert backlog.daily_catch_up(spark, season, path).isEmpty()
    for straight, stopped in zip(*tables.values()):
        assert_same_rows(straight, stopped)


def test_refresh_equals_a_rebuild_and_rewrites_only_what_changed(spark, season, tmp_path):
    store, version = str(tmp_path / "store"), "0.1"
    refresh.feature_view_refresh(spark, season, store, version).collect()
    assert refresh.feature_view_refresh(spark, season, store, version).isEmpty()

    def files(view):
        folder = tmp_path / "store/features" / view / version
        return {month: set(os.listdir(folder / month)) for month in os.listdir(folder) if month.startswith("stored_month")}

    before = files("geospatial_features")
    site = read_table(spark, season, "site_occupancy").agg(F.min("pudo_id")).first()[0]
    late = F.struct(F.lit(site).alias("pudo_id"), F.lit("2025-06-25").cast("date").alias("date"), F.lit(9).cast("bigint"), F.lit(0.9), F.lit(None).cast("timestamp_ntz"))
    changed = landing(
        spark,
        season,
        str(tmp_path / "changed"),
        "2025-03-01",
        # A new row, a deleted day and a changed value, all of one site; parcels of one day are loaded twice.
        site_occupancy=lambda t: t.filter((F.col("pudo_id") != site) | (F.col("date") != t.filter(F.col("pudo_id") == site).select(F.min("date")).scalar())).union(
            spark.range(1).select(late.alias("r")).select("r.*")
        ),
        parcels=lambda t: t.union(t.filter("created_date = '2025-06-10'")),
    )
    altered = refresh.feature_view_refresh(spark, changed, store, version).collect()
    assert {r.pudo_id for r in altered if r.view_name != "geospatial_features"} == {site}
    assert {str(r.date) for r in altered if r.view_name == "geospatial_features"} == {"2025-06-10"}
    assert {r.change for r in altered} == {"added", "changed", "removed"}
    views = build_feature_views(*[read_table(spark, changed, name) for name in ("pickup_sites", "parcels", "site_occupancy")]).as_dict()
    for name, view in views.items():
        stored = spark.read.parquet(f"{store}/features/{name}/{version}").select(view.columns)
        assert_same_rows(stored.collect(), view.collect(), view.columns)
    after = files("geospatial_features")
    assert {month for month in before if before[month] != after[month]} == {"stored_month=202506"}


def test_retraining_only_when_due(spark, season, tmp_path):
    store = str(tmp_path)
    calm = retraining.retrain_when_due(spark, season, store, max_mae=9.0, max_drift=99.0, params=QUICK).first()
    assert (calm.retrained, calm.test_mse, calm.promoted) == (False, None, False) and calm.mae > 0 and calm.drift > 0
    assert registry(Warehouse(spark, store)).isEmpty()
    for limits in ({"max_mae": calm.mae, "max_drift": 99.0}, {"max_mae": 9.0, "max_drift": calm.drift / 2}):
        due = retraining.retrain_when_due(spark, season, store, **limits, params=QUICK).first()
        assert due.retrained and due.promoted and due.test_mse is not None


def test_backtest_and_losing_challenger_leave_the_model_in_use(spark, season, tmp_path):
    store, wh = str(tmp_path), Warehouse(spark, str(tmp_path))
    first = {r.role: r for r in retraining.challenger_run(spark, season, store, gate_mse=0.0, params=QUICK).collect()}
    assert first["champion"].promoted and not first["challenger"].promoted and first["champion"].rows == first["challenger"].rows > 0
    assert spark.read.parquet(wh.path("model_alerts")).first().model_version == first["challenger"].model_version
    folds = retraining.model_backtest(spark, season, store, folds=2, params=QUICK).collect()
    assert len(folds) == 2 and (folds[0].cutoff - folds[1].cutoff).days == 15 and all(f.rows > 0 and f.model_mse < 1 for f in folds)
    assert choose_model(wh, fallback=False)[0] == first["champion"].model_version and registry(wh).count() == 2
