"""Small hand-worked cases of the operators, on rows built in the test."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sitecast.functions.calendar import calendar_columns
from sitecast.operators import allocation, geospatial, timeseries
from sitecast.operators.asof import asof_join
from sitecast.plans import daily, features, monitoring

D = date.fromisoformat


def approx(x, y, tol=1e-6):
    if x is None or y is None:
        return x is None and y is None
    return math.isclose(x, y, rel_tol=0, abs_tol=tol)


def test_historical_windows_one_site(spark):
    rows = [(7, D("2025-01-0%d" % (i + 1)), i + 1, r) for i, r in enumerate([0.5, 0.8, 1.0, 0.2])]
    occ = spark.createDataFrame(rows, "pudo_id bigint, date date, daily_deliveries bigint, fill_rate double")
    out = timeseries.historical_features(occ).orderBy("date").collect()
    assert [approx(r.fill_rate_7d_avg, e) for r, e in zip(out, [0.5, 0.65, 0.766667, 0.625])] == [True] * 4
    assert [approx(r.fill_rate_7d_stddev, e) for r, e in zip(out, [None, 0.212132, 0.251661, 0.35])] == [True] * 4
    assert [approx(r.fill_rate_1d_change, e) for r, e in zip(out, [None, 0.3, 0.2, -0.8])] == [True] * 4
    assert [r.is_high_capacity for r in out] == [0, 0, 1, 1]
    assert [r.is_over_capacity for r in out] == [0, 0, 0, 1]
    assert [r.fill_rate_7d_change for r in out] == [None] * 4


def test_rows_not_days(spark):
    # Two rows far apart in time are still neighbours in the row window.
    occ = spark.createDataFrame(
        [(1, D("2025-01-01"), 1, 0.2), (1, D("2025-03-01"), 1, 0.4)], "pudo_id bigint, date date, daily_deliveries bigint, fill_rate double"
    )
    out = timeseries.historical_features(occ).orderBy("date").collect()
    assert approx(out[1].fill_rate_7d_avg, 0.3) and approx(out[1].fill_rate_1d_change, 0.2)


def test_calendar_flags(spark):
    days = ["2024-01-06", "2024-01-07", "2024-01-08", "2024-02-26", "2024-02-27", "2025-02-26"]
    df = spark.createDataFrame([(D(d),) for d in days], "date date").select("date", *calendar_columns("date"))
    got = {str(r.date): r for r in df.collect()}
    assert [got[d].is_weekend for d in days[:3]] == [1, 1, 0]
    assert got["2024-01-07"].day_of_week == 1 and got["2024-01-06"].day_of_week == 7
    assert [got["2024-02-26"].is_month_end, got["2024-02-27"].is_month_end, got["2025-02-26"].is_month_end] == [0, 1, 1]
    assert got["2024-02-26"].quarter == 1


def _meridian_sites(spark):
    return spark.createDataFrame(
        [(1, 52.500, 13.4, 10), (2, 52.508, 13.4, 20), (3, 52.517, 13.4, 30)],
        "pudo_id bigint, latitude double, longitude double, capacity bigint",
    )


def test_nearby_sites_on_a_meridian(spark):
    out = {r.pudo_id: r for r in geospatial.nearby_sites(_meridian_sites(spark)).collect()}
    assert [out[i].num_nearby_competing_pudos for i in (1, 2, 3)] == [1, 1, 0]
    assert [out[i].total_nearby_pudo_capacity for i in (1, 2, 3)] == [20, 10, 0]


def test_shared_coordinates_count_as_neighbours(spark):
    sites = spark.createDataFrame([(1, 52.5, 13.4, 5), (2, 52.5, 13.4, 7)], "pudo_id bigint, latitude double, longitude double, capacity bigint")
    out = {r.pudo_id: r for r in geospatial.nearby_sites(sites).collect()}
    assert out[1].num_nearby_competing_pudos == 1 and out[1].total_nearby_pudo_capacity == 7


def test_demand_and_ratio(spark):
    sites = _meridian_sites(spark)
    parcels = spark.createDataFrame(
        [(D("2025-01-01"), 52.504, 13.4), (D("2025-01-01"), 52.517, 13.4)], "created_date date, destination_lat double, destination_lon double"
    )
    demand = geospatial.daily_radius_demand(parcels, sites)
    geo = {r.pudo_id: r for r in geospatial.geospatial_features(demand, geospatial.nearby_sites(sites)).collect()}
    assert [geo[i].daily_parcel_demand for i in (1, 2, 3)] == [1, 1, 1]
    assert approx(geo[1].demand_capacity_ratio, 0.05) and approx(geo[2].demand_capacity_ratio, 0.1)
    assert math.isclose(geo[3].demand_capacity_ratio, 1e9, rel_tol=1e-9)


def test_split_bounds_example(spark):
    occ = spark.createDataFrame([(D("2025-01-01"),)], "date date")
    got = {r.split: (str(r.start_date), str(r.end_date)) for r in features.split_bounds(occ, cutoff="2025-06-30").collect()}
    assert got == {
        "train": ("2025-04-01", "2025-05-31"),
        "validation": ("2025-05-31", "2025-06-15"),
        "test": ("2025-06-15", "2025-06-30"),
    }


def test_split_bounds_with_horizon(spark):
    occ = spark.createDataFrame([(D("2025-07-02"),)], "date date")
    got = {r.split: (str(r.start_date), str(r.end_date)) for r in features.split_bounds(occ, 10, 5, 5, horizon=2).collect()}
    assert got["test"] == ("2025-06-25", "2025-06-30")
    assert got["validation"] == ("2025-06-18", "2025-06-23")
    assert got["train"] == ("2025-06-06", "2025-06-16")


def _asof_inputs(spark):
    spine = spark.createDataFrame([(1, D(f"2025-01-0{d}")) for d in range(1, 6)], "pudo_id bigint, date date")
    feats = spark.createDataFrame(
        [(1, D("2025-01-02"), "a", 1.0), (1, D("2025-01-04"), "b", None), (2, D("2025-01-01"), "z", 9.0), (None, D("2025-01-01"), "n", 0.0)],
        "pudo_id bigint, updated_at date, label string, value double",
    )
    return spine, feats


@pytest.mark.parametrize("strict,expected", [(False, [None, "a", "a", "b", "b"]), (True, [None, None, "a", "a", "b"])])
def test_asof_join_example(spark, strict, expected):
    spine, feats = _asof_inputs(spark)
    out = asof_join(spine, feats, ["pudo_id"], "date", "updated_at", ["label", "value"], strict=strict).orderBy("date").collect()
    assert [r.label for r in out] == expected
    # A null feature value is taken as it is, not filled from the older row.
    assert [r.value for r in out if r.label == "b"] == [None] * expected.count("b")


def test_asof_join_exact_date_key(spark):
    spine, feats = _asof_inputs(spark)
    spine = spine.withColumn("k", F.col("date"))
    feats = feats.withColumn("k", F.col("updated_at"))
    out = asof_join(spine, feats, ["pudo_id", "k"], "date", "updated_at", ["label"]).orderBy("date").collect()
    assert [r.label for r in out] == [None, "a", None, "b", None]


def test_asof_join_keeps_duplicate_spine_rows(spark):
    spine = spark.createDataFrame([(1, D("2025-01-03"), 0.1), (1, D("2025-01-03"), 0.2)], "pudo_id bigint, date date, y double")
    _, feats = _asof_inputs(spark)
    out = asof_join(spine, feats, ["pudo_id"], "date", "updated_at", ["label"]).collect()
    assert sorted((r.y, r.label) for r in out) == [(0.1, "a"), (0.2, "a")]


def test_evaluation_metrics_example(spark):
    preds = spark.createDataFrame(
        [(i, i, D("2025-06-01"), p, "v1", None, None, None) for i, p in enumerate([0.9, 0.9, 0.5])],
        "prediction_id bigint, pudo_id bigint, prediction_date date, predicted_fill_rate double, model_version string, "
        "prediction_timestamp timestamp_ntz, actual_fill_rate double, prediction_error double",
    )
    occ = spark.createDataFrame(
        [(i, D("2025-06-01"), 1, a, datetime(2025, 6, 1, 20)) for i, a in enumerate([0.95, 0.7, 0.6])],
        "pudo_id bigint, date date, daily_deliveries bigint, fill_rate double, created_at timestamp_ntz",
    )
    r = monitoring.evaluation_metrics(preds, occ).first()
    assert r.predictions_evaluated == 3 and r.total_alerts == 2 and r.correct_alerts == 1
    assert approx(r.mae, 0.116667) and approx(r.rmse, 0.132288) and approx(r.mean_error, 0.016667)
    assert approx(r.alert_precision, 0.5) and r.grade == "good"
    with pytest.raises(Exception):
        monitoring.evaluation_metrics(preds, occ, "2025-06-02").collect()


def test_pending_dates_example(spark):
    log = spark.createDataFrame(
        [(D("2025-06-01"), "morning"), (D("2025-06-02"), "morning"), (D("2025-06-03"), "morning"), (D("2025-06-03"), "morning"), (D("2025-06-04"), "evening")],
        "simulation_date date, phase string",
    )
    preds = spark.createDataFrame([(D("2025-06-02"),)], "prediction_date date")
    got = sorted((str(r.simulation_date), r.is_earliest) for r in daily.pending_dates(log, preds).collect())
    assert got == [("2025-06-01", True), ("2025-06-03", False)]


def test_assignment_weights_example(spark):
    cands = spark.createDataFrame(
        [("p1", 1, 1.0, 10, 20, True), ("p1", 2, 2.0, 0, 50, False)],
        "tracking_number string, pudo_id bigint, distance_km double, load bigint, capacity bigint, is_locker boolean",
    )
    got = {r.pudo_id: r for r in allocation.assignment_weights(cands).collect()}
    assert approx(got[1].weight, 0.363918) and approx(got[2].weight, 0.367879)
    assert approx(got[1].normalised_weight, 0.497294) and approx(got[2].normalised_weight, 0.502706)


def test_assignment_weights_zero_sum_is_uniform(spark):
    cands = spark.createDataFrame(
        [("p1", 1, 1.0, 20, 20, True), ("p1", 2, 2.0, 50, 50, False)],
        "tracking_number string, pudo_id bigint, distance_km double, load bigint, capacity bigint, is_locker boolean",
    )
    assert sorted(r.normalised_weight for r in allocation.assignment_weights(cands).collect()) == [0.5, 0.5]


def test_backfill_only_nulls_unless_overwrite(spark):
    preds = spark.createDataFrame(
        [(1, 1, D("2025-06-01"), 0.5, "v", None, 0.4, 0.1), (2, 2, D("2025-06-01"), 0.5, "v", None, None, None), (3, 3, D("2025-06-01"), 0.5, "v", None, None, None)],
        "prediction_id bigint, pudo_id bigint, prediction_date date, predicted_fill_rate double, model_version string, "
        "prediction_timestamp timestamp_ntz, actual_fill_rate double, prediction_error double",
    )
    occ = spark.createDataFrame(
        [(1, D("2025-06-01"), 1, 0.3, None), (2, D("2025-06-01"), 1, 0.2, datetime(2025, 6, 1)), (2, D("2025-06-01"), 1, 0.9, None)],
        "pudo_id bigint, date date, daily_deliveries bigint, fill_rate double, created_at timestamp_ntz",
    )
    kept = {r.prediction_id: r for r in daily.with_actuals(preds, occ).collect()}
    assert (kept[1].actual_fill_rate, kept[2].actual_fill_rate, kept[3].actual_fill_rate) == (0.4, 0.2, None)
    assert approx(kept[2].prediction_error, 0.3)
    over = {r.prediction_id: r for r in daily.with_actuals(preds, occ, overwrite=True).collect()}
    assert over[1].actual_fill_rate == 0.3 and approx(over[1].prediction_error, 0.2)


@pytest.mark.parametrize("strict", [False, True])
def test_asof_buckets_match_unbucketed(spark, strict):
    # Made-up feature rows spread over several months, some on the same day,
    # some keys with no features and spine rows before any feature.
    import random

    rng = random.Random(7)
    feats = [(k, D("2025-01-01").fromordinal(D("2025-01-01").toordinal() + rng.randrange(200)), float(rng.randrange(5))) for k in range(4) for _ in range(25)]
    spine = [(k, D("2024-12-01").fromordinal(D("2024-12-01").toordinal() + rng.randrange(260))) for k in range(6) for _ in range(30)]
    f = spark.createDataFrame(feats, "k bigint, t date, v double")
    s = spark.createDataFrame(spine, "k bigint, t date")
    args = dict(keys=["k"], spine_time="t", feature_time="t", feature_cols=["v"], strict=strict, matched_time_col="ft")
    for days in (1, 7, 32):
        bucketed = asof_join(s, f, bucket_days=days, **args).collect()
        whole = asof_join(s, f, bucket_days=None, **args).collect()
        assert sorted(map(tuple, bucketed), key=str) == sorted(map(tuple, whole), key=str)
