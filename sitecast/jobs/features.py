"""Feature jobs: occupancy, time-series and geospatial views, spines, splits
and datasets, each reading the source tables below ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.functions.calendar import calendar_columns
from sitecast.functions.reduce import reduce_occupancy
from sitecast.operators import asof, geospatial, occupancy, timeseries
from sitecast.plans import features as plans
from sitecast.schemas import HISTORY_START
from sitecast.sources.tables import read_table

# Prediction date used when none is given.
DEFAULT_PREDICTION_DATE = "2025-06-28"


def _reduced(spark: SparkSession, data_dir: str, start: str = HISTORY_START) -> DataFrame:
    return reduce_occupancy(read_table(spark, data_dir, "site_occupancy"), start)


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site deliveries and fill rate per site and day, from the attempts."""
    return occupancy.daily_occupancy(
        read_table(spark, data_dir, "delivery_attempts", ["attempt_id", "attempt_date", "delivery_status", "pudo_id"]),
        read_table(spark, data_dir, "pickup_sites"),
    )


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and fill rate of each site through the hours of each day."""
    columns = ["attempt_id", "attempt_date", "attempt_time", "delivery_status", "pudo_id"]
    return occupancy.hourly_occupancy(read_table(spark, data_dir, "delivery_attempts", columns), read_table(spark, data_dir, "pickup_sites"))


def occupancy_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed site-days whose stored occupancy no longer matches the attempts."""
    return occupancy.occupancy_restatement(
        read_table(spark, data_dir, "site_occupancy"),
        read_table(spark, data_dir, "delivery_attempts", ["attempt_id", "attempt_date", "delivery_status", "pudo_id"]),
        read_table(spark, data_dir, "pickup_sites"),
    )


def date_range_filter(spark: SparkSession, data_dir: str, start: str = HISTORY_START, end: str | None = None) -> DataFrame:
    """Occupancy rows from ``start`` on, or within [start, end]; rows unchanged."""
    cond = F.col("date") >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    return read_table(spark, data_dir, "site_occupancy").filter(cond)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every distinct occupancy date."""
    dates = read_table(spark, data_dir, "site_occupancy", ["date"]).distinct()
    return dates.select("date", *calendar_columns("date"))


def historical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical feature view."""
    return timeseries.historical_features(_reduced(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """7- and 30-row rolling mean fill rate per site."""
    return historical_features(spark, data_dir).select("pudo_id", "date", "fill_rate_7d_avg", "fill_rate_30d_avg")


def rolling_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-row rolling sample deviation of fill rate per site."""
    return historical_features(spark, data_dir).select("pudo_id", "date", "fill_rate_7d_stddev")


def lag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-rate change against the previous row and the row 7 rows earlier."""
    return historical_features(spark, data_dir).select("pudo_id", "date", "fill_rate_1d_change", "fill_rate_7d_change")


def lag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the previous row was at least 80% or 100% full."""
    return historical_features(spark, data_dir).select("pudo_id", "date", "is_high_capacity", "is_over_capacity")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of fill rate per site and weekday."""
    return timeseries.weekday_profile(_reduced(spark, data_dir))


def weekday_profile_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday profile over strictly earlier same-weekday days, per site-day."""
    return timeseries.weekday_profile_causal(_reduced(spark, data_dir))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temporal feature view."""
    return timeseries.temporal_features(_reduced(spark, data_dir))


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pickup_sites")


def _parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcels", ["created_date", "destination_lat", "destination_lon"])


def nearby_site_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other sites within 1,000 m of each site."""
    return geospatial.nearby_sites(_sites(spark, data_dir)).select("pudo_id", "num_nearby_competing_pudos")


def nearby_site_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total capacity of the other sites within 1,000 m of each site."""
    return geospatial.nearby_sites(_sites(spark, data_dir)).select("pudo_id", "total_nearby_pudo_capacity")


def daily_radius_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels per site and day whose destination is within 1,000 m."""
    return geospatial.daily_radius_demand(_parcels(spark, data_dir), _sites(spark, data_dir))


def geospatial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geospatial feature view."""
    sites = _sites(spark, data_dir)
    return geospatial.geospatial_features(
        geospatial.daily_radius_demand(_parcels(spark, data_dir), sites), geospatial.nearby_sites(sites)
    )


def delivery_success_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature view of home-delivery success around each site."""
    return geospatial.delivery_success_features(
        read_table(spark, data_dir, "delivery_attempts", ["tracking_number", "attempt_date", "attempt_number", "delivery_status"]),
        read_table(spark, data_dir, "parcels", ["tracking_number", "created_date", "destination_lat", "destination_lon"]),
        _sites(spark, data_dir),
    )


def feature_views(spark: SparkSession, data_dir: str) -> plans.FeatureViews:
    """All three feature views over the tables below ``data_dir``."""
    return plans.build_feature_views(
        _sites(spark, data_dir), _parcels(spark, data_dir), read_table(spark, data_dir, "site_occupancy")
    )


def training_spine(spark: SparkSession, data_dir: str, start: str = HISTORY_START) -> DataFrame:
    """Distinct labelled (site, date, fill rate) rows from ``start`` on."""
    return plans.training_spine(read_table(spark, data_dir, "site_occupancy"), start)


def inference_spine(spark: SparkSession, data_dir: str, date: str = DEFAULT_PREDICTION_DATE) -> DataFrame:
    """Every site paired with the prediction date."""
    return plans.inference_spine(_sites(spark, data_dir), date)


def split_bounds(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Train, validation and test date bounds counted back from the cutoff."""
    return plans.split_bounds(read_table(spark, data_dir, "site_occupancy", ["date"]), **params)


def temporal_split(spark: SparkSession, data_dir: str, disjoint: bool = False) -> DataFrame:
    """Spine rows assigned to the train, validation and test periods."""
    occ = read_table(spark, data_dir, "site_occupancy")
    return plans.temporal_split(plans.training_spine(occ), plans.split_bounds(occ), disjoint=disjoint)


def temporal_split_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time split in which no date belongs to two periods."""
    return temporal_split(spark, data_dir, disjoint=True)


def asof_join(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """For each scored site-day, the site's latest historical features at or
    before it (strictly before with ``strict``)."""
    spine = read_table(spark, data_dir, "fill_predictions", ["pudo_id", "prediction_date"]).distinct()
    hist = historical_features(spark, data_dir)
    return asof.asof_join(
        spine,
        hist,
        ["pudo_id"],
        "prediction_date",
        "updated_at",
        ["fill_rate_7d_avg", "fill_rate_30d_avg", "fill_rate_7d_stddev"],
        strict=strict,
        matched_time_col="feature_date",
    ).select("pudo_id", "prediction_date", "feature_date", "fill_rate_7d_avg", "fill_rate_30d_avg", "fill_rate_7d_stddev")


def asof_join_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free point-in-time lookup: features dated strictly before."""
    return asof_join(spark, data_dir, strict=True)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training spine joined to the three views on site and date."""
    occ = read_table(spark, data_dir, "site_occupancy")
    return plans.training_dataset(plans.training_spine(occ), feature_views(spark, data_dir))


def leak_free_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training set whose features use only what was known before each day."""
    occ = read_table(spark, data_dir, "site_occupancy")
    return plans.leak_free_dataset(plans.training_spine(occ), _sites(spark, data_dir), _parcels(spark, data_dir), occ)


def inference_dataset(spark: SparkSession, data_dir: str, date: str = DEFAULT_PREDICTION_DATE) -> DataFrame:
    """Every site on ``date`` joined to the three views on site and date."""
    return plans.inference_dataset(_sites(spark, data_dir), date, feature_views(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str, date: str = DEFAULT_PREDICTION_DATE) -> DataFrame:
    """Leak-free features of every site for one prediction date."""
    sites = _sites(spark, data_dir)
    return plans.leak_free_dataset(
        plans.inference_spine(sites, date),
        sites,
        _parcels(spark, data_dir),
        read_table(spark, data_dir, "site_occupancy"),
        score_date=date,
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, source tables registered as views under their names)
# stating what the jobs above return. Tests compare each job with its SQL.
# Written in the naive form (cross joins, ASOF joins, row_number) so they
# check the distributed plans independently. DuckDB numbers weekdays from
# Sunday = 0, hence the + 1.

_REDUCED_CTE = """reduced AS (
    SELECT pudo_id, date, daily_deliveries, fill_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY pudo_id, date
            ORDER BY created_at DESC NULLS LAST, fill_rate DESC, daily_deliveries DESC) AS rn
        FROM site_occupancy WHERE date >= DATE '2024-07-01')
    WHERE rn = 1)"""

_HISTORICAL_CTE = """historical AS (
    SELECT pudo_id, date, date AS updated_at, daily_deliveries,
        avg(fill_rate) OVER (PARTITION BY pudo_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS fill_rate_7d_avg,
        avg(fill_rate) OVER (PARTITION BY pudo_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS fill_rate_30d_avg,
        stddev_samp(fill_rate) OVER (PARTITION BY pudo_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS fill_rate_7d_stddev,
        fill_rate - lag(fill_rate, 1) OVER (PARTITION BY pudo_id ORDER BY date) AS fill_rate_1d_change,
        fill_rate - lag(fill_rate, 7) OVER (PARTITION BY pudo_id ORDER BY date) AS fill_rate_7d_change,
        CAST(CASE WHEN lag(fill_rate, 1) OVER (PARTITION BY pudo_id ORDER BY date) >= 0.8 THEN 1 ELSE 0 END AS INTEGER) AS is_high_capacity,
        CAST(CASE WHEN lag(fill_rate, 1) OVER (PARTITION BY pudo_id ORDER BY date) >= 1.0 THEN 1 ELSE 0 END AS INTEGER) AS is_over_capacity
    FROM reduced)"""

_CALENDAR_COLS = """CAST(dayofweek({d}) + 1 AS INTEGER) AS day_of_week,
        CAST(dayofmonth({d}) AS INTEGER) AS day_of_month,
        CAST(month({d}) AS INTEGER) AS month,
        CAST(quarter({d}) AS INTEGER) AS quarter,
        CAST(CASE WHEN dayofweek({d}) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
        CAST(CASE WHEN date_diff('day', {d}, last_day({d})) < 3 THEN 1 ELSE 0 END AS INTEGER) AS is_month_end"""

_TEMPORAL_CTE = f"""temporal AS (
    SELECT pudo_id, date, date AS updated_at, {_CALENDAR_COLS.format(d="date")},
        avg(fill_rate) OVER (PARTITION BY pudo_id, dayofweek(date)) AS avg_fill_rate_by_dow,
        stddev_samp(fill_rate) OVER (PARTITION BY pudo_id, dayofweek(date)) AS stddev_fill_rate_by_dow
    FROM reduced)"""

_HAVERSINE = """(2 * 6371000.0 * asin(least(1.0, sqrt(
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""

_NEARBY_CTE = f"""nearby AS (
    SELECT a.pudo_id, count(b.pudo_id) AS num_nearby_competing_pudos,
        CAST(coalesce(sum(b.capacity), 0) AS BIGINT) AS total_nearby_pudo_capacity
    FROM pickup_sites a LEFT JOIN pickup_sites b
        ON a.pudo_id <> b.pudo_id
        AND {_HAVERSINE.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude")} <= 1000.0
    GROUP BY a.pudo_id)"""

_DEMAND_CTE = f"""demand AS (
    SELECT s.pudo_id, p.created_date AS date, count(*) AS daily_parcel_demand
    FROM parcels p CROSS JOIN pickup_sites s
    WHERE {_HAVERSINE.format(lat1="p.destination_lat", lon1="p.destination_lon", lat2="s.latitude", lon2="s.longitude")} <= 1000.0
    GROUP BY s.pudo_id, p.created_date)"""

_GEO_CTE = """geo AS (
    SELECT d.pudo_id, d.date, d.date AS updated_at,
        coalesce(n.num_nearby_competing_pudos, 0) AS num_nearby_competing_pudos,
        coalesce(n.total_nearby_pudo_capacity, 0) AS total_nearby_pudo_capacity,
        d.daily_parcel_demand,
        d.daily_parcel_demand / (coalesce(n.total_nearby_pudo_capacity, 0) + 1e-9) AS demand_capacity_ratio
    FROM demand d LEFT JOIN nearby n ON d.pudo_id = n.pudo_id)"""

DAILY_OCCUPANCY_SQL = """
SELECT a.pudo_id, a.attempt_date AS date, count(DISTINCT a.attempt_id) AS daily_deliveries,
    CASE WHEN s.capacity <> 0 THEN CAST(count(DISTINCT a.attempt_id) AS DOUBLE) / s.capacity END AS fill_rate
FROM delivery_attempts a JOIN pickup_sites s ON a.pudo_id = s.pudo_id
WHERE a.delivery_status = 'DELIVERED_TO_PUDO'
GROUP BY a.pudo_id, a.attempt_date, s.capacity
"""

OCCUPANCY_RESTATEMENT_SQL = """
WITH last AS (SELECT max(date) AS d FROM site_occupancy),
stored AS (
    SELECT pudo_id, date, daily_deliveries FROM (
        SELECT *, row_number() OVER (PARTITION BY pudo_id, date
            ORDER BY created_at DESC NULLS LAST, fill_rate DESC, daily_deliveries DESC) AS rn
        FROM site_occupancy) WHERE rn = 1),
cur AS (""" + DAILY_OCCUPANCY_SQL + """)
SELECT coalesce(s.pudo_id, c.pudo_id) AS pudo_id, coalesce(s.date, c.date) AS date,
    s.daily_deliveries AS stored_deliveries, c.daily_deliveries AS current_deliveries, c.fill_rate AS current_fill_rate
FROM stored s FULL OUTER JOIN cur c ON s.pudo_id = c.pudo_id AND s.date = c.date
WHERE coalesce(s.date, c.date) <= (SELECT d FROM last)
  AND s.daily_deliveries IS DISTINCT FROM c.daily_deliveries
"""

DATE_RANGE_FILTER_SQL = "SELECT * FROM site_occupancy WHERE date >= DATE '2024-07-01'"

CALENDAR_FEATURES_SQL = f"""
SELECT date, {_CALENDAR_COLS.format(d="date")} FROM (SELECT DISTINCT date FROM site_occupancy)
"""

HISTORICAL_FEATURES_SQL = f"WITH {_REDUCED_CTE}, {_HISTORICAL_CTE} SELECT * FROM historical"
ROLLING_MEAN_SQL = f"WITH {_REDUCED_CTE}, {_HISTORICAL_CTE} SELECT pudo_id, date, fill_rate_7d_avg, fill_rate_30d_avg FROM historical"
ROLLING_STDDEV_SQL = f"WITH {_REDUCED_CTE}, {_HISTORICAL_CTE} SELECT pudo_id, date, fill_rate_7d_stddev FROM historical"
LAG_CHANGES_SQL = f"WITH {_REDUCED_CTE}, {_HISTORICAL_CTE} SELECT pudo_id, date, fill_rate_1d_change, fill_rate_7d_change FROM historical"
LAG_FLAGS_SQL = f"WITH {_REDUCED_CTE}, {_HISTORICAL_CTE} SELECT pudo_id, date, is_high_capacity, is_over_capacity FROM historical"

WEEKDAY_PROFILE_SQL = f"""
WITH {_REDUCED_CTE}
SELECT pudo_id, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
    avg(fill_rate) AS avg_fill_rate_by_dow, stddev_samp(fill_rate) AS stddev_fill_rate_by_dow
FROM reduced GROUP BY pudo_id, dayofweek(date)
"""

WEEKDAY_PROFILE_CAUSAL_SQL = f"""
WITH {_REDUCED_CTE}
SELECT pudo_id, date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
    avg(fill_rate) OVER w AS avg_fill_rate_by_dow, stddev_samp(fill_rate) OVER w AS stddev_fill_rate_by_dow
FROM reduced
WINDOW w AS (PARTITION BY pudo_id, dayofweek(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

TEMPORAL_FEATURES_SQL = f"WITH {_REDUCED_CTE}, {_TEMPORAL_CTE} SELECT * FROM temporal"

NEARBY_SITE_COUNT_SQL = f"WITH {_NEARBY_CTE} SELECT pudo_id, num_nearby_competing_pudos FROM nearby"
NEARBY_SITE_CAPACITY_SQL = f"WITH {_NEARBY_CTE} SELECT pudo_id, total_nearby_pudo_capacity FROM nearby"
DAILY_RADIUS_DEMAND_SQL = f"WITH {_DEMAND_CTE} SELECT * FROM demand"
GEOSPATIAL_FEATURES_SQL = f"WITH {_NEARBY_CTE}, {_DEMAND_CTE}, {_GEO_CTE} SELECT * FROM geo"

TRAINING_SPINE_SQL = "SELECT DISTINCT pudo_id, date, fill_rate FROM site_occupancy WHERE date >= DATE '2024-07-01'"
INFERENCE_SPINE_SQL = "SELECT pudo_id, DATE '2025-06-28' AS date FROM pickup_sites"

_BOUNDS_CTE = """bounds AS (
    SELECT 'train' AS split, c - 90 AS start_date, c - 30 AS end_date FROM (SELECT max(date) AS c FROM site_occupancy)
    UNION ALL SELECT 'validation', c - 30, c - 15 FROM (SELECT max(date) AS c FROM site_occupancy)
    UNION ALL SELECT 'test', c - 15, c FROM (SELECT max(date) AS c FROM site_occupancy))"""

SPLIT_BOUNDS_SQL = f"WITH {_BOUNDS_CTE} SELECT * FROM bounds"
TEMPORAL_SPLIT_SQL = f"""
WITH {_BOUNDS_CTE}, spine AS ({TRAINING_SPINE_SQL})
SELECT b.split, s.pudo_id, s.date, s.fill_rate FROM spine s JOIN bounds b ON s.date BETWEEN b.start_date AND b.end_date
"""
TEMPORAL_SPLIT_DISJOINT_SQL = f"""
WITH {_BOUNDS_CTE}, spine AS ({TRAINING_SPINE_SQL})
SELECT b.split, s.pudo_id, s.date, s.fill_rate FROM spine s JOIN bounds b ON s.date > b.start_date AND s.date <= b.end_date
"""

_ASOF_SQL = f"""
WITH {_REDUCED_CTE}, {_HISTORICAL_CTE},
spine AS (SELECT DISTINCT pudo_id, prediction_date FROM fill_predictions)
SELECT s.pudo_id, s.prediction_date, h.updated_at AS feature_date, h.fill_rate_7d_avg, h.fill_rate_30d_avg, h.fill_rate_7d_stddev
FROM spine s ASOF LEFT JOIN historical h ON s.pudo_id = h.pudo_id AND s.prediction_date {{op}} h.updated_at
"""
ASOF_JOIN_SQL = _ASOF_SQL.format(op=">=")
ASOF_JOIN_STRICT_SQL = _ASOF_SQL.format(op=">")

_FEATURE_LIST = """h.daily_deliveries, h.fill_rate_7d_avg, h.fill_rate_30d_avg, h.fill_rate_7d_stddev,
    h.fill_rate_1d_change, h.fill_rate_7d_change, h.is_high_capacity, h.is_over_capacity,
    t.day_of_week, t.day_of_month, t.month, t.quarter, t.is_weekend, t.is_month_end,
    t.avg_fill_rate_by_dow, t.stddev_fill_rate_by_dow,
    g.num_nearby_competing_pudos, g.total_nearby_pudo_capacity, g.daily_parcel_demand, g.demand_capacity_ratio"""

TRAINING_DATASET_SQL = f"""
WITH {_REDUCED_CTE}, {_HISTORICAL_CTE}, {_TEMPORAL_CTE}, {_NEARBY_CTE}, {_DEMAND_CTE}, {_GEO_CTE},
spine AS ({TRAINING_SPINE_SQL})
SELECT s.pudo_id, s.date, s.fill_rate, {_FEATURE_LIST}
FROM spine s
LEFT JOIN historical h ON s.pudo_id = h.pudo_id AND s.date = h.date
LEFT JOIN temporal t ON s.pudo_id = t.pudo_id AND s.date = t.date
LEFT JOIN geo g ON s.pudo_id = g.pudo_id AND s.date = g.date
"""

INFERENCE_DATASET_SQL = f"""
WITH {_REDUCED_CTE}, {_HISTORICAL_CTE}, {_TEMPORAL_CTE}, {_NEARBY_CTE}, {_DEMAND_CTE}, {_GEO_CTE},
spine AS ({INFERENCE_SPINE_SQL})
SELECT s.pudo_id, s.date, {_FEATURE_LIST}
FROM spine s
LEFT JOIN historical h ON s.pudo_id = h.pudo_id AND s.date = h.date
LEFT JOIN temporal t ON s.pudo_id = t.pudo_id AND s.date = t.date
LEFT JOIN geo g ON s.pudo_id = g.pudo_id AND s.date = g.date
"""

LEAK_FREE_TRAINING_DATASET_SQL = f"""
WITH {_REDUCED_CTE}, {_HISTORICAL_CTE}, {_NEARBY_CTE}, {_DEMAND_CTE},
spine AS ({TRAINING_SPINE_SQL}),
causal AS ({WEEKDAY_PROFILE_CAUSAL_SQL.split("WITH " + _REDUCED_CTE)[1]}),
with_hist AS (
    SELECT s.pudo_id, s.date, s.fill_rate, h.daily_deliveries, h.fill_rate_7d_avg, h.fill_rate_30d_avg, h.fill_rate_7d_stddev,
        h.fill_rate_1d_change, h.fill_rate_7d_change, h.is_high_capacity, h.is_over_capacity
    FROM spine s ASOF LEFT JOIN historical h ON s.pudo_id = h.pudo_id AND s.date > h.updated_at)
SELECT w.*, {_CALENDAR_COLS.format(d="w.date")},
    c.avg_fill_rate_by_dow, c.stddev_fill_rate_by_dow,
    coalesce(n.num_nearby_competing_pudos, 0) AS num_nearby_competing_pudos,
    coalesce(n.total_nearby_pudo_capacity, 0) AS total_nearby_pudo_capacity,
    coalesce(d.daily_parcel_demand, 0) AS daily_parcel_demand,
    CASE WHEN d.daily_parcel_demand IS NULL THEN 0.0
        ELSE d.daily_parcel_demand / (coalesce(n.total_nearby_pudo_capacity, 0) + 1e-9) END AS demand_capacity_ratio
FROM with_hist w
LEFT JOIN causal c ON w.pudo_id = c.pudo_id AND w.date = c.date
LEFT JOIN nearby n ON w.pudo_id = n.pudo_id
LEFT JOIN demand d ON w.pudo_id = d.pudo_id AND w.date = d.date
"""

SCORING_FEATURES_SQL = f"""
WITH {_REDUCED_CTE}, {_HISTORICAL_CTE}, {_NEARBY_CTE}, {_DEMAND_CTE},
spine AS ({INFERENCE_SPINE_SQL}),
profile AS (
    SELECT pudo_id, avg(fill_rate) AS avg_fill_rate_by_dow, stddev_samp(fill_rate) AS stddev_fill_rate_by_dow
    FROM reduced WHERE dayofweek(date) = dayofweek(DATE '2025-06-28') AND date < DATE '2025-06-28'
    GROUP BY pudo_id),
with_hist AS (
    SELECT s.pudo_id, s.date, h.daily_deliveries, h.fill_rate_7d_avg, h.fill_rate_30d_avg, h.fill_rate_7d_stddev,
        h.fill_rate_1d_change, h.fill_rate_7d_change, h.is_high_capacity, h.is_over_capacity
    FROM spine s ASOF LEFT JOIN historical h ON s.pudo_id = h.pudo_id AND s.date > h.updated_at)
SELECT w.*, {_CALENDAR_COLS.format(d="w.date")},
    p.avg_fill_rate_by_dow, p.stddev_fill_rate_by_dow,
    coalesce(n.num_nearby_competing_pudos, 0) AS num_nearby_competing_pudos,
    coalesce(n.total_nearby_pudo_capacity, 0) AS total_nearby_pudo_capacity,
    coalesce(d.daily_parcel_demand, 0) AS daily_parcel_demand,
    CASE WHEN d.daily_parcel_demand IS NULL THEN 0.0
        ELSE d.daily_parcel_demand / (coalesce(n.total_nearby_pudo_capacity, 0) + 1e-9) END AS demand_capacity_ratio
FROM with_hist w
LEFT JOIN profile p ON w.pudo_id = p.pudo_id
LEFT JOIN nearby n ON w.pudo_id = n.pudo_id
LEFT JOIN demand d ON w.pudo_id = d.pudo_id AND w.date = d.date
"""

HOURLY_OCCUPANCY_SQL = f"""
WITH timed AS (
    SELECT pudo_id, attempt_date AS date, attempt_id,
        min(CASE WHEN regexp_matches(attempt_time, '^\\s*([01]?[0-9]|2[0-3]):[0-5][0-9]\\s*$')
            THEN CAST(trim(split_part(attempt_time, ':', 1)) AS INT) * 60 + CAST(trim(split_part(attempt_time, ':', 2)) AS INT) END) AS minute
    FROM delivery_attempts WHERE delivery_status = 'DELIVERED_TO_PUDO' GROUP BY ALL),
days AS ({DAILY_OCCUPANCY_SQL}),
hours AS (
    SELECT d.pudo_id, d.date, CAST(h.hour AS INT) AS hour,
        (SELECT count(*) FROM timed t WHERE t.pudo_id = d.pudo_id AND t.date = d.date AND coalesce(t.minute // 60, 23) = h.hour) AS deliveries
    FROM days d CROSS JOIN range(24) h(hour))
SELECT pudo_id, date, hour, deliveries, CAST(sum(deliveries) OVER so_far AS BIGINT) AS deliveries_so_far,
    CASE WHEN capacity <> 0 THEN CAST(sum(deliveries) OVER so_far AS DOUBLE) / capacity END AS fill_rate
FROM hours JOIN pickup_sites USING (pudo_id) WINDOW so_far AS (PARTITION BY pudo_id, date ORDER BY hour)
"""

DELIVERY_SUCCESS_FEATURES_SQL = """
WITH attempts AS (
    SELECT tracking_number, attempt_date, attempt_number, bool_or(delivery_status = 'DELIVERED_TO_CUSTOMER') AS reached
    FROM delivery_attempts WHERE delivery_status IN ('ATTEMPTED', 'DELIVERED_TO_CUSTOMER') GROUP BY ALL),
placed AS (
    SELECT a.*, (SELECT min(struct_pack(lat := p.destination_lat, lon := p.destination_lon)) FROM parcels p
        WHERE p.tracking_number = a.tracking_number AND p.created_date = a.attempt_date - CAST(a.attempt_number - 1 AS INT)) AS place
    FROM attempts a)
SELECT s.pudo_id, a.attempt_date AS date, a.attempt_date AS updated_at, count(*) AS home_attempts, count(*) FILTER (WHERE reached) AS home_deliveries,
    count(*) FILTER (WHERE reached) / count(*) AS success_rate
FROM placed a JOIN pickup_sites s ON 2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(s.latitude - a.place.lat) / 2), 2)
    + cos(radians(a.place.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - a.place.lon) / 2), 2)))) <= 1000
GROUP BY ALL
"""
