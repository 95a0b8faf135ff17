"""Feature views, spines, time splits and point-in-time datasets.

Two ways of attaching features to a spine of (site, date) rows:

* :func:`training_dataset` / :func:`inference_dataset` look each view up on
  site *and* date. Same-day values such as the day's deliveries and rolling
  means that include the labelled day are joined as they are, and a date
  without occupancy gets null historical and temporal columns.
* :func:`leak_free_dataset` uses only what is known before the labelled day:
  historical features from the site's latest row strictly before the date,
  calendar columns from the date itself, the weekday profile over strictly
  earlier same-weekday days, neighbours by site and the day's parcel demand.
  Training and scoring share it, so a model sees the same features in both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.functions.calendar import calendar_columns
from sitecast.functions.reduce import reduce_occupancy
from sitecast.operators.asof import asof_join
from sitecast.operators.geospatial import (
    GEOSPATIAL_COLUMNS,
    daily_radius_demand,
    geospatial_features,
    nearby_sites,
)
from sitecast.operators.timeseries import (
    HISTORICAL_COLUMNS,
    TEMPORAL_COLUMNS,
    historical_features,
    temporal_features,
    weekday_running_profile,
)
from sitecast.schemas import HISTORY_START

FEATURE_COLUMNS = [*HISTORICAL_COLUMNS, *TEMPORAL_COLUMNS, *GEOSPATIAL_COLUMNS]

# Default day counts of the train, validation and test periods and the gap
# between consecutive periods.
TRAIN_DAYS, VAL_DAYS, TEST_DAYS, HORIZON_DAYS = 60, 15, 15, 0


@dataclass(frozen=True)
class FeatureViews:
    """The three feature views, each keyed by (pudo_id, date) with updated_at."""

    historical: DataFrame
    temporal: DataFrame
    geospatial: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "historical_features": self.historical,
            "temporal_features": self.temporal,
            "geospatial_features": self.geospatial,
        }


def build_feature_views(sites: DataFrame, parcels: DataFrame, occupancy: DataFrame, start: str = HISTORY_START) -> FeatureViews:
    """Compute the historical, temporal and geospatial views from the tables."""
    reduced = reduce_occupancy(occupancy, start)
    geo = geospatial_features(daily_radius_demand(parcels, sites), nearby_sites(sites))
    return FeatureViews(historical_features(reduced), temporal_features(reduced), geo)


def training_spine(occupancy: DataFrame, start: str = HISTORY_START) -> DataFrame:
    """Distinct (pudo_id, date, fill_rate) of occupancy rows from ``start`` on."""
    return (
        occupancy.filter(F.col("date") >= F.lit(start).cast("date"))
        .select("pudo_id", "date", "fill_rate")
        .distinct()
    )


def inference_spine(sites: DataFrame, date: str | Sequence[str]) -> DataFrame:
    """Every site, active or not, paired with the prediction date (or with
    each of several dates: a short, known list)."""
    if isinstance(date, str):
        return sites.select("pudo_id", F.lit(date).cast("date").alias("date"))
    return sites.select("pudo_id", F.explode(F.array(*[F.lit(d).cast("date") for d in date])).alias("date"))


def split_bounds(
    occupancy: DataFrame,
    train_days: int = TRAIN_DAYS,
    val_days: int = VAL_DAYS,
    test_days: int = TEST_DAYS,
    horizon: int = HORIZON_DAYS,
    cutoff: str | None = None,
) -> DataFrame:
    """Three rows (split, start_date, end_date) counted back from the cutoff.

    The cutoff defaults to the latest occupancy date minus the horizon; each
    period ends ``horizon`` days before the next one starts.
    """
    if cutoff is None:
        base = occupancy.agg(F.date_sub(F.max("date"), horizon).alias("c"))
    else:
        base = occupancy.sparkSession.range(1).select(F.lit(cutoff).cast("date").alias("c"))
    c = F.col("c")
    test_start = F.date_sub(c, test_days)
    val_end = F.date_sub(test_start, horizon)
    val_start = F.date_sub(val_end, val_days)
    train_end = F.date_sub(val_start, horizon)
    train_start = F.date_sub(train_end, train_days)
    rows = F.array(
        F.struct(F.lit("train").alias("split"), train_start.alias("start_date"), train_end.alias("end_date")),
        F.struct(F.lit("validation").alias("split"), val_start.alias("start_date"), val_end.alias("end_date")),
        F.struct(F.lit("test").alias("split"), test_start.alias("start_date"), c.alias("end_date")),
    )
    return base.select(F.inline(rows))


def temporal_split(spine: DataFrame, bounds: DataFrame, disjoint: bool = False) -> DataFrame:
    """Spine rows tagged with every split whose period contains their date.

    Both bounds are inclusive; with ``disjoint`` each start date is excluded
    so no date falls in two splits. The bounds are three rows, so they are
    broadcast and the spine is never shuffled for this.
    """
    b = F.broadcast(bounds)
    lower = F.col("date") > F.col("start_date") if disjoint else F.col("date") >= F.col("start_date")
    cond = lower & (F.col("date") <= F.col("end_date"))
    return spine.join(b, cond, "inner").select("split", *[c for c in spine.columns])


def training_dataset(spine: DataFrame, views: FeatureViews) -> DataFrame:
    """Spine joined to each view on site and date; views without a row give nulls."""
    out = spine
    for view, cols in ((views.historical, HISTORICAL_COLUMNS), (views.temporal, TEMPORAL_COLUMNS), (views.geospatial, GEOSPATIAL_COLUMNS)):
        out = out.join(view.select("pudo_id", "date", *cols), ["pudo_id", "date"], "left")
    return out.select(*spine.columns, *FEATURE_COLUMNS)


def inference_dataset(sites: DataFrame, date: str, views: FeatureViews) -> DataFrame:
    """Every site on ``date`` with the views looked up on site and date."""
    return training_dataset(inference_spine(sites, date), views)


def leak_free_dataset(
    spine: DataFrame,
    sites: DataFrame,
    parcels: DataFrame,
    occupancy: DataFrame,
    start: str = HISTORY_START,
    score_date: str | Sequence[str] | None = None,
) -> DataFrame:
    """Spine rows with features known before each row's date.

    ``spine`` holds ``pudo_id`` and ``date`` and any other columns (a label),
    which are passed through. Changing occupancy on or after a date never
    changes that date's features. When the spine holds only known dates,
    ``score_date`` names them (one date or a list): only those days' parcels
    and occupancy before the last of them are read, and both filters reach
    the Parquet scans.
    """
    if score_date is not None:
        days = [score_date] if isinstance(score_date, str) else list(score_date)
        parcels = parcels.filter(F.col("created_date").isin([F.lit(d).cast("date") for d in days]))
        occupancy = occupancy.filter(F.col("date") < F.lit(max(days)).cast("date"))
    reduced = reduce_occupancy(occupancy, start)
    hist = historical_features(reduced)
    with_hist = asof_join(spine, hist, ["pudo_id"], "date", "updated_at", HISTORICAL_COLUMNS, strict=True)

    with_cal = with_hist.select("*", *calendar_columns("date"))
    profile = weekday_running_profile(reduced)
    with_profile = asof_join(
        with_cal,
        profile,
        ["pudo_id", "day_of_week"],
        "date",
        "date",
        ["avg_fill_rate_by_dow", "stddev_fill_rate_by_dow"],
        strict=True,
    )

    neighbours = nearby_sites(sites)
    demand = daily_radius_demand(parcels, sites)
    joined = with_profile.join(neighbours, "pudo_id", "left").join(demand, ["pudo_id", "date"], "left")
    cap = F.coalesce("total_nearby_pudo_capacity", F.lit(0)).cast("bigint")
    dem = F.coalesce("daily_parcel_demand", F.lit(0)).cast("bigint")
    return joined.select(
        *spine.columns,
        *HISTORICAL_COLUMNS,
        *TEMPORAL_COLUMNS,
        F.coalesce("num_nearby_competing_pudos", F.lit(0)).cast("bigint").alias("num_nearby_competing_pudos"),
        cap.alias("total_nearby_pudo_capacity"),
        dem.alias("daily_parcel_demand"),
        F.when(F.col("daily_parcel_demand").isNull(), F.lit(0.0))
        .otherwise(dem / (cap + F.lit(1e-9)))
        .alias("demand_capacity_ratio"),
    )
