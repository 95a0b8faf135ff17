"""Drift between the training period and the latest days.

Data drift is the area between the two periods' cumulative distributions of a
feature. Concept drift is the gap between the two straight lines that relate the
fill rate to it. Both are in standard deviations of the training period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecast.functions.calendar import CALENDAR_COLUMNS
from sitecast.plans.features import FEATURE_COLUMNS
from sitecast.session import shared_dir

LABEL = "fill_rate"
# The label and every feature but those that follow from the date.
DRIFT_COLUMNS = [LABEL, *[c for c in FEATURE_COLUMNS if c not in CALENDAR_COLUMNS]]
# Ranges of values into which each feature is cut, so that no task sorts a whole feature.
RANGES = 200


def period_values(dataset: DataFrame, bounds: DataFrame, features: list[str] = DRIFT_COLUMNS) -> DataFrame:
    """(recent, label, feature, x): values other than null in the training period and, as ``recent``, in the test period."""
    periods = F.broadcast(bounds.filter(F.col("split").isin("train", "test")))  # two rows
    rows = dataset.join(periods, F.col("date").between(F.col("start_date"), F.col("end_date")))
    wide = rows.select((F.col("split") == "test").alias("recent"), F.col(LABEL).alias("label"), *[F.col(c).cast("double").alias(c) for c in features])
    return wide.unpivot(["recent", "label"], features, "feature", "x").filter(F.col("x").isNotNull())


def _for_every(features: list[str], found: DataFrame) -> DataFrame:
    """``found`` with a row for every feature, also for one without any value."""
    return found.sparkSession.createDataFrame([(f,) for f in features], "feature string").join(found, "feature", "left")


def drift_report(dataset: DataFrame, bounds: DataFrame, features: list[str] = DRIFT_COLUMNS) -> DataFrame:
    """Counts, means and data drift of each feature.

    Equal values are counted first. Each feature's different values are then cut
    into ``RANGES`` ranges of about equal number; sums over whole ranges tell each
    range where its cumulative counts start. The area is exact however the cuts fall.
    """
    shared_dir(dataset.sparkSession)
    both = (("baseline", ~F.col("recent")), ("recent", F.col("recent")))
    values = period_values(dataset, bounds, features).groupBy("feature", "x").agg(*[F.count_if(chosen).alias(name) for name, chosen in both]).checkpoint()
    cuts = values.groupBy("feature").agg(F.percentile_approx("x", [k / RANGES for k in range(1, RANGES)]).alias("cuts"))
    # One row a feature, and below one a range.
    ranged = values.join(F.broadcast(cuts), "feature").withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("x")))).drop("cuts")
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(name).alias(name) for name, _ in both] + [F.sum(F.col(name) * F.col("x")).alias(f"{name}_sum") for name, _ in both]
    totals = ranged.groupBy("feature", "range").agg(F.min("x").alias("first"), *sums)
    starts = totals.select(
        "feature",
        "range",
        F.lead("first").over(whole.orderBy("range")).alias("next"),
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name, _ in both],
        *[F.sum(name).over(whole).alias(f"{name}_values") for name, _ in both],
        *[F.try_divide(F.sum(f"{name}_sum").over(whole), F.sum(name).over(whole)).alias(f"{name}_mean") for name, _ in both],
    )
    within = Window.partitionBy("feature", "range").orderBy("x")
    below = [F.try_divide(F.col(f"{name}_before") + F.sum(name).over(within), F.col(f"{name}_values")) for name, _ in both]
    width = F.coalesce(F.lead("x").over(within), F.col("next")) - F.col("x")
    curves = ranged.join(F.broadcast(starts), ["feature", "range"]).withColumn("area", F.abs(below[0] - below[1]) * width)
    kept = ["baseline_values", "recent_values", "baseline_mean", "recent_mean"]
    found = curves.groupBy("feature", *kept).agg(
        F.coalesce(F.sum("area"), F.lit(0.0)).alias("area"),
        F.sqrt(F.try_divide(F.sum(F.col("baseline") * F.pow(F.col("x") - F.col("baseline_mean"), 2)), F.col("baseline_values"))).alias("deviation"),
        F.count_if(F.col("baseline") > 0).alias("different"),
    )
    drift = F.when((F.col("different") > 1) & (F.col("recent_values") > 0), F.col("area") / F.col("deviation"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in kept[:2]]
    return _for_every(features, found).select("feature", *counts, *kept[2:], drift.alias("drift"))


def concept_drift_report(dataset: DataFrame, bounds: DataFrame, features: list[str] = DRIFT_COLUMNS) -> DataFrame:
    """Counts, slopes and concept drift of each feature but the label, in one aggregation."""
    features = [f for f in features if f != LABEL]
    figures = []
    for name, chosen in (("baseline", ~F.col("recent")), ("recent", F.col("recent"))):
        x, y = F.when(chosen, F.col("x")), F.when(chosen, F.col("label"))
        slope = F.when(F.min(x) < F.max(x), F.covar_pop(x, y) / F.var_pop(x))
        figures += [F.count(x).alias(f"{name}_rows"), slope.alias(f"{name}_slope"), F.avg(x).alias(f"{name}_x"), F.avg(y).alias(f"{name}_y")]
        figures += [F.var_pop(x).alias(f"{name}_spread"), F.when(F.min(y) < F.max(y), F.stddev_pop(y)).alias(f"{name}_deviation")]
    found = _for_every(features, period_values(dataset, bounds, features).groupBy("feature").agg(*figures))
    # At the recent values' mean the lines are this far apart; away from it their slopes part them further.
    apart = F.col("recent_y") - F.col("baseline_y") - F.col("baseline_slope") * (F.col("recent_x") - F.col("baseline_x"))
    turned = F.pow(F.col("recent_slope") - F.col("baseline_slope"), 2) * F.col("recent_spread")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("baseline_rows", "recent_rows")]
    return found.select("feature", *counts, "baseline_slope", "recent_slope", (F.sqrt(apart * apart + turned) / F.col("baseline_deviation")).alias("drift"))
