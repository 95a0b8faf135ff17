"""Per-site time-series features over daily occupancy rows.

Windows count rows, not calendar days: a day without site deliveries has no
occupancy row and is skipped. All windows of a view share one partitioning
(by site) and one ordering (by date), so Spark plans a single shuffle and a
single sort for them. A site's partition holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecast.functions.calendar import CALENDAR_COLUMNS, calendar_columns

# Thresholds on the previous row's fill rate for the capacity flags.
HIGH_CAPACITY = 0.8
OVER_CAPACITY = 1.0


def historical_features(reduced: DataFrame) -> DataFrame:
    """The historical feature view over reduced occupancy rows.

    Rolling 7- and 30-row means and 7-row sample deviation include the
    current row; changes are against the previous row and the row 7 rows
    earlier; the flags look at the previous row's fill rate.
    """
    by_site = Window.partitionBy("pudo_id").orderBy("date")
    last7 = by_site.rowsBetween(-6, Window.currentRow)
    last30 = by_site.rowsBetween(-29, Window.currentRow)
    rate = F.col("fill_rate")
    prev = F.lag(rate, 1).over(by_site)
    return reduced.select(
        "pudo_id",
        "date",
        F.col("date").alias("updated_at"),
        "daily_deliveries",
        F.avg(rate).over(last7).alias("fill_rate_7d_avg"),
        F.avg(rate).over(last30).alias("fill_rate_30d_avg"),
        F.stddev_samp(rate).over(last7).alias("fill_rate_7d_stddev"),
        (rate - prev).alias("fill_rate_1d_change"),
        (rate - F.lag(rate, 7).over(by_site)).alias("fill_rate_7d_change"),
        F.when(prev >= HIGH_CAPACITY, 1).otherwise(0).alias("is_high_capacity"),
        F.when(prev >= OVER_CAPACITY, 1).otherwise(0).alias("is_over_capacity"),
    )


HISTORICAL_COLUMNS = [
    "daily_deliveries",
    "fill_rate_7d_avg",
    "fill_rate_30d_avg",
    "fill_rate_7d_stddev",
    "fill_rate_1d_change",
    "fill_rate_7d_change",
    "is_high_capacity",
    "is_over_capacity",
]


def weekday_profile(reduced: DataFrame) -> DataFrame:
    """Mean and sample deviation of fill rate per site and weekday, all history."""
    return reduced.groupBy("pudo_id", F.dayofweek("date").alias("day_of_week")).agg(
        F.avg("fill_rate").alias("avg_fill_rate_by_dow"),
        F.stddev_samp("fill_rate").alias("stddev_fill_rate_by_dow"),
    )


def weekday_profile_causal(reduced: DataFrame) -> DataFrame:
    """Per site-day, the weekday profile over strictly earlier same-weekday days."""
    earlier = (
        Window.partitionBy("pudo_id", "day_of_week").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    )
    return reduced.withColumn("day_of_week", F.dayofweek("date")).select(
        "pudo_id",
        "date",
        "day_of_week",
        F.avg("fill_rate").over(earlier).alias("avg_fill_rate_by_dow"),
        F.stddev_samp("fill_rate").over(earlier).alias("stddev_fill_rate_by_dow"),
    )


def weekday_running_profile(reduced: DataFrame) -> DataFrame:
    """Per site-day, the weekday profile over same-weekday days up to and
    including that day. An as-of lookup strictly before a date then gives the
    causal profile for any date, with or without its own occupancy row."""
    upto = Window.partitionBy("pudo_id", "day_of_week").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return reduced.withColumn("day_of_week", F.dayofweek("date")).select(
        "pudo_id",
        "date",
        "day_of_week",
        F.avg("fill_rate").over(upto).alias("avg_fill_rate_by_dow"),
        F.stddev_samp("fill_rate").over(upto).alias("stddev_fill_rate_by_dow"),
    )


def temporal_features(reduced: DataFrame) -> DataFrame:
    """The temporal feature view: calendar columns of each reduced row and the
    site's all-history weekday profile for that weekday."""
    same_weekday = Window.partitionBy("pudo_id", "day_of_week")
    with_cal = reduced.select("pudo_id", "date", "fill_rate", *calendar_columns("date"))
    return with_cal.select(
        "pudo_id",
        "date",
        F.col("date").alias("updated_at"),
        *CALENDAR_COLUMNS,
        F.avg("fill_rate").over(same_weekday).alias("avg_fill_rate_by_dow"),
        F.stddev_samp("fill_rate").over(same_weekday).alias("stddev_fill_rate_by_dow"),
    )


TEMPORAL_COLUMNS = [*CALENDAR_COLUMNS, "avg_fill_rate_by_dow", "stddev_fill_rate_by_dow"]
