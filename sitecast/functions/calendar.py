"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days at the end of a month that count as month end.
MONTH_END_DAYS = 3


def calendar_columns(date: str | Column = "date") -> list[Column]:
    """Weekday (1 = Sunday .. 7 = Saturday), day of month, month, quarter and
    the weekend and month-end flags as 0/1 integers."""
    d = F.col(date) if isinstance(date, str) else date
    dow = F.dayofweek(d)
    return [
        dow.alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        dow.isin(1, 7).cast("int").alias("is_weekend"),
        (F.datediff(F.last_day(d), d) < MONTH_END_DAYS).cast("int").alias("is_month_end"),
    ]


CALENDAR_COLUMNS = ["day_of_week", "day_of_month", "month", "quarter", "is_weekend", "is_month_end"]
