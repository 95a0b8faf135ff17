"""Reducing repeated rows of a key to one chosen row.

Tables here are loaded with repeats: days closed twice, rows sent again. A
reduction keeps, per key, the row that is greatest under an ordering of
columns. It is written as ``max(struct(order..., payload...))`` so Spark can
pre-aggregate on the map side; a hot key never gathers its rows in one task.
Struct comparison puts nulls first, so a null ordering value loses to any
set one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Returns the keys, the order columns and the payload columns.
    """
    carried = [c for c in (*order, *payload) if c not in keys]
    seen: list[str] = []
    for c in carried:
        if c not in seen:
            seen.append(c)
    best = F.max(F.struct(*[F.col(c) for c in seen])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in seen])


def reduce_occupancy(occupancy: DataFrame, start: str | None = None) -> DataFrame:
    """Stored occupancy as one row per (pudo_id, date).

    Keeps the latest ``created_at`` (null earliest), then the largest
    ``fill_rate``, then the largest ``daily_deliveries``. With ``start`` only
    dates on or after it are kept; the filter reaches the Parquet scan.
    """
    if start is not None:
        occupancy = occupancy.filter(F.col("date") >= F.lit(start).cast("date"))
    reduced = latest_per_key(occupancy, ["pudo_id", "date"], ["created_at", "fill_rate", "daily_deliveries"])
    return reduced.select("pudo_id", "date", "daily_deliveries", "fill_rate", "created_at")
