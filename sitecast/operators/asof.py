"""Point-in-time (as-of) join.

For each spine row, the latest feature row with equal keys whose timestamp is
at or before (or, with ``strict``, strictly before) the spine's timestamp.
Spark has no as-of join, and a range join followed by "keep the latest"
would emit every earlier pair. Instead the spine and feature rows are unioned,
ordered per key by time (feature rows first at equal time, or last when
strict), and the last non-null feature *struct* is carried forward with a
running window. Carrying the whole struct keeps a null feature value null
instead of filling it from an older row.

A key's history is split into time buckets (``bucket_days`` wide) so that a
hot key is sorted in many tasks, not one. Each bucket starts from a carried-in
row: the last feature row of the key's latest earlier bucket. That row comes
from a second, much smaller as-of join over one aggregated row per key and
bucket, so the result equals the unbucketed join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    spine: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    spine_time: str,
    feature_time: str,
    feature_cols: Sequence[str],
    strict: bool = False,
    matched_time_col: str | None = None,
    feature_keys: Sequence[str] | None = None,
    bucket_days: int | None = 32,
) -> DataFrame:
    """Left as-of join of ``spine`` to ``features``.

    ``keys`` name the spine's key columns; ``feature_keys`` the matching
    feature columns (default: the same names). Returns every spine row with
    its columns unchanged, followed by ``feature_cols`` of the matched row
    (nulls when there is none) and, if ``matched_time_col`` is given, the
    matched row's timestamp under that name. Feature rows with a null key or
    null time never match. Ties in feature time are broken by taking the
    greatest feature values, so the result is deterministic. Times must be
    dates or timestamps when ``bucket_days`` is set (``None`` sorts each key
    whole).
    """
    feature_keys = list(feature_keys or keys)
    spine_cols = spine.columns
    payload_fields = [F.col(feature_time).alias("_ftime"), *[F.col(c) for c in feature_cols]]

    usable = F.col(feature_time).isNotNull()
    for fk in feature_keys:
        usable = usable & F.col(fk).isNotNull()
    feat = features.filter(usable).select(
        *[F.col(fk).alias(f"_k{i}") for i, fk in enumerate(feature_keys)],
        F.col(feature_time).alias("_t"),
        F.lit(1 if strict else 0).alias("_side"),
        F.struct(*payload_fields).alias("_feat"),
        F.lit(None).alias("_spine"),
    )
    spine_side = spine.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(spine_time).alias("_t"),
        F.lit(0 if strict else 1).alias("_side"),
        F.lit(None).alias("_feat"),
        F.struct(*[F.col(c) for c in spine_cols]).alias("_spine"),
    )
    # Align the null placeholders with the real struct types.
    feat = feat.withColumn("_spine", F.lit(None).cast(spine_side.schema["_spine"].dataType))
    spine_side = spine_side.withColumn("_feat", F.lit(None).cast(feat.schema["_feat"].dataType))

    key_cols = [f"_k{i}" for i in range(len(keys))]
    part_cols = list(key_cols)
    if bucket_days:
        bucket = F.floor(F.unix_date(F.to_date(F.col("_t"))) / F.lit(int(bucket_days)))
        feat = feat.withColumn("_b", bucket)
        spine_side = spine_side.withColumn("_b", bucket)
        carried_in = _carried_in(spine_side, feat, key_cols)
        feat = feat.unionByName(carried_in)
        part_cols.append("_b")

    both = spine_side.unionByName(feat)
    w = (
        Window.partitionBy(*part_cols)
        .orderBy(F.col("_t").asc_nulls_first(), F.col("_side"), F.col("_feat").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.select(
        "_spine", "_side", F.last("_feat", ignorenulls=True).over(w).alias("_match"), F.col("_spine").isNotNull().alias("_is_spine")
    ).filter(F.col("_is_spine"))
    out = [F.col(f"_spine.{c}").alias(c) for c in spine_cols]
    if matched_time_col:
        out.append(F.col("_match._ftime").alias(matched_time_col))
    out += [F.col(f"_match.{c}").alias(c) for c in feature_cols]
    return carried.select(*out)


def _carried_in(spine_side: DataFrame, feat: DataFrame, key_cols: list[str]) -> DataFrame:
    """For each (key, bucket) holding spine rows, the last feature row of the
    key's latest earlier bucket, as a feature row that sorts first in its
    bucket. Works on one aggregated row per key and bucket."""
    feat_type = feat.schema["_feat"].dataType
    spine_type = spine_side.schema["_spine"].dataType
    last = feat.groupBy(*key_cols, "_b").agg(F.max(F.struct(F.col("_t"), F.col("_feat"))).getField("_feat").alias("_feat"))
    wanted = spine_side.select(*key_cols, "_b").distinct()
    levels = last.select(*key_cols, "_b", F.lit(1).alias("_s"), "_feat").unionByName(
        wanted.select(*key_cols, "_b", F.lit(0).alias("_s"), F.lit(None).cast(feat_type).alias("_feat"))
    )
    w = (
        Window.partitionBy(*key_cols)
        .orderBy(F.col("_b").asc_nulls_first(), F.col("_s"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry = levels.select(*key_cols, "_b", "_s", F.last("_feat", ignorenulls=True).over(w).alias("_carry")).filter(
        (F.col("_s") == 0) & F.col("_carry").isNotNull() & F.col("_b").isNotNull()
    )
    return carry.select(
        *key_cols,
        F.lit(None).cast(feat.schema["_t"].dataType).alias("_t"),
        F.lit(-1).alias("_side"),
        F.col("_carry").alias("_feat"),
        F.lit(None).cast(spine_type).alias("_spine"),
        "_b",
    )
