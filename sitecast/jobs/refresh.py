"""Keeping published feature views up to date with their source tables.

Beside a version of the views lies a digest of what they were computed from: one row
per site (its occupancy), one per day (its parcels) and one for the sites' places and
capacities. A refresh compares the digests with the current tables, recomputes the
view rows of the sites and days that differ, and rewrites only the stored months in
which a row changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.functions.reduce import reduce_occupancy
from sitecast.jobs.daily import STORED_MONTH, write_view
from sitecast.operators.geospatial import daily_radius_demand, geospatial_features, nearby_sites
from sitecast.operators.timeseries import historical_features, temporal_features
from sitecast.plans.features import build_feature_views
from sitecast.schemas import HISTORY_START
from sitecast.session import shared_dir
from sitecast.sources.warehouse import Warehouse, listed, path_exists

# Larger differences of numbers count as changes.
TOLERANCE = 1e-9
KEYS = ["pudo_id", "date"]


def input_digests(sites: DataFrame, parcels: DataFrame, occupancy: DataFrame) -> DataFrame:
    """(input, key, digest): equal digests mean equal rows, in any order and however often they were loaded again."""

    def digest(*columns: str) -> F.Column:
        return F.sum(F.xxhash64(*columns).cast("decimal(20)")).cast("string").alias("digest")

    history = reduce_occupancy(occupancy, HISTORY_START)
    return (
        history.groupBy(F.col("pudo_id").cast("string").alias("key")).agg(digest("date", "daily_deliveries", "fill_rate")).withColumn("input", F.lit("site"))
        .unionByName(parcels.groupBy(F.col("created_date").cast("string").alias("key")).agg(digest("destination_lat", "destination_lon")).withColumn("input", F.lit("day")))
        .unionByName(sites.agg(digest("pudo_id", "latitude", "longitude", "capacity")).select(F.lit("").alias("key"), "digest", F.lit("places").alias("input")))
        .select("input", "key", "digest")
    )


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` with their ``change`` against ``old``: added, changed or removed (with keys only)."""
    values = [c for c in new.columns if c not in KEYS]
    before = old.select(*KEYS, F.struct(*values).alias("_old"))
    after = new.select(*KEYS, F.struct(*values).alias("_new"))
    differs = F.lit(False)
    for field in new.schema:
        if field.name in values:
            a, b = F.col(f"_old.{field.name}"), F.col(f"_new.{field.name}")
            same = a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= TOLERANCE, F.lit(False)) if field.dataType.typeName() == "double" else a.eqNullSafe(b)
            differs = differs | ~same
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(differs, "changed")
    return before.join(after, KEYS, "full_outer").withColumn("change", change).filter("change IS NOT NULL").select(*KEYS, "change", *[f"_new.{c}" for c in values])


def _apply(wh: Warehouse, path: str, changes: DataFrame) -> None:
    """Write changed rows into the months of a stored view that hold them."""
    month = F.year("date") * 100 + F.month("date")
    months = [row[0] for row in changes.select(month).distinct().collect()]
    stored = wh.spark.read.parquet(path).filter(F.col(STORED_MONTH).isin(months)).drop(STORED_MONTH)
    merged = stored.join(changes, KEYS, "left_anti").unionByName(changes.filter("change <> 'removed'").drop("change")).checkpoint()
    kept = {row[0] for row in merged.select(month).distinct().collect()}
    if kept:
        write_view(merged, path, "dynamic")
    for emptied in sorted(set(months) - kept):
        if listed(wh.spark, f"{path}/{STORED_MONTH}={emptied}"):
            merged.limit(0).write.mode("overwrite").parquet(f"{path}/{STORED_MONTH}={emptied}")


def feature_view_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, version: str = "0.1", as_of: str = "2025-06-16 00:00:00"
) -> DataFrame:
    """Bring a published version of the feature views up to date; one row per view row that this altered.

    A version that does not exist is published first, as the tables stood at
    ``as_of``. The digests are written last: a run that stops before them is repeated.
    """
    shared_dir(spark)
    wh = Warehouse.open(spark, store_dir)
    names = ("historical_features", "temporal_features", "geospatial_features")
    paths, digests = {name: wh.path("features", name, version) for name in names}, wh.path("feature_inputs", version)
    sites, parcels, occupancy = (wh.current(name, data_dir) for name in ("pickup_sites", "parcels", "site_occupancy"))
    if not all(path_exists(spark, path) for path in paths.values()):
        then = F.col("created_at").isNull() | (F.col("created_at") < F.lit(as_of).cast("timestamp_ntz"))
        inputs = sites, parcels.filter(then), occupancy.filter(then)
        for name, view in build_feature_views(*inputs).as_dict().items():
            write_view(view, paths[name])
        input_digests(*inputs).write.mode("overwrite").parquet(digests)

    current = input_digests(sites, parcels, occupancy).checkpoint()
    known = spark.read.parquet(digests) if path_exists(spark, digests) else current.limit(0)
    differing = current.join(known.withColumnRenamed("digest", "known"), ["input", "key"], "full_outer").filter("NOT (digest <=> known)").checkpoint()
    changed_sites = differing.filter("input = 'site'").select(F.col("key").cast("bigint").alias("pudo_id"))
    changed_days = differing.filter("input = 'day'").select(F.col("key").cast("date").alias("date"))
    moved = not differing.filter("input = 'places'").isEmpty()

    history = reduce_occupancy(occupancy.join(changed_sites, "pudo_id", "left_semi"), HISTORY_START)
    todays = parcels if moved else parcels.join(changed_days, F.col("created_date") == F.col("date"), "left_semi")
    new = dict(zip(names, (historical_features(history), temporal_features(history), geospatial_features(daily_radius_demand(todays, sites), nearby_sites(sites)))))
    altered = None
    for name, view in new.items():
        stored = spark.read.parquet(paths[name]).drop(STORED_MONTH)
        if name != "geospatial_features":
            stored = stored.join(changed_sites, "pudo_id", "left_semi")
        elif not moved:
            stored = stored.join(changed_days, "date", "left_semi")
        changes = changed_rows(stored.select(view.columns), view).checkpoint()
        if not changes.isEmpty():
            _apply(wh, paths[name], changes)
        found = changes.select(F.lit(name).alias("view_name"), *KEYS, "change")
        altered = found if altered is None else altered.unionAll(found)
    current.write.mode("overwrite").parquet(digests)
    return altered
