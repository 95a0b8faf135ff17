"""The managed warehouse: Parquet tables with declared schemas below one root.

Mutable tables are partitioned by their business date, so a daily job
rewrites only the dates it touches (dynamic partition overwrite) and date
filters prune whole folders. A job never overwrites files it is reading: a
rewrite that reads its own target is first written to a staging folder below
the root and then copied over the target.

Replacing a whole table writes a new copy beside the old one. Readers take the
newest copy that Spark has marked as complete, so a crash at any moment leaves the
old rows in place. Older copies stay until whoever runs the warehouse removes them.

Layout below ``root``::

    tables/<name>/<copy>/<date column>=<date>/part-*.parquet
    datasets/<name>/<version>/
    features/<view>/<version>/stored_month=<month>/
    quarantine/<name>/           rows that violate a declared key, by check
    models/<version>/           saved PipelineModel
    model_registry/             one row per saved model version
    model_alerts/               one row per model that failed the gate
    _staging/<name>/            staged rewrite of a table, reused by the next one

The landing folder of source tables (``seed_dir``) seeds tables the
warehouse does not have yet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitecast.schemas import DATE_PARTITION, TABLES
from sitecast.session import apply_conf, new_run_dir
from sitecast.sources.tables import read_table

# Dates that are emptied side by side, each by a small job of its own.
DATES_AT_ONCE = 16


class Warehouse:
    """Managed tables below ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        apply_conf(spark)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None = None, seed_dir: str | None = None, tables: Iterable[str] | None = None
    ) -> Warehouse:
        """Open the warehouse at ``root`` (a fresh folder below the shared
        scratch folder when ``None``) and seed the missing ones of ``tables``
        (default: all six) from ``seed_dir``."""
        wh = cls(spark, root or new_run_dir(spark, "warehouse"))
        if seed_dir is not None:
            for name in tables or TABLES:
                if not wh.exists(name):
                    wh.overwrite(name, read_table(spark, seed_dir, name))
        return wh

    # -- locations ---------------------------------------------------------
    def _copies(self, name: str) -> list[int]:
        """Numbers of all copies of a table, complete or not."""
        return sorted(int(copy) for copy in listed(self.spark, f"{self.root}/tables/{name}") if copy.isdigit())

    def table_path(self, name: str) -> str | None:
        """The newest complete copy of a table."""
        for copy in reversed(self._copies(name)):
            path = f"{self.root}/tables/{name}/{copy}"
            if "_SUCCESS" in listed(self.spark, path):
                return path
        return None

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def staging_path(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"

    # -- reading -----------------------------------------------------------
    def _read_path(self, path: str, name: str) -> DataFrame:
        schema = TABLES[name]
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def read(self, name: str) -> DataFrame:
        """The table with its declared schema and column order."""
        path = self.table_path(name)
        if path is None:
            raise ValueError(f"the warehouse at {self.root} has no table {name}")
        return self._read_path(path, name)

    def exists(self, name: str) -> bool:
        return self.table_path(name) is not None

    def current(self, name: str, data_dir: str) -> DataFrame:
        """The managed table where the warehouse has it, else the landing table."""
        return self.read(name) if self.exists(name) else read_table(self.spark, data_dir, name)

    # -- writing -----------------------------------------------------------
    def conform(self, name: str, df: DataFrame, defaults: Mapping[str, Column] | None = None) -> DataFrame:
        """Match columns by name and cast them to the declared types; a column
        the input lacks takes its default (or null)."""
        defaults = defaults or {}
        cols = []
        for field in TABLES[name].fields:
            if field.name in df.columns:
                value = F.col(field.name)
            else:
                value = defaults.get(field.name, F.lit(None))
            cols.append(value.cast(field.dataType).alias(field.name))
        return df.select(*cols)

    def _write(self, name: str, df: DataFrame, mode: str, path: str) -> int:
        """Write ``df`` (already conformed) and return the rows written,
        counted by an observation on the final plan of the write. ``overwrite``
        replaces only the dates that ``df`` holds."""
        part = DATE_PARTITION.get(name)
        if part:
            df = cluster_by_date(df, part)
        obs = Observation(f"{mode}_{name}_{uuid.uuid4().hex[:8]}")
        w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("partitionOverwriteMode", "dynamic" if part else "static")
        (w.partitionBy(part) if part else w).parquet(path)
        return int(obs.get["rows"])

    def _written_path(self, name: str) -> str:
        """Where rows are added; a table that does not exist yet starts empty."""
        if not self.exists(name):
            self.overwrite(name, self.spark.createDataFrame([], TABLES[name]))
        return self.table_path(name)

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Replace the whole table with ``df``, which may read the table. Returns the rows written."""
        path = f"{self.root}/tables/{name}/{max(self._copies(name), default=0) + 1}"
        return self._write(name, self.conform(name, df), "errorifexists", path)

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows by column name; the count is observed during the write."""
        return self._write(name, self.conform(name, df), "append", self._written_path(name))

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        staged = self.staging_path(name)
        part = DATE_PARTITION.get(name)
        conformed = self.conform(name, df)
        w = (cluster_by_date(conformed, part) if part else conformed).write.mode("overwrite").option("partitionOverwriteMode", "static")
        (w.partitionBy(part) if part else w).parquet(staged)
        return self._read_path(staged, name)

    def replace_partitions(self, name: str, df: DataFrame) -> int:
        """Replace exactly the date partitions present in ``df``; others stay.
        ``df`` may read the table: it is staged first."""
        return self._write(name, self._stage(name, df), "overwrite", self._written_path(name))

    def replace_days(self, name: str, df: DataFrame, days: Iterable[str]) -> dict[str, int]:
        """Replace the rows of ``days`` with ``df``, which holds rows of these
        dates only and may read the table. Returns the rows written by date."""
        part, staged = DATE_PARTITION[name], self._stage(name, df)
        written = {str(row[0]): row[1] for row in staged.groupBy(part).count().collect()}
        if written:
            self._write(name, staged, "overwrite", self._written_path(name))
        self.empty_days(name, [day for day in map(str, days) if day not in written])
        return written

    def replace_day(self, name: str, df: DataFrame, day: str) -> int:
        """Replace one date's rows with ``df``, which holds rows of that date
        only, or none, and must not read the table."""
        written = self._write(name, self.conform(name, df), "overwrite", self._written_path(name))
        if not written:
            self.empty_days(name, [day])
        return written

    def empty_days(self, name: str, days: Iterable[str]) -> None:
        """Delete all rows of the given dates, several dates at a time; no other date's files change."""
        part, path = DATE_PARTITION[name], self.table_path(name)
        stored = set(listed(self.spark, path)) if path else set()
        folders = [folder for folder in (f"{part}={day}" for day in days) if folder in stored]
        if folders:
            nothing = self.spark.createDataFrame([], TABLES[name]).drop(part).coalesce(1)
            with ThreadPoolExecutor(DATES_AT_ONCE) as pool:
                list(pool.map(lambda folder: nothing.write.mode("overwrite").parquet(f"{path}/{folder}"), folders))


def cluster_by_date(df: DataFrame, date_col: str) -> DataFrame:
    """Range-partition rows on their date (then a row hash) before a write
    partitioned by that date, so each task writes few date folders and the
    table does not fan out into tasks x dates small files. The hash spreads
    a date holding a large share of rows over several tasks."""
    return df.repartitionByRange(F.col(date_col), F.xxhash64(*[F.col(c) for c in df.columns]))


def listed(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below a path; none if it does not exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [found.getPath().getName() for found in files.listStatus(target)] if files.exists(target) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder was written completely (one without rows counts).

    Spark marks a finished write, except one that replaces single partitions;
    an unfinished first write leaves its temporary folder or nothing.
    """
    names = listed(spark, path)
    return "_SUCCESS" in names or "_temporary" not in names and any(name[0] not in "._" for name in names)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete Parquet folders directly below a folder."""
    return [name for name in listed(spark, path) if path_exists(spark, f"{path}/{name}")]
