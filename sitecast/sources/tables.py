"""Reading the source tables with their declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitecast.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table below a data folder: one Parquet set per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Glob of a source table for the streaming file source, which needs a
    pattern or folder: it matches the table whether it is one Parquet file or
    a folder of part files."""
    return table_path(data_dir, name) + "*"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Only the chosen columns are returned, so the Parquet scan reads only
    those; every row is kept, repeats included. Naming a column the table
    does not have raises an ``AnalysisException``.
    """
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLES)}")
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def table_scan(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]) -> DataFrame:
    """Scan a named table and keep the chosen columns, values unchanged."""
    missing = [c for c in columns if c not in TABLES[name].fieldNames()] if name in TABLES else []
    if missing:
        raise ValueError(f"table {name!r} has no column(s) {missing}")
    return read_table(spark, data_dir, name, columns)
