"""Shared ways to read texts and to run a function over them inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts are taken in groups of about this many characters.
GROUP_CHARS = 4_000_000

# Stored rows of ids, digests and numbers are broadcast up to this number, at most about 50 MB.
BROADCAST_ROWS = 250_000

# White space as a byte range, without the Unicode spaces.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def crc_of_id(column: str = "doc_id") -> Column:
    """crc32 of an id written as text, for splits that need no stored state."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def drawn(share: float, *columns: str | Column) -> Column:
    """Whether a hash of ``columns`` draws the row; about ``share`` of all rows are, however small it is."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1) <= min(int(share * 2.0**63), 2**63 - 1)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_helper_columns(*helpers: str) -> Callable:
    """Decorator of an operator on ``docs`` that adds columns of these names while it runs.

    Input columns of the same names are renamed for that time and named as before in the result.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
            aside: dict[str, str] = {}
            for name in docs.columns:
                if name.lower() in helpers:
                    aside[name] = free_name(docs, f"{name}_given")
            if not aside:
                return operator(docs, *args, **kwargs)
            args = tuple(aside.get(a, a) if isinstance(a, str) else a for a in args)
            kwargs = {k: aside.get(a, a) if isinstance(a, str) else a for k, a in kwargs.items()}
            found = operator(docs.withColumnsRenamed(aside), *args, **kwargs)
            return found.withColumnsRenamed({new: name for name, new in aside.items()})

        return run

    return decorate


def broadcast_if_few(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Stored ``rows`` marked for broadcasting if they are ``most`` at most, so that texts joined to them stay in place."""
    return F.broadcast(rows) if rows.count() <= most else rows


def groups_of_texts(texts: list[str], most: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` characters, one text at least."""
    start = chars = 0
    for k, text in enumerate(texts):
        if chars and chars + len(text) > most:
            yield start, k
            start, chars = k, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


@lru_cache(maxsize=1)
def kept_by_worker(build: Callable, *args: Any) -> Any:
    """``build(*args)``, which a Python worker keeps for its next tasks.

    It keeps the latest result only: models of successive stages do not add up in its memory.
    """
    return build(*args)


def with_computed(
    docs: DataFrame, column: str, fields: T.StructType, compute: Callable[[list[str]], list[pa.Array]], group_chars: int = GROUP_CHARS
) -> DataFrame:
    """Add the ``fields`` that ``compute`` returns for a list of texts of about ``group_chars`` characters.

    Other columns pass through; one with the name of a new field is replaced.
    """
    kept = docs.drop(*fields.names)
    source = free_name(docs, "_text_to_read")
    names = kept.columns + fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(batch.schema) - 1).to_pylist()
            for start, end in groups_of_texts(texts, group_chars):
                passed = [batch.column(k).slice(start, end - start) for k in range(len(batch.schema) - 1)]
                yield pa.RecordBatch.from_arrays(passed + compute(texts[start:end]), names=names)

    wide = docs.select(*[F.col(f"`{c}`") for c in kept.columns], text_of(column).alias(source))
    return wide.mapInArrow(run, T.StructType(kept.schema.fields + fields.fields))


def top_rows(rows: DataFrame, keys: list[str], order: list[Column], top: int, parts: int = 64) -> DataFrame:
    """The first ``top`` rows of each group in ``order``, with their ``rank`` from 1.

    Each group is cut to its leaders in ``parts`` parts first, so that no task sorts a whole group.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    part = F.pmod(F.xxhash64(*columns), F.lit(parts)).alias("_part")
    for groups in ([*keys, "_part"], keys):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        rows = rows.select(*columns, part).withColumn("rank", place.cast("long")).where(F.col("rank") <= top).drop("_part")
    return rows
