"""Exact duplicates with counting quotient filters.

A text's fingerprint is split into a quotient, which names a block of the
filter, and a remainder. Each partition builds a filter of sorted remainders
with counts; filters of the same block merge without loss by merging their
sorted remainders and adding the counts. Only texts whose fingerprint counts
more than one are compared byte by byte.

Texts are equal when identical after deleting all ASCII white space. Of equal
texts the row with the most code points stays, then the smallest id.

Defined results: a null text counts as empty, and empty texts are copies of
each other; a null id sorts before all others; of rows repeated with the same
id one stays; an empty table gives no rows; extra columns pass through, but one
named like an output column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecast.llm.texts import SPACES, broadcast_if_few, documents, text_of
from sitecast.session import shared_dir

# Fingerprints of one filter block, on average; sizes the quotient.
BLOCK_ROWS = 1_000_000


def merged_counts(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct remainders and the sums of their counts."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.diff(remainders, prepend=remainders[:1] - 1)) if len(remainders) else np.zeros(0, int)
    return remainders[first], np.add.reduceat(counts, first) if len(first) else counts


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """Fingerprints (unsigned 63-bit numbers in column ``fingerprint``) that occur more than once."""
    shift = 63 - quotient_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False)
            seen, counts = merged_counts(np.concatenate([seen, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
            if len(seen) >= BLOCK_ROWS:
                yield from packed(seen, counts)
                seen, counts = seen[:0], counts[:0]
        yield from packed(seen, counts)

    def packed(seen: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        quotients, starts = np.unique(seen >> shift, return_index=True)
        remainders = seen & ((1 << shift) - 1)
        parts = zip(quotients, np.split(remainders, starts[1:]), np.split(counts, starts[1:]))
        rows = [(int(q), r.tobytes(), n.tobytes()) for q, r, n in parts]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))], names=["quotient", "remainders", "counts"])

    def merge(key: tuple, blocks: pa.Table) -> pa.Table:
        joined = [np.frombuffer(b"".join(blocks[name].to_pylist()), np.int64) for name in ("remainders", "counts")]
        remainders, counts = merged_counts(*joined)
        return pa.table({"fingerprint": (key[0].as_py() << shift) | remainders[counts > 1]})

    filters = fingerprints.mapInArrow(build, "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def mark_copies(docs: DataFrame, column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Only texts with copies are shuffled, unless there are very many of them.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    letters = F.regexp_replace(text_of(column), SPACES, "")
    fingerprint = F.xxhash64(letters).bitwiseAND(F.lit((1 << 63) - 1))
    quotient_bits = max(4, (docs.count() // BLOCK_ROWS).bit_length() + 2)
    repeated = repeated_fingerprints(docs.select(fingerprint.alias("fingerprint")), quotient_bits).checkpoint()

    order = -F.length(text_of(column))
    compared = (
        docs.select(fingerprint.alias("fingerprint"), letters.alias("letters"), F.struct(order.alias("order"), F.col(id_column).alias("id")).alias("rank"))
        .join(broadcast_if_few(repeated), "fingerprint", "left_semi")
        .groupBy("letters")
        .agg(F.min("rank").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.sha2("letters", 256).alias("digest"), "first", "copies")
        .checkpoint()
    )
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col(id_column).alias("id"), order.alias("order"), F.sha2(letters, 256).alias("text_sha256"))
    joined = rows.join(broadcast_if_few(compared), F.col("text_sha256") == F.col("digest"), "left")
    single = joined.where("digest IS NULL").select("row.*", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")

    # Hashed, so that the copies of one text are numbered in many tasks.
    same_row = Window.partitionBy(F.xxhash64("text_sha256", "id")).orderBy("text_sha256", "id", "order")
    key = F.struct("text_sha256", "id")
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("order") == F.col("first.order"))
    copies = joined.where("digest IS NOT NULL").withColumn("again", F.lag(key).over(same_row).eqNullSafe(key))
    return single.unionAll(copies.select("row.*", F.col("first.id").alias("keep_id"), F.col("copies").alias("group_size"), (is_first & ~F.col("again")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: the copy that stays, the group's size and the text's digest."""
    return mark_copies(documents(spark, data_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
