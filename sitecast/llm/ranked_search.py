"""Ranked search for words over an index of bit-sliced Bloom signatures.

The index holds, for each block of texts of similar length, a bit matrix: a row is one
bit of the signatures, a column one text. A word sets a few bits of its text, and others
when it occurs at least 2, 3, 5 or 9 times. All rows of a word's bits, combined by AND, mark the
texts that may hold it that often: too many at times, never too few.

A search sums the marked words' weights, each as high as its count may be. This bounds
every text's score from above. The texts with the highest bounds are scored first; the
last of their leading scores excludes all texts with lower bounds, and the others are
scored by their words. Results are therefore exact.

Defined results: null and empty texts hold no word and are never found; a null query
or one without words finds nothing; equal texts have equal scores and follow their
ids; repeated queries count once; ids that several rows share are scored for each row.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecast.llm.texts import documents, text_of, top_rows
from sitecast.llm.words import Words, groups_by_bytes, text_fingerprints
from sitecast.session import new_run_dir

TOP = 20
# A word is made of ASCII letters, digits and all characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
KIND = np.array([0 if WORD.match(bytes([k])) else 2 for k in range(256)], np.uint8)

# Bits of a signature for each different word of its text, bits that a word sets, and counts from which it sets more.
BITS_A_WORD = 16
HASHES = 3
COUNTS = (1, 2, 3, 5, 9)
# Texts and bytes of a block.
BLOCK_TEXTS = 2048
BLOCK_BYTES = 5_000_000
# Queries that are answered in one pass over the index, and of these at a time in a task.
QUERIES = 10_000
QUERIES_AT_ONCE = 100
# Texts with the highest bounds that are scored first, for each one wanted.
FIRST = 10
# Found texts are broadcast up to this number.
BROADCAST_TEXTS = 500_000


def signature_bits(words: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Numbers of the bits (``HASHES`` a word) that fingerprints set for a count of ``COUNTS[level]``."""
    keys = [words * np.uint64(2 * (level * HASHES + k) + 0x9E3779B97F4A7C15) for k in range(HASHES)]
    return np.stack([(key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(65 - bits.bit_length()) for key in keys], axis=-1)


def signed_blocks(texts: pa.Array) -> tuple[list[tuple], tuple[pa.Array, pa.Array]]:
    """Blocks (rows of ``texts``, lengths, highest counts, slices), and all words with the number of texts that hold each."""
    words = Words(texts, KIND)
    pairs, counts = np.unique(words.text * len(words.known) + words.ids, return_counts=True)
    text, word = np.divmod(pairs, max(len(words.known), 1))
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, text, counts)
    lengths, different = (np.bincount(t, minlength=len(texts)) for t in (words.text, text))
    # The block of a text by its number of different words: powers of 2.
    size = np.ceil(np.log2(np.maximum(different, 64))).astype(np.int64)
    prints, blocks = text_fingerprints(words.known), []
    for exponent in np.unique(size):
        rows = np.flatnonzero(size == exponent)
        marks = np.zeros((BITS_A_WORD << int(exponent), len(rows)), bool)
        for level, least in enumerate(COUNTS):
            often = (size[text] == exponent) & (counts >= least)
            marks[signature_bits(prints[word[often]], level, len(marks)), np.searchsorted(rows, text[often])[:, None]] = True
        blocks.append((rows, lengths[rows], most[rows], np.packbits(marks, axis=1).tobytes()))
    return blocks, (words.known, pa.array(np.bincount(word, minlength=len(words.known))))


def build_index(docs: DataFrame, path: str, column: str = "text", id_column: str = "doc_id") -> None:
    """Write the index of ``docs`` to ``path``: rows of blocks, and rows (term, texts) of each block's words."""
    numbers = T.ArrayType(T.LongType())
    fields = T.StructType().add("ids", T.ArrayType(docs.schema[id_column].dataType)).add("lengths", numbers).add("most", numbers)
    fields = fields.add("slices", "binary").add("term", "binary").add("texts", "long")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids_type = pa.list_(batch.column(0).type)
            types = [ids_type, pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            for start, end in groups_by_bytes(batch.column(1), BLOCK_BYTES, BLOCK_TEXTS):
                ids = batch.column(0).slice(start, end - start)
                blocks, (terms, texts) = signed_blocks(batch.column(1).slice(start, end - start))
                for rows, *block in blocks:
                    block = [ids.take(pa.array(rows)).to_pylist(), *block]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(block, types)] + [pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64())], names=fields.names)
                yield pa.RecordBatch.from_arrays([pa.nulls(len(terms), t) for t in types] + [terms.cast(pa.binary()), texts], names=fields.names)

    docs.select(F.col(id_column), text_of(column)).mapInArrow(index, fields).write.parquet(path)


class Queries:
    """Weighted words of some queries, and the sizes that scores depend on."""

    def __init__(self, texts: list[str | None], index: DataFrame):
        self.words = [Counter(WORD.findall((text or "").encode().lower())) for text in texts]
        terms = sorted(set().union(*self.words))
        # As many rows as the queries have words.
        asked = index.sparkSession.createDataFrame([(t,) for t in terms], "term binary")
        held = index.where("term IS NOT NULL").join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("texts").alias("texts"))
        found = {bytes(row.term): row.texts for row in held.collect()}
        sizes = "sum(size(filter(lengths, n -> n > 0))) AS texts", "sum(aggregate(lengths, 0L, (sum, n) -> sum + n)) AS words"
        self.n_texts, self.n_words = index.where("slices IS NOT NULL").selectExpr(*sizes).first()
        self.weights = [
            {t: n * math.floor(1000 * math.log((2 * self.n_texts + 2) / (2 * found[t] + 1))) for t, n in words.items() if t in found} for words in self.words
        ]

    def damping(self, length):
        """How a text's number of words lowers its score; for one text or an array."""
        return 75 + 25 * length * self.n_texts // self.n_words

    def score(self, query: int, counts: dict[bytes, int], damping: int) -> int:
        found = ((w, counts[t]) for t, w in self.weights[query].items() if t in counts)
        return sum(w * (10**9 * n // (1000 * n + 12 * damping)) for w, n in found)

    def bounds(self, lengths: np.ndarray, most: np.ndarray, slices: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """(query, highest possible score of each text of a block)."""
        rows = np.frombuffer(slices, np.uint8).reshape(-1, -(-len(lengths) // 8))
        damping = self.damping(lengths)
        # A count below the next level, or the text's highest one, gives the most that a level can add.
        steps, before = [], 0
        for highest in (*[n - 1 for n in COUNTS[1:]], None):
            count = most if highest is None else np.minimum(most, highest)
            reached = 10**9 * count // (1000 * count + 12 * damping)
            steps.append(reached - before)
            before = reached
        for start in range(0, len(self.weights), QUERIES_AT_ONCE):
            weights = self.weights[start : start + QUERIES_AT_ONCE]
            terms = sorted(set().union(*weights))
            place = {t: k for k, t in enumerate(terms)}
            prints = text_fingerprints(pa.array(terms, pa.binary()))
            held = [
                np.unpackbits(np.bitwise_and.reduce(rows[signature_bits(prints, level, len(rows))], axis=1), axis=1, count=len(lengths)).astype(float)
                for level in range(len(COUNTS))
            ]
            for query, weighted in enumerate(weights, start):
                chosen, factors = [place[t] for t in weighted], np.array(list(weighted.values()), float)
                sums = [(factors @ marks[chosen]).astype(np.int64) for marks in held]  # whole numbers, exact as floats
                yield query, sum(s * step for s, step in zip(sums, steps))


def bounded_texts(index: DataFrame, queries: Queries, least: list[int], top: int | None = None) -> DataFrame:
    """(id, query, bound): texts whose bound reaches the query's ``least``; with ``top``, only each block's highest."""
    id_type = index.schema["ids"].dataType.elementType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = batch.column(0)[row].values
                lengths, most = (batch.column(k)[row].values.to_numpy() for k in (1, 2))
                for query, bound in queries.bounds(lengths, most, batch.column(3)[row].as_buffer()):
                    found = np.flatnonzero(bound >= least[query])
                    if top and len(found) > top:
                        found = found[np.argpartition(-bound[found], top)[:top]]
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(found)), pa.array(np.full(len(found), query)), pa.array(bound[found])], names=["id", "query", "bound"])

    fields = T.StructType().add("id", id_type).add("query", "long").add("bound", "long")
    return index.where("slices IS NOT NULL").select("ids", "lengths", "most", "slices").mapInArrow(search, fields)


def exact_scores(docs: DataFrame, found: DataFrame, queries: Queries, column: str, id_column: str) -> DataFrame:
    """(query, id, score) above 0 of the ``found`` texts, from their words."""
    asked = found.groupBy("id").agg(F.collect_list("query").alias("queries")).checkpoint()
    if asked.count() <= BROADCAST_TEXTS:
        asked = F.broadcast(asked)
    id_type = found.schema["id"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, text, numbers in ([value.as_py() for value in row] for row in zip(*batch.columns)):
                words = WORD.findall(text.encode().lower())
                counts, damping = Counter(words), queries.damping(len(words))
                rows += [(number, id_, queries.score(number, counts, damping)) for number in numbers]
            columns = list(zip(*[row for row in rows if row[2] > 0])) or [(), (), ()]
            types = pa.int64(), batch.column(0).type, pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["query", "id", "score"])

    texts = docs.select(F.col(id_column).alias("doc"), text_of(column).alias("text"))
    joined = texts.join(asked, F.col("doc").eqNullSafe(F.col("id"))).select("id", "text", "queries")
    return joined.mapInArrow(score, T.StructType().add("query", "long").add("id", id_type).add("score", "long"))


def search(docs: DataFrame, index: DataFrame, texts: list[str | None], top: int = TOP, column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(query, rank, id, score): the ``top`` texts of each query, numbered by its place in ``texts``."""
    order = [F.desc("score"), F.asc("id")]
    queries = Queries(texts, index)
    if not queries.n_texts:
        return docs.sparkSession.createDataFrame([], T.StructType().add("query", "long").add("rank", "long").add("id", docs.schema[id_column].dataType).add("score", "long"))
    first = FIRST * top
    likely = top_rows(bounded_texts(index, queries, [1] * len(texts), first), ["query"], [F.desc("bound")], first)
    leading = top_rows(exact_scores(docs, likely, queries, column, id_column), ["query"], order, top)
    # The last of `top` scores that are certain; without so many, every marked text is scored.
    least = {row.query: row.score for row in leading.where(F.col("rank") == top).select("query", "score").collect()}
    found = bounded_texts(index, queries, [least.get(k, 1) for k in range(len(texts))])
    return top_rows(exact_scores(docs, found, queries, column, id_column), ["query"], order, top).select("query", "rank", "id", "score")


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    docs, path = documents(spark, data_dir).select("doc_id", "text"), new_run_dir(spark, "signatures")
    build_index(docs, path)
    index = spark.read.parquet(path)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", F.col("text").alias("asked")).distinct().checkpoint()
    parts = -(-items.count() // QUERIES) or 1
    found = None
    for part in range(parts):
        asked = items.where(F.pmod(F.xxhash64("item_id", "asked"), F.lit(parts)) == part).collect()
        numbered = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(asked)], T.StructType().add("query", "long").add("item_id", items.schema["item_id"].dataType))
        best = search(docs, index, [row.asked for row in asked]).join(F.broadcast(numbered), "query")
        best = best.select("item_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("doc_id"), "score")
        found = best if found is None else found.unionAll(best)
    return found
