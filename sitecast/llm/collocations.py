"""Phrases whose words stand together far more often than apart, per language.

Three passes over the texts. The first hashes every word and every pair of words:
prefix sums of a polynomial give the fingerprint of any span by one subtraction.
Batches add up their fingerprints, the shuffle adds up the batches, and those that
reach the least count are marked in a filter of bounded size. The second pass does the
same for longer phrases, but only where all parts are marked, since no phrase is more
frequent than a part of it.

The last pass looks at marked phrases only. Each batch keeps a pointer to one occurrence and
reads the phrase there, so that final counts are by text and a collision of
fingerprints cannot change them. Only phrases that may be frequent ever become text.

The filter takes 16 bits a frequent fingerprint and ``FILTER_BITS`` at most. A fuller
filter lets more rare phrases through to the last shuffle; results stay the same.

Defined results: null and empty texts have no words; a null language counts as
``und``; equal rows count as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.llm.texts import documents, text_of, top_rows
from sitecast.llm.words import Words, groups_by_bytes, span_fingerprints, text_fingerprints
from sitecast.session import shared_dir

# Longest phrase in words, and the least number of occurrences of a phrase.
LONGEST = 4
LEAST_COUNT = 30
# A phrase is part of a longer one that has at least this share (in %) of its occurrences.
COVERED = 80
# Phrases returned for each language.
TOP = 2000
SCORE_SCALE = 2_000_000
# Bytes of text that are hashed at a time.
GROUP_BYTES = 2_500_000
# Largest filter: 2 to this power bits, 32 MB.
FILTER_BITS = 28
UNKNOWN = "und"

# Per byte: 0 belongs to a word, 1 parts words, 2 ends a piece.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray, list[str]]]:
    """Words of texts of about ``GROUP_BYTES``, with a fingerprint and a language code of each, and the languages' names."""
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        codes, values = langs.indices.to_numpy(), text_fingerprints(langs.dictionary)
        for start, end in groups_by_bytes(batch.column(0), GROUP_BYTES):
            words = Words(batch.column(0).slice(start, end - start), KIND)
            lang = codes[start:end][words.text]
            yield words, text_fingerprints(words.known)[words.ids] + values[lang], lang, langs.dictionary.to_pylist()


def counts_of(fingerprints: np.ndarray) -> pa.RecordBatch:
    found, counts = np.unique(fingerprints, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["fingerprint", "n"])


def short_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(fingerprint, n) of all words and pairs of words."""
    for words, single, _, _ in groups(batches):
        pairs = words.phrases(2)
        yield counts_of(np.concatenate([single, span_fingerprints(single, pairs, pairs + 2)]))


def frequent_filter(counts: DataFrame, least: int) -> np.ndarray:
    """A filter of at most 2**``FILTER_BITS`` bits: set where the leading digits of a frequent fingerprint point."""
    fingerprints = counts.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("fingerprint").checkpoint()
    bits = min(FILTER_BITS, max(10, (16 * fingerprints.count()).bit_length()))
    marks = fingerprints.select(F.shiftrightunsigned("fingerprint", 64 - bits).alias("place"))
    marks = marks.selectExpr("place div 64 AS slot", "shiftleft(1L, cast(place % 64 AS int)) AS mark")
    found = marks.groupBy("slot").agg(F.bit_or("mark").alias("mark")).toArrow()
    filled = np.zeros(1 << (bits - 6), np.int64)
    filled[found["slot"].to_numpy()] = found["mark"].to_numpy()
    return filled.view(np.uint64)


def marked(filled: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = fingerprints >> np.uint64(58 - (len(filled) - 1).bit_length())
    return (filled[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def likely_phrases(words: Words, single: np.ndarray, filled: np.ndarray, longer: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(size, starts) of the phrases that are marked together with all their parts.

    ``filled`` marks words and pairs, ``longer`` the other phrases; without it their parts decide.
    """
    held = np.ones(len(single) + 1, bool)
    for size in range(1, LONGEST + 1):
        starts = words.phrases(size)
        starts = starts[held[starts] & held[starts + 1]] if size > 1 else starts
        marks = filled if size < 3 else longer
        if marks is not None:
            starts = starts[marked(marks, single[starts] if size == 1 else span_fingerprints(single, starts, starts + size))]
        held = np.zeros(len(single) + 1, bool)
        held[starts] = True
        yield size, starts


def phrase_counts(
    words: Words, single: np.ndarray, lang: np.ndarray, langs: list[str], filled: np.ndarray, longer: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, size, n) of all phrases that may be frequent, and of all words together as size 0."""
    totals = np.bincount(lang, minlength=len(langs))
    yield pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array([b""] * len(langs)), pa.array(np.zeros(len(langs), np.int32)), pa.array(totals)], names=["lang", "phrase", "size", "n"]
    )
    part = lang.astype(np.int64)  # number of the phrase's first words, by start
    for size, starts in likely_phrases(words, single, filled, longer):
        # Equal numbers mean equal words, so a count needs no fingerprint.
        _, pointers, inverse, counts = np.unique(part[starts] * len(words.known) + words.ids[starts + size - 1], return_index=True, return_inverse=True, return_counts=True)
        part[starts] = inverse
        pointers = starts[pointers]
        spelled = [words.known.take(pa.array(words.ids[pointers + k])) for k in range(size)]
        phrase = pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.large_binary())).cast(pa.binary())
        spoken = pa.array(langs, pa.string()).take(pa.array(lang[pointers]))
        yield pa.RecordBatch.from_arrays([spoken, phrase, pa.array(np.full(len(pointers), size, np.int32)), pa.array(counts)], names=["lang", "phrase", "size", "n"])


def frequent_phrases(docs: DataFrame, column: str = "text", least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, size, n): phrases of up to ``LONGEST`` words that occur ``least`` times, and all words as size 0."""
    shared_dir(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)) if "lang" in docs.columns else F.lit(UNKNOWN)
    texts = docs.select(text_of(column).alias("text"), lang.alias("lang"))
    filled = frequent_filter(texts.mapInArrow(short_fingerprints, "fingerprint long, n long"), least)

    def long_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, single, _, _ in groups(batches):
            likely = [span_fingerprints(single, starts, starts + size) for size, starts in likely_phrases(words, single, filled) if size > 2]
            yield counts_of(np.concatenate(likely))

    longer = frequent_filter(texts.mapInArrow(long_fingerprints, "fingerprint long, n long"), least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, single, langs, names in groups(batches):
            yield from phrase_counts(words, single, langs, names, filled, longer)

    found = texts.mapInArrow(count, "lang string, phrase binary, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | (F.col("size") == 0)).withColumn("phrase", F.col("phrase").cast("string")).checkpoint()


def scored_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, score): each phrase at its weakest cut, by exact arithmetic."""
    known = counts.where("size > 0")
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns(
        {"first": F.array_join(F.slice("words", 1, F.col("k")), " "), "rest": F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ")}
    ).drop("words")
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr(f"cast(a AS decimal(19)) * {SCORE_SCALE} div (l + r)")
    weakest = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def whole_phrases(scored: DataFrame, covered: int = COVERED) -> DataFrame:
    """Phrases without those that mostly occur inside one longer phrase."""
    inner = f"""flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), at -> array_join(slice(split(phrase, ' '), at, s), ' '))))"""
    longer = scored.where("size > 2").select("lang", F.expr(f"explode({inner})").alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    part = F.expr(f"coalesce(100 * cast(within AS decimal(19)) >= {covered} * cast(a AS decimal(19)), false)")
    return scored.join(longer, ["lang", "phrase"], "left").where(~part).drop("within")


def mine_phrases(docs: DataFrame, column: str = "text", least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of 2 to ``LONGEST`` words of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that holds them
    together least, and ``n`` all words of the language.
    """
    counts = frequent_phrases(docs, column, least)
    words = counts.where("size = 0").select("lang", "n")
    best = top_rows(whole_phrases(scored_phrases(counts)), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return mine_phrases(documents(spark, data_dir))
