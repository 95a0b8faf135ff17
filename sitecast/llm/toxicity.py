"""Toxicity by class-conditional Kneser-Ney models.

Two models spell words character by character, one learned from toxic texts and
one from ordinary texts. Contexts of two characters and more are counted by class; below
them both models back off to shared continuation counts, so a rare expression
differs between them only where the classes do. A text's
evidence is the length-normalised difference of the two log-likelihoods in its most
toxic passage; held-back labelled texts turn it into a probability.

Defined results: a null or empty text has no evidence and gets the score of
evidence 0; rows with a null label do not train; a label table that names a text
twice counts it as toxic if one row does; without labels every score is under
0.5; repeated rows get equal scores; extra columns pass through, but one named like an output
column is replaced; an empty table gives no rows.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecast.llm.texts import crc_of_id, documents, drawn, kept_by_worker, text_of, with_computed

# Labelled texts that train the models, at most about so many.
TRAINING_TEXTS = 10_000

ORDER = 5  # characters of the longest n-gram
DISCOUNT = 0.75
PASSAGE_WORDS = 25
ALPHABET = 5_000  # characters that the lowest order takes as equally likely

# Most words whose evidence a task remembers; it bounds memory only.
WORDS_KEPT = 300_000

WORD = r"[\p{L}\p{N}]+"


class ToxicityModel:
    """Both language models. ``grams`` maps an n-gram of characters to its
    counts in ordinary and in toxic texts; ^ and $ mark a word's ends."""

    def __init__(self, grams: dict[str, tuple[int, int]]):
        self.counts = grams
        self.totals: dict[str, list[float]] = {}  # by context: tokens and types of each class
        self.continuations: dict[str, int] = {}  # by n-gram: different characters before it
        self.follows: dict[str, list[int]] = {}  # by context: sum and types of continuations
        for gram, counts in grams.items():
            context = self.totals.setdefault(gram[:-1], [0, 0, 0, 0])
            for k, n in enumerate(counts):
                context[k] += n
                context[2 + k] += n > 0
            if len(gram) > 1:
                self.continuations[gram[1:]] = self.continuations.get(gram[1:], 0) + 1
        for gram, n in self.continuations.items():
            follow = self.follows.setdefault(gram[:-1], [0, 0])
            follow[0] += n
            follow[1] += 1
        self.ratios: dict[str, float] = {}  # by n-gram, as many as the texts hold
        self.words: dict[str, float] = {}
        self.split = regex.compile(WORD).findall

    def _shared(self, gram: str) -> float:
        """Probability of the last character by continuation counts of both classes."""
        if not gram:
            return 1 / ALPHABET
        total, types = self.follows.get(gram[:-1], (0, 0))
        if not total:
            return self._shared(gram[1:])
        return (max(self.continuations.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * types * self._shared(gram[1:])) / total

    def _chance(self, gram: str, toxic: int) -> float:
        """Probability of the last character after the ones before it, in one class."""
        if len(gram) < 2:
            return self._shared(gram)
        context = self.totals.get(gram[:-1])
        if not context or not context[toxic]:
            return self._chance(gram[1:], toxic)
        seen = max(self.counts.get(gram, (0, 0))[toxic] - DISCOUNT, 0)
        return (seen + DISCOUNT * context[2 + toxic] * self._chance(gram[1:], toxic)) / context[toxic]

    def word_evidence(self, word: str) -> float:
        spelled = f"^{word}$"
        grams = [spelled[max(0, k - ORDER) : k] for k in range(2, len(spelled) + 1)]
        for gram in grams:
            if gram not in self.ratios:
                self.ratios[gram] = math.log(self._chance(gram, 1) / self._chance(gram, 0))
        return sum(map(self.ratios.__getitem__, grams))

    def evidence(self, text: str) -> float:
        """Highest mean log-likelihood ratio a word of any ``PASSAGE_WORDS`` consecutive words."""
        words = self.split(text.lower())
        if not words:
            return 0.0
        known = self.words
        if len(known) > WORDS_KEPT:
            known.clear()
            self.ratios.clear()
        for word in set(words).difference(known):
            known[word] = self.word_evidence(word)
        sums = np.cumsum([0.0, *map(known.__getitem__, words)])
        size = min(PASSAGE_WORDS, len(words))
        return float((sums[size:] - sums[:-size]).max() / size)


def model_of(packed: bytes) -> ToxicityModel:
    return ToxicityModel(pickle.loads(packed))


def character_grams(texts: DataFrame) -> DataFrame:
    """(gram, ordinary, toxic): counts of character n-grams within words of labelled ``text``."""
    words = texts.select("toxic", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word")).groupBy("toxic", "word").count()
    spelled = words.select("toxic", "count", F.concat(F.lit("^"), "word", F.lit("$")).alias("word"))
    pieces = F.expr(
        f"flatten(transform(sequence(2, length(word)), i -> transform(sequence(1, least(i, {ORDER})), k -> substring(word, i - k + 1, k))))"
    )
    by_class = [F.sum(F.when(F.col("toxic") == k, F.col("count")).otherwise(0)).alias(name) for k, name in enumerate(("ordinary", "toxic_count"))]
    return spelled.select("toxic", "count", F.explode(pieces).alias("gram")).groupBy("gram").agg(*by_class)


def fitted_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through labelled evidence.

    One ordinary point below and one toxic point above all usual values keep
    the curve rising when few texts are labelled.
    """
    x, y = np.append(evidence, [-1.0, 3.0]), np.append(toxic, [0.0, 1.0])
    design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-3 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, column: str = "text", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Add ``score`` (0 to 1) to every row of ``docs``.

    ``labels`` (doc_id, toxic) names the texts to learn from. A hash of the id
    draws about ``training_texts`` of them; a quarter of these are held back to
    fit the probabilities.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    share = min(1.0, training_texts / max(labels.count(), 1))
    known = known.where(drawn(share, "doc_id"))
    # At most about training_texts rows.
    texts = docs.select("doc_id", text_of(column).alias("text")).join(F.broadcast(known), "doc_id")
    texts = texts.withColumn("held_back", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0).checkpoint()

    grams = character_grams(texts.where("NOT held_back"))
    packed = pickle.dumps({gram: (ordinary, toxic) for gram, ordinary, toxic in grams.collect()})
    evidence = T.StructType().add("score", "double")
    judged = with_computed(texts.where("held_back"), "text", evidence, lambda t: [pa.array(map(kept_by_worker(model_of, packed).evidence, t), pa.float64())])
    pairs = np.array(judged.select("score", "toxic").collect(), float).reshape(-1, 2)
    slope, intercept = fitted_curve(pairs[:, 0], pairs[:, 1])

    scored = with_computed(docs, column, evidence, lambda t: [pa.array(map(kept_by_worker(model_of, packed).evidence, t), pa.float64())])
    return scored.withColumn("score", 1 / (1 + F.exp(-(slope * F.col("score") + intercept))))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels except those of every fifth document by checksum, which test the model."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(crc_of_id() % 5 != 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = score_toxicity(documents(spark, data_dir).select("doc_id", "text"), training_labels(spark, data_dir))
    return scored.select("doc_id", (crc_of_id() % 5 == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
