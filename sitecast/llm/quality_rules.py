"""Quality rules as a short-circuit cascade.

Each rule's share of rejected rows and its running time are measured on a
sample. The rules then run in the order of rejections per second, and a row that
one rejects is not shown to the later, dearer ones. The order changes the
work, never the verdict.

Defined results: a null or empty text has no words and fails; repeated rows get
the same verdict each; extra columns pass through, but one named like an output
column is replaced; an empty table gives no rows.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.llm.texts import SPACES, documents, drawn, text_of, with_helper_columns
from sitecast.session import shared_dir

# About so many rows are sampled to order the rules.
SAMPLE_ROWS = 2_000

# SQL conditions that reject a row of ``measured_texts``.
RULES = {
    "many symbols": "n_symbols > 0.3 * n_words",
    "repeated lines": "n_dup_lines > 0.5 * size(split(_text, '\\n'))",
    "word length": "word_chars > 25 * n_words OR word_chars < 2 * n_words",
    "few letters": "length(regexp_replace(_text, r'\\P{L}+', '')) < 0.5 * word_chars",
}

# Words in 5-word windows that occur more than once. Windows are sorted by
# hash, so equal ones are neighbours; sorted again by place, each adds the
# words that the one before does not cover.
REPEATED_WORDS_SQL = """
aggregate(
    transform(
        array(sort_array(transform(sequence(0, size(_words) - 5),
            i -> named_struct('hash', xxhash64(_words[i], _words[i + 1], _words[i + 2], _words[i + 3], _words[i + 4]), 'place', i)))),
        w -> sort_array(transform(
            filter(w, (x, k) -> x.hash = get(w, k - 1).hash OR x.hash = get(w, k + 1).hash), x -> x.place)))[0],
    named_struct('last', -5, 'words', 0),
    (s, place) -> named_struct('last', place, 'words', s.words + least(5, place - s.last)),
    s -> s.words)
"""


def measured_texts(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = text_of(column)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumns({"_text": text, "_words": F.array_remove(F.split(text, SPACES), ""), "_lines": lines})
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.regexp_replace("_text", SPACES, "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.when(F.size("_words") > 5, F.expr(REPEATED_WORDS_SQL)).otherwise(0).cast("long"),
            }
        )
        .drop("_words", "_lines")
    )


def ordered_rules(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Names of the rules by falling number of rejections per second."""

    def seconds(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - began, rejected

    idle = min(seconds("false")[0] for _ in range(2))
    measured = {name: seconds(condition) for name, condition in rules.items()}
    return sorted(rules, key=lambda name: -measured[name][1] / max(measured[name][0] - idle, 1e-3))


@with_helper_columns("_text", "_words", "_lines")
def apply_rules(docs: DataFrame, rules: Mapping[str, str] = RULES, column: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add the measures of ``measured_texts`` and ``accepted``, false if a rule rejects the row."""
    shared_dir(docs.sparkSession)
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "accepted")
    share = min(1.0, sample_rows / max(docs.count(), 1))
    verdict = F.lit(True)
    for name in reversed(ordered_rules(measured_texts(docs.where(drawn(share, text_of(column))), column).checkpoint(), rules)):
        verdict = F.when(F.expr(rules[name]), False).otherwise(verdict)
    return measured_texts(docs, column).withColumn("accepted", verdict).drop("_text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return apply_rules(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept")
    )
