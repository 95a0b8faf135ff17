"""Stages of the corpus pipeline on small texts made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from sitecast.llm import exact_dedup, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(120))


@pytest.fixture(scope="module")
def docs(spark):
    first = prose(1)
    near = " ".join(["changed", *first.split()[1:]])
    rows = [(1, first), (2, first.replace(" ", "  ", 3)), (3, near), (4, prose(2)), (5, None), (6, ""), (7, "short")]
    return spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("few", [True, False])
def test_one_document_of_each_group_stays(spark, docs, monkeypatch, few):
    if not few:  # many groups are joined without broadcasting
        for module in (exact_dedup, near_duplicates):
            monkeypatch.setattr(module, "broadcast_if_few", lambda rows: rows)
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {2, 3, 4, 5, 7}  # the longest of the copies; 5 and 6 are both empty
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {1, 4, 5, 6, 7}
