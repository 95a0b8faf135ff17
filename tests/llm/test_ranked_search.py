"""Ranked search against scores of every text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sitecast.llm import ranked_search
from sitecast.session import new_run_dir


def scored(rows, queries, top):
    """(query, rank, id, score) from the scores of all texts."""
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))

    texts = [(id_, Counter(words(text))) for id_, text in rows]
    count, total = sum(1 for _, w in texts if w), sum(w.total() for _, w in texts)
    holding = Counter(word for _, w in texts for word in w)
    found = []
    for number, query in enumerate(queries):
        asked, ranked = words(query), []
        for id_, held in texts:
            damping = 75 + 25 * held.total() * count // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * damping)) for t in asked if t in held
            )
            if score:
                ranked.append((-score, id_))
        found += [(number, rank, id_, -score) for rank, (score, id_) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("top", [1, 4])
def test_results_equal_scores_of_all_texts(spark, monkeypatch, top):
    draw = random.Random(3)
    vocabulary = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(600)]
    rows = [(k, " ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 30, 400])))) for k in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "--- ..."), (1003, rows[5][1]), (1004, "Straße STRASSE Ärger w1-w2_w3")]
    queries = [" ".join(draw.choices(vocabulary, k=12)) for _ in range(12)] + [None, "", "nowhere", "W1 w1 w1", "strasse ärger Ärger"]
    monkeypatch.setattr(ranked_search, "BLOCK_TEXTS", 40)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 5)
    monkeypatch.setattr(ranked_search, "FIRST", 2)
    docs, path = spark.createDataFrame(rows, "doc_id long, text string").repartition(3), new_run_dir(spark, "signatures")
    ranked_search.build_index(docs, path)
    got = ranked_search.search(docs, spark.read.parquet(path), queries, top)
    assert sorted(map(tuple, got.collect())) == scored(rows, queries, top)


def test_bounds_exclude_most_texts(spark):
    rows = [(k, " ".join(f"w{(k * 31 + j * j) % 5000}" for j in range(60))) for k in range(2000)]
    docs, path = spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "signatures")
    ranked_search.build_index(docs, path)
    index, text = spark.read.parquet(path), rows[7][1]
    best = ranked_search.search(docs, index, [text], 1).first()
    assert best.id == 7
    left = ranked_search.bounded_texts(index, ranked_search.Queries([text], index), [best.score]).count()
    assert 1 <= left < 100


def test_empty_table_finds_nothing(spark):
    docs, path = spark.createDataFrame([], "doc_id long, text string"), new_run_dir(spark, "signatures")
    ranked_search.build_index(docs, path)
    assert ranked_search.search(docs, spark.read.parquet(path), ["a word"]).count() == 0
