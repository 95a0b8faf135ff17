"""Phrase mining against plain counting of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from sitecast.llm import collocations


def counted(rows, least, top):
    """(lang, rank, phrase, a, l, r, n, score) by the definition, phrase by phrase."""
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        frequent = {phrase: a for phrase, a in seen.items() if len(phrase) > 1 and a >= least}
        within = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for k in range(len(phrase) - size + 1):
                    within[phrase[k : k + size]] = max(within[phrase[k : k + size]], a)
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in within or 100 * within[phrase] < 80 * a:
                score, k = min((2_000_000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(found)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rows = [
        ("en", "New York is big. New  York\tis new, York is not"),
        ("en", "NEW YORK is big; ÄÖ äö new york"),
        ("en", "new york is big " * 3),
        ("de", "new york ist groß und new york"),
        (None, "a b a b a b c d"),
        ("und", "a b a b"),
        ("en", None),
        ("en", ""),
        ("fr", " .,; "),
    ]
    monkeypatch.setattr(collocations, "GROUP_BYTES", 60)  # several groups, so that counts add up across them
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for least, top in ((2, 100), (3, 2)):
        got = collocations.mine_phrases(docs, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == counted(rows, least, top)


def test_full_filter_changes_no_result(spark, monkeypatch):
    rows = [("en", f"w{k % 7} w{k % 5} w{k % 3} w{k}") for k in range(200)]
    monkeypatch.setattr(collocations, "FILTER_BITS", 7)  # too small for the phrases, so that most bits are set
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.mine_phrases(docs, least=5).collect())) == counted(rows, 5, 2000)


def test_empty_table_has_no_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
