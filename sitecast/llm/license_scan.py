"""License scans as an exact set-similarity join of text blocks and templates.

Blocks are the paragraphs of a text, between blank lines. A block matches a
template when it holds at least ``CONTAINMENT`` of the template's distinct
words. Words are put in one global order, rarest in the corpus first. Then a
matching block must share a word with the template's prefix, hold enough
template words (length filter), and still be able to reach the threshold from
the first shared word on (positional filter). These filters lose no match; what
passes them is compared in full.

Next to the templates, license names are found as phrases of words.

Defined results: a null or empty text has no words and no labels; repeated rows
give the same result each; extra columns pass through, but one named like an
output column is replaced; an empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.llm.texts import documents, text_of, with_helper_columns

CONTAINMENT = 0.8

# Words are runs of digits, letters and all characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# License names and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of public licenses and of the notices that name them.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the Software), to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, NOT_WORD), "")


def template_words(text: str) -> set[str]:
    return set("".join(c.lower() if c.isalnum() else " " for c in text).split())


def rarest_first(docs: DataFrame, words: set[str]) -> list[str]:
    """Template words by the number of rows that hold them; one row per template word."""
    known = F.array(*[F.lit(w) for w in sorted(words)])
    counts = docs.select(F.explode(F.array_intersect(F.transform("_words", F.lower), known)).alias("word")).groupBy("word").count()
    found = {row["word"]: row["count"] for row in counts.collect()}
    return sorted(words, key=lambda w: (found.get(w, 0), w))


def phrase_places(words: str, phrase: str, label: str) -> Column:
    """First word and label of all places where a phrase's words stand in a row."""
    parts = phrase.split()
    same = " AND ".join(f"lower({words}[i + {k}]) = '{part}'" for k, part in enumerate(parts))
    starts = f"filter(sequence(0, greatest(size({words}) - {len(parts)}, 0)), i -> size({words}) >= i + {len(parts)} AND {same})"
    return F.expr(f"transform({starts}, i -> named_struct('word', i, 'label', '{label}'))")


def template_scores(order: list[str], templates: dict[str, str], containment: float) -> Column:
    """(label, containment) of every template that a block of ``_blocks`` matches.

    Blocks are ascending arrays of word ranks.
    """
    place = {word: k for k, word in enumerate(order)}
    found = []
    for label, text in templates.items():
        ranks = sorted(place[w] for w in template_words(text))
        size, least = len(ranks), math.ceil(containment * len(ranks) - 1e-9)
        prefix = ranks[: size - least + 1]
        whole = f"array({', '.join(map(str, ranks))})"
        # Rank of the first shared prefix word; as many words must follow it on both sides.
        first = f"array_min(array_intersect(b, array({', '.join(map(str, prefix))})))"
        score = (
            f"aggregate(_blocks, 0D, (best, b) -> CASE WHEN size(b) < {least} THEN best "
            f"WHEN {first} IS NULL THEN best "
            f"WHEN size(b) - array_position(b, {first}) + 1 < {least} THEN best "
            f"WHEN size(array_intersect(b, {whole})) < {least} THEN best "
            f"ELSE greatest(best, size(array_intersect(b, {whole})) / {size}D) END)"
        )
        found.append(f"named_struct('label', '{label}', 'score', {score})")
    return F.expr(f"filter(array({', '.join(found)}), t -> t.score > 0)")


@with_helper_columns("_words", "_blocks")
def scan_licenses(docs: DataFrame, column: str = "text", templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Add ``n_words``, ``places`` (label and first word of every license name)
    and ``matches`` (label and containment of every matching template)."""
    docs = docs.drop("n_words", "places", "matches")
    with_words = docs.withColumn("_words", words_of(text_of(column)))
    vocabulary = set().union(*map(template_words, templates.values()))
    order = rarest_first(with_words, vocabulary)
    ranked = F.lit(",".join(order))
    fewest = min(math.ceil(containment * len(template_words(t)) - 1e-9) for t in templates.values())
    blocks = F.transform(
        F.split(text_of(column), r"\n[\x20\x09-\x0D]*\n"),
        lambda block: F.array_sort(
            F.transform(F.array_intersect(F.transform(words_of(block), F.lower), F.split(ranked, ",")), lambda w: F.find_in_set(w, ranked) - 1)
        ),
    )
    has_template_words = F.size(F.array_intersect(F.transform("_words", F.lower), F.split(ranked, ","))) >= fewest
    names = "|".join(phrase.replace(" ", NOT_WORD) for phrase in PHRASES)
    places = F.concat(*[phrase_places("_words", phrase, label) for phrase, label in PHRASES.items()])
    none_placed = F.expr("cast(array() AS array<struct<word: int, label: string>>)")
    none_matched = F.expr("cast(array() AS array<struct<label: string, score: double>>)")
    return (
        with_words.withColumn("_blocks", F.when(has_template_words, blocks))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("places", F.when(text_of(column).rlike(f"(?i:{names})"), places).otherwise(none_placed))
        .withColumn("matches", F.when(F.col("_blocks").isNotNull(), template_scores(order, templates, containment)).otherwise(none_matched))
        .drop("_words", "_blocks")
    )


def joined_labels(*arrays: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*arrays))), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, by name and by template."""
    return scan_licenses(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").cast("long").alias("first_word"),
        F.array_max("places.word").cast("long").alias("last_word"),
        joined_labels("places.label").alias("base_labels"),
        joined_labels("places.label", "matches.label").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.score"), F.lit(0.0))).alias("score"),
    )
