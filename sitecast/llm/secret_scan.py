"""Secret scans with patterns and character Markov models.

Patterns find assigned secrets, access keys and long hexadecimal strings. What
they match in a sample of the corpus trains a character-pair model of random
strings, ordinary words of the same sample train one of identifiers. Other long
tokens are secrets when the log-likelihood ratio of the two models says so.

Spans are (start, kind, end) in code points, the end exclusive.

Defined results: a null or empty text has no spans; repeated rows give the
same result each; a corpus without pattern matches gives a model that
adds no spans; extra columns pass through, but one named like an output column is
replaced; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.llm.texts import documents, drawn, text_of, with_helper_columns

ASSIGNED = r"(?i:(password|passwd|secret|token|api_?key))[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)"

# Kind, pattern, and the group and least length of what counts as a secret.
PATTERNS = [
    ("assign", ASSIGNED, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
RANDOM = "random"
KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM]

# Long tokens that the models compare, and the log-likelihood ratio (in nats)
# from which one is a secret: the odds against a random string among ordinary
# tokens.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_EVIDENCE = 12.0

# About so many documents train the models.
TRAINING_DOCUMENTS = 20_000
SMOOTHING = 0.5

SPANS = "array<struct<start: int, kind: int, end: int>>"


def spans_of(text: str, pattern: str, kind: int, condition: str) -> Column:
    """Spans of the matches ``m`` of a pattern, leftmost first, that meet a SQL condition.

    Lengths of the matches and of the gaps between them add up to positions.
    """
    return F.expr(f"""
        aggregate(
            arrays_zip(transform(split({text}, r'{pattern}', -1), gap -> length(gap)), regexp_extract_all({text}, r'{pattern}', 0)),
            named_struct('at', 0, 'spans', cast(array() AS {SPANS})),
            (s, x) -> transform(array(x.`1`), m -> named_struct(
                'at', s.at + x.`0` + coalesce(length(m), 0),
                'spans', if(m IS NOT NULL AND {condition},
                    array_append(s.spans, named_struct('start', s.at + x.`0`, 'kind', {kind}, 'end', s.at + x.`0` + length(m))),
                    s.spans)))[0],
            s -> s.spans)
    """)


def pattern_spans(text: str) -> Column:
    """All spans of the patterns, by start and kind."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        # A shortest possible match decides quickly that a text has none.
        hint = {"hex": r"[0-9a-f]{24}", "access": r"AKIA[A-Z0-9]{16}"}.get(KINDS[kind], pattern)
        value = f"length(regexp_extract(m, r'{pattern}', {group})) >= {least}" if group else f"length(m) >= {least}"
        found.append(F.when(F.col(text).rlike(hint), spans_of(text, pattern, kind, value)).otherwise(F.expr(f"cast(array() AS {SPANS})")))
    return F.sort_array(F.concat(*found))


def labelled_samples(docs: DataFrame, rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(value, random) of about ``rows`` documents: values that a pattern matched, and ordinary words."""
    share = min(1.0, rows / max(docs.count(), 1))
    texts = docs.where(drawn(share, "_text")).select("_text")
    matched = F.concat(
        *[F.expr(f"filter(regexp_extract_all(_text, r'{pattern}', {group}), v -> length(v) >= {least})") for _, pattern, group, least in PATTERNS]
    )
    ordinary = F.regexp_extract_all("_text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{6,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    return texts.select(F.explode(matched).alias("value"), F.lit(True).alias("random")).unionAll(
        texts.select(F.explode(ordinary).alias("value"), F.lit(False).alias("random"))
    )


def pair_scores(samples: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """One row with ``scores``: for each pair of ASCII characters (at 128 times
    the first code plus the second) the log ratio of its transition
    probabilities in random strings and in ordinary ones."""
    codes = F.transform(F.split("value", ""), F.ascii)
    pairs = samples.groupBy("value", "random").count().select("random", "count", codes.alias("codes"))
    pairs = pairs.select("random", "count", F.explode(F.expr("transform(sequence(1, greatest(size(codes) - 1, 1)), i -> codes[i - 1] * 128 + codes[i])")).alias("pair"))
    counts = pairs.where("pair IS NOT NULL").groupBy("pair").agg(*[F.sum(F.when(F.col("random") == r, F.col("count")).otherwise(0)).alias(n) for r, n in ((True, "r"), (False, "o"))])
    grid = samples.sparkSession.range(128 * 128).select(F.col("id").cast("int").alias("pair"))
    full = grid.join(counts, "pair", "left").fillna(0, ["r", "o"]).withColumn("first", F.expr("pair div 128"))
    sums = full.groupBy("first").agg(F.sum("r").alias("all_r"), F.sum("o").alias("all_o"))
    chances = [(F.col(n) + smoothing) / (F.col(total) + 128 * smoothing) for n, total in (("r", "all_r"), ("o", "all_o"))]
    ratio = F.log(chances[0] / chances[1])
    return full.join(sums, "first").agg(F.transform(F.array_sort(F.collect_list(F.struct("pair", ratio.alias("score")))), lambda x: x["score"]).alias("scores"))


@with_helper_columns("_text", "_base", "_scores", "_random")
def scan_secrets(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add ``spans``: those of the patterns, and those that the models add elsewhere."""
    docs = docs.drop("spans").withColumn("_text", text_of(column))
    scores = pair_scores(labelled_samples(docs))
    evidence = """transform(array(transform(split(m, ''), c -> ascii(c))), codes ->
        aggregate(sequence(1, size(codes) - 1), 0D, (sum, i) -> sum + _scores[codes[i - 1] * 128 + codes[i]]))[0]"""
    found = docs.withColumns({"_base": pattern_spans("_text"), "_scores": scores.scalar()})
    random = F.when(F.col("_text").rlike(TOKEN), spans_of("_text", TOKEN, KINDS.index(RANDOM), f"{evidence} >= {LEAST_EVIDENCE}D"))
    added = found.withColumn("_random", F.coalesce(random, F.expr(f"cast(array() AS {SPANS})")))
    apart = F.expr("filter(_random, r -> NOT exists(_base, b -> b.start < r.end AND r.start < b.end))")
    return added.withColumn("spans", F.sort_array(F.concat("_base", apart))).drop("_text", "_base", "_scores", "_random")


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and spans of the secrets in every document."""
    scanned = scan_secrets(documents(spark, data_dir).select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {k})) AS long)").alias(f"n_{KINDS[k]}") for k in range(len(PATTERNS))]
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return scanned.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
