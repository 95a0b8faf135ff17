"""Mixing sources to target weights by iterative proportional fitting.

The tokens of every (source, language, topic) cell are summed. Raking then
scales the cells' weights, one margin after the other, until the tokens of
each source, each language and each topic have their target shares. A
document is kept with a probability that follows its cell's calibrated weight;
the draw is a hash of the document, so a repeated run keeps the same ones.

Rare cells do not set the sampling rate. Evening lifts a small category no more
than one of ``SMALL`` times the largest, and weights are bounded: the cells above
the bound hold less than ``TAIL`` of the mixture. They are trimmed to it and kept
whole, and the others are raked again.

Targets can conflict, as where a source occurs in one language only and the two
have different targets. Raking then ends with the topics at their targets, languages
nearer to theirs than sources; categories that miss a target are logged as warnings.

Defined results: null sources, languages and topics are categories of their
own; empty texts have no tokens, count for no margin and keep their cell's
probability; equal rows share one draw; an empty table gives no rows; an input
column named like an output column is replaced.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.llm.texts import SPACES, broadcast_if_few, documents, text_of, with_helper_columns
from sitecast.session import shared_dir

# Without given shares, a margin's target is its natural share to this power,
# which lifts small categories and damps large ones; 1 keeps the share.
EVENNESS = {"source": 0.9, "lang": 0.9, "topic": 1.0}
# A category below this part of its margin's largest is lifted like one of that size.
SMALL = 0.05
# Cells of the highest weights with less than this share of the mixture are trimmed.
TAIL = 0.01
# Raking ends when no margin is further than this from its target.
TOLERANCE = 0.005
MAX_SWEEPS = 50
# Missed targets that are logged one by one, the largest first.
LOGGED = 20

log = logging.getLogger(__name__)


def content_topic(text: Column) -> Column:
    """A coarse topic by the kind of content, for tables without topic labels."""
    return (
        F.when(text.rlike(r"(?i)licen[sc]ed under|copyright"), "notices")
        .when(text.rlike(r"\S \| \S+ \| \S"), "tables")
        .when(text.rlike(r"[#*$%&<>]{3}"), "markup")
        .when(F.length(text) < 400, "notes")
        .otherwise("prose")
    )


def target_shares(cells: DataFrame, margin: str, shares: Mapping[str, float] | None, evenness: float) -> DataFrame:
    """Target share of each category of ``margin`` that occurs, summing to 1.

    Categories missing in ``shares`` keep their natural share.
    """
    natural = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    total = natural.agg(F.sum("tokens")).scalar()
    if shares is None:
        lifted_as = F.greatest(F.col("tokens"), SMALL * natural.agg(F.max("tokens")).scalar())
        wanted = F.col("tokens") / total * F.pow(lifted_as / total, evenness - 1)
    else:
        given = F.lit(None).cast("double")
        for name, share in shares.items():
            given = F.when(F.col(margin) == name, F.lit(float(share))).otherwise(given)
        wanted = F.coalesce(given, F.col("tokens") / total)
    found = natural.select(F.col(margin).alias("category"), wanted.alias("wanted"))
    return found.select("category", (F.col("wanted") / found.agg(F.sum("wanted")).scalar()).alias("share"))


def raked_weights(cells: DataFrame, targets: Mapping[str, DataFrame], bound: float = math.inf) -> DataFrame:
    """Cells with ``weight`` raked from its given values: the factor of at most ``bound`` on their tokens that meets all targets."""
    total = cells.agg(F.sum("tokens")).first()[0]
    raked = cells.withColumn("weight", F.least("weight", F.lit(bound)))
    for _ in range(MAX_SWEEPS):
        raked = raked.withColumn("error", F.lit(0.0)).withColumn("before", F.col("weight"))
        for margin, target in targets.items():
            held = raked.groupBy(F.col(margin).alias("category")).agg((F.sum(F.col("tokens") * F.col("weight")) / total).alias("held"))
            factors = held.join(target, held["category"].eqNullSafe(target["category"])).select(
                held["category"], (F.col("share") / F.col("held")).alias("factor")
            )
            raked = raked.join(factors, raked[margin].eqNullSafe(factors["category"])).select(
                *[c for c in cells.columns if c != "weight"],
                F.least(F.col("weight") * F.col("factor"), F.lit(bound)).alias("weight"),
                F.greatest("error", F.abs(F.col("factor") - 1)).alias("error"),
                "before",
            ).checkpoint()  # once read twice, the plan of each margin would double that of the next
        error, change = raked.agg(F.max("error"), F.max(F.abs(F.col("weight") - F.col("before")) / F.col("before"))).first()
        # Where targets conflict, weights come to rest though errors remain.
        if (error or 0) <= TOLERANCE or change <= TOLERANCE / MAX_SWEEPS:
            break
    return raked.drop("error", "before")


def weight_bound(weights: DataFrame) -> float:
    """The highest weight that cells with ``TAIL`` of the mixture reach; 1, the mean weight, at least."""
    step = F.ceil(F.log("weight") / math.log1p(TOLERANCE)).alias("step")
    steps = weights.groupBy(step).agg(F.sum(F.col("tokens") * F.col("weight")).alias("held"), F.max("weight").alias("weight"))
    found = steps.orderBy(F.desc("step")).collect()
    left = TAIL * sum(row.held for row in found)
    for row in found:
        left -= row.held
        if left <= 0:
            return max(1.0, row.weight)
    return 1.0


def missed_targets(weights: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """(margin, category, share, held): categories whose share of the mixture is not their target."""
    total = weights.agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0]
    missed = None
    for margin, target in targets.items():
        held = weights.groupBy(F.col(margin).alias("_category")).agg((F.sum(F.col("tokens") * F.col("weight")) / total).alias("held"))
        found = held.join(target, F.col("_category").eqNullSafe(F.col("category"))).where(F.abs(F.col("held") - F.col("share")) > TOLERANCE * F.col("share"))
        found = found.select(F.lit(margin).alias("margin"), F.col("category").cast("string"), "share", "held")
        missed = found if missed is None else missed.unionAll(found)
    return missed


@with_helper_columns("_source", "_lang", "_topic", "_chance")
def mix_sources(docs: DataFrame, shares: Mapping[str, Mapping[str, float]] | None = None, evenness: Mapping[str, float] = EVENNESS) -> DataFrame:
    """Add ``topic`` (if missing), ``n_tokens``, ``probability`` and ``sampled`` to every row.

    ``shares`` maps ``source``, ``lang`` or ``topic`` to the target share of
    each category; margins left out are evened by their power in ``evenness``.
    """
    shared_dir(docs.sparkSession)
    margins = ["source", "lang", "topic"]
    docs = docs.drop("n_tokens", "probability", "sampled")
    if "topic" not in docs.columns:
        docs = docs.withColumn("topic", content_topic(text_of()))
    words = F.size(F.array_remove(F.split(text_of(), SPACES), ""))
    docs = docs.withColumn("n_tokens", words.cast("long"))
    cells = docs.where("n_tokens > 0").groupBy(margins).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    targets = {m: target_shares(cells, m, (shares or {}).get(m), evenness.get(m, 1.0)).checkpoint() for m in margins}
    weights = raked_weights(cells.withColumn("weight", F.lit(1.0)), targets)
    bound = weight_bound(weights)
    if weights.where(F.col("weight") > bound).count():
        weights = raked_weights(weights, targets, bound)
    missed = missed_targets(weights, targets).orderBy(F.desc(F.abs(F.col("held") - F.col("share")))).limit(LOGGED).collect()
    for row in missed:
        log.warning("%s %r has %.4g of the tokens, not its target of %.4g", row.margin, row.category, row.held, row.share)
    chances = broadcast_if_few(weights.select(*[F.col(m).alias(f"_{m}") for m in margins], (F.col("weight") / bound).alias("_chance")))
    same_cell = [docs[m].eqNullSafe(chances[f"_{m}"]) for m in margins]
    draw = F.pmod(F.xxhash64("doc_id", text_of()), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        docs.join(chances, same_cell, "left")
        .withColumn("probability", F.coalesce("_chance", F.lit(1.0)))
        .withColumn("sampled", draw < F.col("probability"))
        .select(*docs.columns, "probability", "sampled")
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and decision of every document."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")
