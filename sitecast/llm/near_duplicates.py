"""Near duplicates by banded MinHash values and exact verification.

Texts are sets of five-word shingles. Every tree gives each text a key, a hash of
several MinHash values; texts with a common key are candidates. This is fixed
banding in place of an LSH forest: all texts are matched by one number of values,
the largest with which a pair at the similarity threshold is found with the target
probability, not by prefixes of their own lengths. Candidates are then compared by
their whole shingle sets, and linked texts form classes.

Equal texts are one node, so copies cost nothing. A key
that many texts share is split into blocks; every pair of blocks is compared in
its own group, so no task holds all of them and no pair is left out.

Defined results: texts of fewer than five words are one shingle; null and empty
texts have none and are linked to nothing; null ids are allowed, and a class is
named by its smallest id; repeated rows count as links of each other; one text
of each class leads it, also where ids are null or repeat; an empty table gives
no rows; extra columns pass through, but one named like an output column is
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecast.llm.texts import SPACES, broadcast_if_few, documents, text_of, with_computed, with_helper_columns
from sitecast.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
TREE_DEPTH = 8
TARGET_RECALL = 0.999

# Work of one block of texts: its shingles, and this many more for each text.
BLOCK_WORK = 250_000
TEXT_WORK = 250

MULTIPLIERS = np.random.default_rng(8).integers(1, 1 << 62, (TREES, TREE_DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)


def matched_prefix(similarity: float = SIMILARITY, trees: int = TREES, depth: int = TREE_DEPTH, recall: float = TARGET_RECALL) -> int:
    """Most MinHash values in a key with which a pair of this similarity still meets often enough."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles; single spaces part the words."""
    codes: dict[str, int] = {}
    out = []
    for text in texts:
        words = text.split(" ") if text else []
        for word in set(words).difference(codes):
            codes[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
        size = min(SHINGLE_WORDS, len(words))
        rolled = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
        for k in range(size):
            rolled = (rolled ^ hashes[k : len(rolled) + k]) * np.uint64(0x9E3779B97F4A7C15)
            rolled ^= rolled >> np.uint64(29)
        out.append(np.unique(rolled))
    return out


def tree_keys(shingles: list[np.ndarray], prefix: int) -> list[bytes]:
    """For each text one 64-bit hash of the matched prefix in every tree; no bytes for no shingles."""
    filled = [k for k, s in enumerate(shingles) if len(s)]
    out = [b""] * len(shingles)
    if filled:
        together = np.concatenate([shingles[k] for k in filled])
        starts = np.cumsum([0] + [len(shingles[k]) for k in filled[:-1]])
        keys = np.zeros((len(filled), TREES), np.uint64)
        for tree in range(TREES):
            for level in range(prefix):
                mixed = together * MULTIPLIERS[tree, level]
                lowest = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
                keys[:, tree] = (keys[:, tree] ^ lowest) * np.uint64(0x9E3779B97F4A7C15)
        for k, row in zip(filled, keys):
            out[k] = row.tobytes()
    return out


def linked_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Square matrix of the pairs whose sets reach the similarity."""
    sizes = np.array([len(s) for s in sets])
    texts = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    texts, column = texts[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    texts, column = texts[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        present = np.zeros((len(sets), width), np.float32)
        present[texts[a:b], column[a:b] - start] = 1
        common += present @ present.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def smallest_members(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first member of its connected part."""
    first = np.arange(len(linked))
    while True:
        lower = np.minimum(first, np.where(linked, first[None, :], len(first)).min(axis=1))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def dealt_members(nodes: DataFrame) -> DataFrame:
    """(node, tree, key, block, low, high, group): nodes that share a key of a tree, dealt for comparison.

    ``low`` and ``high`` are the blocks compared. Each pair of blocks of a large
    bucket is a group of its own; small buckets share groups of about one block's work.
    """
    keyed = nodes.select("node", "work", F.posexplode(F.expr(f"transform(sequence(0, {TREES - 1}), t -> substring(keys, 8 * t + 1, 8))")).alias("tree", "key"))
    buckets = keyed.groupBy("tree", "key").agg(F.count("*").alias("texts"), F.sum("work").alias("work"), F.sum(F.xxhash64("node").cast("decimal(20)")).alias("members"))
    # Trees with the same members in a bucket need one comparison, in the first.
    buckets = buckets.where("texts > 1").groupBy("texts", "members").agg(F.min(F.struct("tree", "key", "work")).alias("b"))
    buckets = buckets.select("b.tree", "b.key", "b.work", F.ceil(F.col("b.work") / BLOCK_WORK).cast("int").alias("blocks")).checkpoint()
    shared = int((buckets.where("blocks = 1").agg(F.sum("work")).first()[0] or 0) // BLOCK_WORK) + 1

    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    against = F.expr("transform(sequence(0, blocks - 1), other -> named_struct('low', least(block, other), 'high', greatest(block, other)))")
    places = keyed.drop("work").join(buckets, ["tree", "key"]).withColumn("block", block).withColumn("pair", F.explode(against))
    pair = F.xxhash64("tree", "key", "pair.low", "pair.high")
    group = F.when(F.col("blocks") > 1, pair).otherwise(F.pmod(pair, F.lit(shared)))
    return places.select("node", "tree", "key", "block", "pair.low", "pair.high", group.alias("group"))


def verified_links(nodes: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """(node, partner, n_links) from nodes that share a key of a tree.

    A partner is a node of the same class; ``n_links`` counts the rows linked
    to the node by pairs that meet in this tree first.
    """
    members = dealt_members(nodes).join(nodes.select("node", "keys", "copies").join(shingles, "node"), "node")

    def compare(table: pa.Table) -> pa.Table:
        found = []
        rows = table.select(["tree", "key", "low", "high"]).to_pylist()
        together: dict[tuple, list[int]] = {}
        for k, row in enumerate(rows):
            together.setdefault(tuple(row.values()), []).append(k)
        node, packed, keys = (table[name].to_pylist() for name in ("node", "shingles", "keys"))
        blocks, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        for (tree, _, low, high), at in together.items():
            at.sort(key=node.__getitem__)  # the partner is the smallest node
            linked = linked_pairs([np.frombuffer(packed[k], np.uint64) for k in at], similarity)
            if low != high:
                linked &= blocks[at][:, None] != blocks[at][None, :]
            first = smallest_members(linked)
            counted = linked.copy()
            own = np.array([np.frombuffer(keys[k], np.uint64) for k in at])
            for earlier in range(tree):
                counted &= own[:, earlier][:, None] != own[:, earlier][None, :]
            n = counted @ copies[at]
            found += [(node[at[k]], node[at[first[k]]], int(n[k])) for k in np.flatnonzero(linked.any(axis=1))]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"node": pa.array(columns[0], pa.binary()), "partner": pa.array(columns[1], pa.binary()), "n_links": pa.array(columns[2], pa.int64())})

    return members.groupBy("group").applyInArrow(compare, "node binary, partner binary, n_links long")


def connected_parts(edges: DataFrame) -> DataFrame:
    """(node, part): the smallest node that each node of ``edges`` (a, b) is connected to.

    Each round ties all neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones, until every part is a star. The smallest
    neighbours are stored before they are joined, so that Spark can split the
    join of a node that has very many neighbours.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
        smaller = larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionAll(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("part"))
        before = now


@with_helper_columns("_key", "_node", "_leads")
def link_near_duplicates(docs: DataFrame, column: str = "text", id_column: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """Add ``class_id``, ``class_size``, ``n_links`` and ``leads`` to every row.

    ``leads`` marks the row with the class's smallest id, and rows that repeat it.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("class_id", "class_size", "n_links", "leads")
    prefix = matched_prefix(similarity)
    words = F.trim(F.regexp_replace(text_of(column), SPACES, " "))
    node = F.unhex(F.md5(words.cast("binary")))

    def compute(texts: list[str]) -> list[pa.Array]:
        return [pa.array(tree_keys(shingle_sets(texts), prefix), pa.binary())]

    def sets(texts: list[str]) -> list[pa.Array]:
        return [pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())]

    rows = docs.select(F.col(id_column).alias("id"), node.alias("node"), words.alias("text"))
    signed = with_computed(rows, "text", T.StructType().add("keys", "binary"), compute).select("id", "node", "keys", F.size(F.split("text", " ")).alias("words")).checkpoint()
    nodes = signed.where("length(keys) > 0").groupBy("node").agg(
        F.first("keys").alias("keys"), F.count("*").alias("copies"), F.min("id").alias("id"), (F.first("words") + TEXT_WORK).alias("work")
    )
    met = nodes.select("node", F.explode(F.expr(f"transform(sequence(0, {TREES - 1}), t -> xxhash64(t, substring(keys, 8 * t + 1, 8)))")).alias("key"))
    crowded = met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    candidates = nodes.join(met.join(crowded, "key", "left_semi").select("node").distinct(), "node", "left_semi").checkpoint()

    texts = rows.join(broadcast_if_few(candidates.select("node", F.col("id").alias("id_"))), "node").where("id <=> id_").groupBy("node").agg(F.first("text").alias("text"))
    shingles = with_computed(texts, "text", T.StructType().add("shingles", "binary"), sets).select("node", "shingles")
    links = verified_links(candidates, shingles, similarity).groupBy("node", "partner").agg(F.sum("n_links").alias("n_links")).checkpoint()
    parts = connected_parts(links.select(F.col("node").alias("a"), F.col("partner").alias("b")))
    linked = links.groupBy("node").agg(F.sum("n_links").alias("others"))

    classed = nodes.join(parts, "node", "left").join(linked, "node", "left").withColumn("part", F.coalesce("part", "node"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "node")).alias("first")
    named = classed.groupBy("part").agg(first, F.sum("copies").alias("class_size"))
    # Other texts are classes of their own.
    named = classed.join(named.where("class_size > 1"), "part").select(
        F.col("node").alias("_node"),
        F.col("first.id").alias("class_id"),
        "class_size",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("node") == F.col("first.node")).alias("_leads"),
    ).checkpoint()
    return docs.withColumn("_key", node).join(broadcast_if_few(named), F.col("_key") == F.col("_node"), "left").select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col("_node").isNull(), F.col(id_column)).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("_node").isNull() | (F.col("_leads") & F.col(id_column).eqNullSafe(F.col("class_id")))).alias("leads"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return link_near_duplicates(documents(spark, data_dir)).select("doc_id", "class_id", "class_size", "n_links")
