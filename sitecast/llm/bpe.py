"""Byte-level BPE encoding and decoding with recursive queries in each partition.

Every text is split by the vocabulary's pattern. The distinct pieces that a
task has not met before become (word, position, token) rows of an in-process
DuckDB database. A recursive query joins neighbouring tokens with the merge
table and contracts each word's pair of lowest rank, leftmost first, until no
pair can merge. Decoding joins token ids with the vocabulary and concatenates
their bytes in order.

Defined results: a null or empty text has no tokens and decodes to no bytes;
repeated rows are encoded each on their own; extra columns pass through, but
one named like an output column is replaced; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecast.llm.texts import documents, kept_by_worker, with_computed

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Most words of one recursive query, most pieces that a task remembers, and the
# characters of texts encoded together. They bound memory only: every piece is encoded.
WORDS_PER_QUERY = 20_000
PIECES_KEPT = 300_000
CHARS_TOGETHER = 1_000_000

# Two token ids are packed in one number by this factor.
MOST_TOKENS = 65_536

# From this many bytes on, a piece is contracted by LONG_WORDS_SQL.
LONG_WORD = 200

# One round contracts one pair of each word; a word leaves when none can merge.
WORDS_SQL = """
WITH RECURSIVE contraction(word, tokens, live) AS (
    SELECT word, list(token ORDER BY pos), true FROM start GROUP BY word
    UNION ALL
    (
        WITH lowest AS (
            SELECT word, min(score + place) AS score
            FROM (SELECT word, tokens, unnest(range(1, len(tokens))) AS place FROM contraction WHERE live) p
            JOIN merges m ON m.pair = p.tokens[place]::BIGINT * 65536 + p.tokens[place + 1]
            GROUP BY word
        )
        SELECT c.word,
               CASE WHEN score IS NULL THEN tokens
                    ELSE list_concat(list_concat(tokens[1:(score & 65535) - 1], [(score >> 16)::INTEGER]), tokens[(score & 65535) + 2:]) END,
               score IS NOT NULL
        FROM contraction c LEFT JOIN lowest USING (word) WHERE c.live
    )
)
SELECT tokens FROM contraction WHERE NOT live ORDER BY word
"""

# The same for long words, many places a round: the lowest-ranked pair is
# contracted wherever it stands, every second time within a run of overlapping
# places. A pair whose merged token could start a merge of lower rank
# (``steady`` false) is contracted at its leftmost place only, so the order of
# merges stays exact.
LONG_WORDS_SQL = """
WITH RECURSIVE contraction(word, pos, token, live) AS (
    SELECT word, pos, token, true FROM start
    UNION ALL
    SELECT word, pos, CASE WHEN taken THEN merged ELSE token END, lowest IS NOT NULL
    FROM (
        SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS absorbed
        FROM (
            SELECT *, coalesce(merged = lowest, false)
                      AND (place - coalesce(max(CASE WHEN merged IS DISTINCT FROM lowest THEN place END)
                               OVER (PARTITION BY word ORDER BY pos), 0)) % 2 = 1
                      AND (steady OR place = min(CASE WHEN merged = lowest THEN place END) OVER (PARTITION BY word)) AS taken
            FROM (
                SELECT p.word, p.pos, p.token, p.place, m.merged, m.steady, min(m.merged) OVER (PARTITION BY p.word) AS lowest
                FROM (
                    SELECT word, pos, token, row_number() OVER w AS place, lead(token) OVER w AS following
                    FROM contraction WHERE live WINDOW w AS (PARTITION BY word ORDER BY pos)
                ) p LEFT JOIN merges m ON m.first = p.token AND m.second = p.following
            )
        )
    )
    WHERE NOT absorbed
)
SELECT list(token ORDER BY pos) AS tokens FROM contraction WHERE NOT live GROUP BY word ORDER BY word
"""

# The subquery's order is the order in which a single thread concatenates.
DECODE_SQL = """
SELECT text, string_agg(hex, '') AS hex
FROM (SELECT t.text, v.hex FROM tokens t JOIN vocabulary v ON v.token = t.token ORDER BY t.pos) GROUP BY text
"""


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """All pairs of tokens whose joined bytes are a token, with that token's rank."""
    rows = [
        (ranks[token[:cut]], ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    first, second, merged = np.array(rows, np.int64).reshape(-1, 3).T
    lowest = np.full(max(ranks.values()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, first, merged)
    np.minimum.at(lowest, second, merged)
    return pa.table(
        {"first": first, "second": second, "merged": merged, "steady": lowest[merged] >= merged, "pair": first * 65536 + second, "score": merged * 65536}
    )


class BpeCodec:
    """Encoder and decoder of one Python worker, for vocabularies of up to 65,536 tokens.

    ``ranks`` is the content of a rank file: a line of base64 token and id each.
    """

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        if max(self.ranks.values()) >= MOST_TOKENS:
            raise ValueError(f"token ids from {MOST_TOKENS} on are not supported")
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        vocabulary = pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "hex": [t.hex() for t in self.ranks]})
        for name, rows in (("merges", merge_table(self.ranks)), ("vocabulary", vocabulary)):
            self.db.register("incoming", rows)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
            self.db.unregister("incoming")

    def _contract(self, words: list[bytes], sql: str) -> list[bytes]:
        """Token ids of words, as little-endian unsigned 32-bit integers."""
        out = []
        for at in range(0, len(words), WORDS_PER_QUERY):
            part = words[at : at + WORDS_PER_QUERY]
            letters = self.byte_ids[np.frombuffer(b"".join(part), np.uint8)]
            word = np.repeat(np.arange(len(part), dtype=np.int32), [len(w) for w in part])
            self.db.register("start", pa.table({"word": word, "pos": np.arange(len(word), dtype=np.int32), "token": letters}))
            tokens = self.db.sql(sql).to_arrow_table()["tokens"].combine_chunks()
            self.db.unregister("start")
            ends = (tokens.offsets.to_numpy() * 4).tolist()
            packed = tokens.values.to_numpy().astype("<u4").tobytes()
            out += [packed[a:b] for a, b in zip(ends, ends[1:])]
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before."""
        by_sql: dict[str, list[str]] = {WORDS_SQL: [], LONG_WORDS_SQL: []}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                by_sql[WORDS_SQL if len(raw) < LONG_WORD else LONG_WORDS_SQL].append(piece)
        for sql, words in by_sql.items():
            self.known.update(zip(words, self._contract([w.encode() for w in words], sql)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        distinct = set().union(*split)
        if len(self.known) + len(distinct) > PIECES_KEPT:
            self.known = {piece: self.known[piece] for piece in distinct if piece in self.known}
        self._learn([piece for piece in distinct if piece not in self.known])
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """Bytes of each packed list of token ids."""
        token = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        text = np.repeat(np.arange(len(ids), dtype=np.int32), [len(x) // 4 for x in ids])
        self.db.register("tokens", pa.table({"text": text, "pos": np.arange(len(token), dtype=np.int64), "token": token}))
        out = [b""] * len(ids)
        for k, digits in self.db.execute(DECODE_SQL).fetchall():
            out[k] = bytes.fromhex(digits)
        self.db.unregister("tokens")
        return out


def tokenise(docs: DataFrame, ranks_path: str, column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` (packed little-endian unsigned 32-bit token ids) and
    ``decoded`` (the bytes that these ids stand for) to every row."""
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def compute(texts: list[str]) -> list[pa.Array]:
        codec = kept_by_worker(BpeCodec, ranks, pattern)
        ids = codec.encode(texts)
        return [pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.binary())]

    return with_computed(docs, column, T.StructType().add("ids", "binary").add("decoded", "binary"), compute, CHARS_TOGETHER)


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with SHA-256 digests of its token
    ids and of the decoded bytes; the latter equals the digest of the text."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokenise(documents(spark, data_dir).select("doc_id", "text"), path).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
