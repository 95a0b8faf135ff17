"""Language-model scores from a weighted backoff automaton.

The states of the automaton are the words of the training texts, and below them
n-grams of characters. An arc leads from a word to the next one with a discounted
probability. A word's failure arc adds its backoff weight and leads to the next
word's share of all words, and that one's to its spelling, so that rare and new
words have probabilities too. In a spelling, a failure arc drops the oldest character.

Counts come from all training texts. Texts are dealt into blocks of bounded size. Each
block sends the arcs that it takes, as fingerprints with counts, to parts of the model
of bounded size too, and each part answers with the counts of the whole corpus in the
same order. So no task and no broadcast ever holds the whole model, and neither words
nor n-grams are ever shuffled as text.

Next to the model's score stands a word-frequency baseline with add-one smoothing.

Defined results: a null or empty text has one token, its end; repeated rows get
equal scores; without training rows every character is as likely as another;
extra columns pass through, but one named like an output column is replaced; an
empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecast.llm.texts import crc_of_id, documents, free_name, text_of
from sitecast.llm.words import BASE, text_fingerprints

ORDER = 4  # characters of the longest n-gram in a spelling
DISCOUNT = 0.75
ALPHABET = 1_114_112  # every code point is possible

# Bytes of text in a block, on average. There are as many parts of the model as blocks.
BLOCK_BYTES = 12_000_000

# A line break is the word that ends a text, and the one before its first word.
END = b"\n"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def read_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in order, each text's last being its end; and where each text starts."""
    split = [text.encode().translate(LOWER).split() + [END] for text in texts]  # bytes are split at ASCII white space
    starts = np.cumsum([0] + [len(words) for words in split[:-1]])
    return pa.array(list(chain.from_iterable(split)), pa.binary()).cast(pa.string()).dictionary_encode(), starts


def count_grams(words: pa.Array, times: np.ndarray) -> tuple[dict[str, int], np.ndarray]:
    """Counts of all n-grams of up to ``ORDER`` characters in words that occur so many
    times, each with a space on either side; and which n-gram is the longest that ends at
    each character and the space after a word, for all words in order."""
    text = " " * (ORDER - 1) + " ".join(words.to_pylist()) + " "
    line = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters = np.unique(line)
    place = np.zeros(int(letters[-1]) + 1, np.int64)
    place[letters] = np.arange(len(letters))
    codes = place[line]
    size = len(codes) - ORDER + 1
    # Each place adds the n-grams that end there, as far as they lie in one word.
    packed = np.zeros(size, np.int64)
    for k in range(ORDER):
        packed = packed * len(letters) + codes[k : k + size]
    packed, ending = np.unique(packed, return_inverse=True)
    counts = np.bincount(ending, np.repeat(times, pc.utf8_length(words).to_numpy() + 1)).astype(np.int64)
    out: dict[str, int] = {}
    whole, gram, digits = np.ones(len(packed), bool), np.zeros(len(packed), np.int64), []
    longest, row = np.zeros(len(packed), np.int64), np.arange(len(packed))
    for k in range(ORDER):
        packed, digit = np.divmod(packed, len(letters))
        gram, digits = gram + digit * len(letters) ** k, [digit, *digits]
        gram, packed, counts, row, digits = gram[whole], packed[whole], counts[whole], row[whole], [d[whole] for d in digits]
        _, first, place = np.unique(gram, return_index=True, return_inverse=True)
        longest[row] = len(out) + place
        found = letters[np.stack([d[first] for d in digits], axis=1)].tobytes().decode("utf-32-le")
        times = np.bincount(place, counts).astype(np.int64).tolist()
        out.update(zip((found[i : i + k + 1] for i in range(0, len(found), k + 1)), times))
        # Longer n-grams have this character inside, where no space may be.
        whole = letters[digits[0]] != ord(" ") if k else np.ones(len(packed), bool)
    return out, longest[ending]


class Arcs:
    """The states of the automaton that some texts pass, and the distinct arcs that leave them.

    The first states are the words, the others the n-grams that a character follows. The first arcs lead
    from a word ``before`` to one ``after`` it, the others are ``grams``: the last character follows the rest.
    ``times`` says how often the texts that are ``trained`` on take each arc.
    """

    def __init__(self, texts: list[str | None], trained: np.ndarray):
        words, self.starts = read_words([text or "" for text in texts])
        self.word, self.words = words.indices.to_numpy().astype(np.int64), words.dictionary
        trained = np.repeat(trained, np.diff(self.starts, append=len(self.word)))
        # The first word follows the last, an end.
        pairs, self.ended = np.unique(np.roll(self.word, 1) * len(self.words) + self.word, return_inverse=True)
        self.before, self.after = np.divmod(pairs, len(self.words))
        self.grams, self.longest = count_grams(self.words, np.bincount(self.word, trained))
        place: dict[str, int] = {}
        left = np.array([place.setdefault(gram[:-1], len(place)) for gram in self.grams], np.int64)
        self.contexts = list(place)
        # Fingerprints of words are even, those of n-grams odd.
        named = text_fingerprints(self.words) >> np.uint64(2) << np.uint64(1)
        states = [named, text_fingerprints(pa.array(self.contexts, pa.string())) >> np.uint64(2) << np.uint64(1) | np.uint64(1)]
        steps = named[self.before] * np.uint64(BASE) + named[self.after]
        steps = (steps ^ (steps >> np.uint64(32))) * np.uint64(BASE)
        self.states = np.concatenate(states).astype(np.int64)
        self.arcs = (np.concatenate([steps, text_fingerprints(pa.array(self.grams, pa.string()))]) >> np.uint64(1)).astype(np.int64)
        self.left = np.concatenate([self.before, left + len(self.words)])
        self.times = np.concatenate([np.bincount(self.ended, trained), np.fromiter(self.grams.values(), np.int64, len(self.grams))]).astype(np.int64)

    def deal(self, parts: int, wide: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which state each entry of the model's parts is for, the part of each entry, the order
        of the arcs and the entry of each; the same for the same texts in any order.

        A state has one entry, in the part that its fingerprint names. The arcs of a ``wide`` one are
        spread over so many parts from there on, and it has an entry in each.
        """
        spread = np.ones(len(self.states), np.int64)
        for place in np.flatnonzero(np.isin(self.states, list(wide))):
            spread[place] = wide[int(self.states[place])]
        first = np.cumsum(spread) - spread
        state = np.repeat(np.arange(len(spread)), spread)
        part = (self.states[state] % parts + np.arange(len(state)) - first[state]) % parts
        entry = first[self.left] + self.arcs % spread[self.left]
        # In the order of their counts, as equal numbers in a row take little space in a shuffle.
        by_part = np.lexsort((self.states[state], np.bincount(self.left, self.times)[state], np.bincount(entry, minlength=len(state)), part))
        rank = np.empty_like(by_part)
        rank[by_part] = np.arange(len(by_part))
        entry = rank[entry]
        order = np.argsort(self.arcs)
        order = order[np.argsort((entry << 8 | np.minimum(self.times, 255))[order], kind="stable")]
        return state[by_part], part[by_part], order, entry[order]


def count_arcs(states: np.ndarray, left: np.ndarray, arcs_each: np.ndarray, arcs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state is left, by how many different arcs, and how often each arc is taken, over all that is listed.

    ``arcs`` has those of the first state, then those of the second, and so on; states and arcs may repeat.
    """
    _, state = np.unique(states, return_inverse=True)
    _, first, arc = np.unique(arcs, return_index=True, return_inverse=True)
    n = np.bincount(arc, times)
    types = np.bincount(np.repeat(state, arcs_each)[first], n > 0, len(states))
    return np.bincount(state, left)[state], types[state], n[arc]


class BackoffAutomaton:
    """Part of the model that a block needs.

    ``grams`` has for each n-gram how often it occurs, ``contexts`` how often a character
    follows an n-gram and how many different ones do; ``tokens`` and ``types`` are the
    numbers of all words and of different ones.
    """

    def __init__(self, grams: dict[str, int], contexts: dict[str, tuple[int, int]], tokens: int, types: int):
        self.tokens, self.spelled_share = tokens, math.log10(DISCOUNT * types / tokens) if tokens else 0.0
        self.failure = {g: math.log10(DISCOUNT * types / total) for g, (total, types) in contexts.items() if total}
        chances = {"": 1 / ALPHABET}
        for gram in sorted((g for g, n in grams.items() if n), key=len):
            total, types = contexts[gram[:-1]]
            chances[gram] = (grams[gram] - DISCOUNT + DISCOUNT * types * chances[gram[1:]]) / total
        self.arcs = {gram: math.log10(chance) for gram, chance in chances.items()}

    def step(self, gram: str) -> float:
        """Log-probability of the last character after the others."""
        total = 0.0
        while (weight := self.arcs.get(gram)) is None:
            total += self.failure.get(gram[:-1], 0.0)
            gram = gram[1:]
        return total + weight

    def spell(self, words: pa.Array, grams: Iterable[str], longest: np.ndarray) -> np.ndarray:
        """Log-probability of each word's characters and the space after it, which end the ``longest`` of the ``grams``."""
        steps = np.array([self.step(gram) for gram in grams])[longest]
        ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1)
        return np.add.reduceat(steps, np.append(0, ends[:-1]))

    def read(self, spelled: np.ndarray, n: np.ndarray, types: np.ndarray, before: np.ndarray, after: np.ndarray, often: np.ndarray) -> np.ndarray:
        """Log-probability of the word ``after`` the one ``before`` it, for pairs that occur so ``often`` in the training texts.

        There each word, ``spelled`` with that log-probability, occurs ``n`` times, with so many ``types`` of words after it.
        """
        spelled = spelled + self.spelled_share
        backoff = np.where(n > 0, DISCOUNT * types / np.maximum(n, 1), 1.0)
        with np.errstate(divide="ignore"):
            share = np.logaddexp(np.log(np.maximum(n - DISCOUNT, 0) / max(self.tokens, 1)), spelled * math.log(10))
            seen = np.log(np.maximum(often - DISCOUNT, 0) / np.maximum(n, 1)[before])
        return np.logaddexp(seen, np.log(backoff)[before] + share[after]) / math.log(10)


def lists(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.astype(np.int64)))


def flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def score_texts(docs: DataFrame, training: Column, column: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``train_tokens`` to every row.

    The model learns from the rows that meet the ``training`` condition.
    """
    new = T.StructType().add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double").add("train_tokens", "long")
    docs = docs.drop(*new.names)
    size = docs.agg(F.sum(F.octet_length(text_of(column)))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64(text_of(column), *[F.col(f"`{c}`") for c, kind in docs.dtypes if kind in ("bigint", "int")]), F.lit(parts))
    dealt_to, trains = free_name(docs, "_block"), free_name(docs, "_trains")
    dealt = docs.withColumns({dealt_to: block, trains: F.coalesce(training, F.lit(False))})

    def arcs_of(texts: pa.Table) -> Arcs:
        return Arcs(texts[column].to_pylist(), texts[trains].to_numpy())

    def wide_states(texts: pa.Table) -> pa.Table:
        found = arcs_of(texts)
        spread = np.bincount(found.left, minlength=len(found.states)) * parts // len(found.left) + 1
        return pa.table({"state": found.states[spread > 1], "spread": spread[spread > 1]})

    def taken_arcs(texts: pa.Table) -> pa.Table:
        found = arcs_of(texts)
        state, part, order, entry = found.deal(parts, wide)
        # Every part gets a row, as each answers with its share of all words.
        bounds = np.searchsorted(part, np.arange(parts + 1))
        arc_bounds = np.searchsorted(entry, bounds)
        columns = {
            "part": np.arange(parts),
            "block": pa.repeat(texts[dealt_to][0], parts),
            "states": lists(bounds, found.states[state]),
            "left": lists(bounds, np.bincount(found.left, found.times)[state]),
            "arcs_each": lists(bounds, np.bincount(entry, minlength=len(state))),
            "arcs": lists(arc_bounds, found.arcs[order]),
            "times": lists(arc_bounds, found.times[order]),
        }
        return pa.table(columns)

    def counted_arcs(key: tuple, sent: pa.Table) -> pa.Table:
        states, *taken = flat(sent, "states", "left", "arcs_each", "arcs", "times")
        total, types, n = count_arcs(states, *taken)
        bounds, arc_bounds = (np.cumsum([0, *pc.list_value_length(sent[name]).to_pylist()]) for name in ("states", "arcs"))
        # A word counts in the part that its fingerprint names, even if it has entries in others.
        own, first = np.unique(states, return_index=True)
        words = total[first][(own % 2 == 0) & (own % parts == key[0].as_py())]
        columns = {
            "part": sent["part"],
            "block": sent["block"],
            "total": lists(bounds, total),
            "types": lists(bounds, types),
            "n": lists(arc_bounds, n),
            "tokens": np.full(len(sent), int(words.sum())),
            "words": np.full(len(sent), np.count_nonzero(words)),
        }
        return pa.table(columns)

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        found, counted = arcs_of(texts), counted.sort_by("part")
        state, _, order, _ = found.deal(parts, wide)
        total, types, n = np.zeros(len(found.states), np.int64), np.zeros(len(found.states), np.int64), np.zeros(len(order), np.int64)
        total[state], some_types, n[order] = flat(counted, "total", "types", "n")
        np.add.at(types, state, some_types)
        tokens, different = (pc.sum(counted[name]).as_py() for name in ("tokens", "words"))
        words, pairs = len(found.words), len(found.before)
        contexts = dict(zip(found.contexts, zip(total[words:].tolist(), types[words:].tolist())))
        model = BackoffAutomaton(dict(zip(found.grams, n[pairs:].tolist())), contexts, tokens, different)
        seen = total[:words]
        by_token = [np.ones(len(found.word), np.int64), seen[found.word] > 0, np.log10((seen + 1) / (tokens + different + 1))[found.word]]
        spelled = model.spell(found.words, found.grams, found.longest)
        by_token.append(model.read(spelled, seen, types[:words], found.before, found.after, n[:pairs])[found.ended])
        out = texts.drop_columns([dealt_to, trains])
        for field, values in zip(new, by_token):
            kind = pa.int64() if field.dataType == T.LongType() else pa.float64()
            out = out.append_column(field.name, pa.array(np.add.reduceat(values.astype(kind.to_pandas_dtype()), found.starts), kind))
        return out.append_column("train_tokens", pa.repeat(pa.scalar(tokens, pa.int64()), len(out)))

    blocks = dealt.groupBy(dealt_to)
    # One block shows which states have so many arcs that one part should not hold them all.
    one = dealt.where(F.col(dealt_to) == 0).groupBy(dealt_to).applyInArrow(wide_states, "state long, spread long")
    wide = dict(map(tuple, one.collect())) if parts > 1 else {}
    lists_of = "states array<long>, left array<long>, arcs_each array<long>, arcs array<long>, times array<long>"
    sent = blocks.applyInArrow(taken_arcs, f"part long, block long, {lists_of}")
    counted = sent.groupBy("part").applyInArrow(counted_arcs, "part long, block long, total array<long>, types array<long>, n array<long>, tokens long, words long")
    return blocks.cogroup(counted.groupBy("block")).applyInArrow(score, T.StructType(docs.schema.fields + new.fields))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document; one in seven, by checksum, is held out of the training."""
    held_out = crc_of_id() % 7 == 2
    docs = documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
