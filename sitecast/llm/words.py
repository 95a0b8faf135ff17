"""Words of many texts at a time as numbers, and fingerprints of any span of them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Base of the polynomials and its inverse modulo 2**64, and the value of each byte.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256).astype(np.uint64)


@lru_cache(maxsize=8)
def powers(base: int, size: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64."""
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def span_fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each ``values[start:end]``, the same wherever the span stands."""
    size = 1 << max(len(values), 1).bit_length()
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(INVERSE, size)[: len(values)], out=prefix[1:])
    found = (prefix[ends] - prefix[starts]) * powers(BASE, size)[starts]
    return (found ^ (found >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def text_fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprint of each string."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return span_fingerprints(BYTE_VALUES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)], bounds[:-1], bounds[1:])


def groups_by_bytes(texts: pa.Array, size: int, rows: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes and ``rows`` rows at most, one text at least."""
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    place = np.stack([total // size, np.arange(len(texts)) // rows])
    cuts = np.flatnonzero(np.diff(place).any(axis=0)) + 1
    return zip([0, *cuts], [*cuts, len(texts)]) if len(texts) else iter(())


class Words:
    """The words of some texts in order, A-Z lower-cased.

    ``kind`` says of each byte whether it belongs to a word (0), parts words (1) or
    ends a piece (2). Word k is ``known[ids[k]]`` and stands in text ``text[k]``.
    """

    def __init__(self, texts: pa.Array, kind: np.ndarray):
        # A line feed between texts belongs to no word and ends a piece.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b"\n")[0]
        raw = np.frombuffer(joined.as_buffer(), np.uint8)
        kinds = kind[raw]
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = kinds == 0
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = LOWER[raw[inside[1:-1].view(bool)]]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        self.ids, self.known = words.indices.to_numpy(), words.dictionary
        self.piece = np.cumsum(kinds == 2, dtype=np.int32)[starts]
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        self.text = np.searchsorted(np.cumsum(lengths + 1), starts, side="right")

    def phrases(self, size: int) -> np.ndarray:
        """Starts of all phrases of ``size`` words, none across pieces."""
        return np.flatnonzero(self.piece[: max(len(self.piece) - size + 1, 0)] == self.piece[size - 1 :])
