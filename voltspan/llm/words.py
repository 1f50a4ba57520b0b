"""Words, word n-grams and their 64-bit hashes for whole Arrow batches of text.

The operators on words and shingles run inside ``mapInArrow``.  Each batch is
handled as one byte buffer: a table says which bytes belong to words and folds
A-Z to a-z, and a polynomial over the bytes of each word gives its hash, so no
Python object is made per word.  Separators are ASCII, which keeps the work on
UTF-8 bytes right for every script.  Texts are never cut: a batch is handled in
slices of whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_PAD = np.uint64(0x5BF03635DCD78F6F)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n, kept for the next batch."""
    name = str(base)
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name]


def byte_codes(separators: bytes) -> np.ndarray:
    """A 64-bit code per byte value; 0 for separators, the same for A-Z and a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


@dataclass
class Words:
    """Word hashes of consecutive documents; those of document i are at first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents with about ``size`` bytes each."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def word_starts(of: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin, given each byte's code; the start of a document ends the word before."""
    inside = of != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(of)]
    starts[begins] = inside[begins]
    return np.flatnonzero(starts)


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    """Hash every maximal run of bytes that have a code, never across two documents."""
    of = codes[data]
    starts = word_starts(of, offsets)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    of *= _power(_BASE, len(data))[:len(data)]
    sums = np.add.reduceat(of, starts)
    return Words(mix(sums * _power(pow(_BASE, -1, 1 << 64), len(data))[starts]), first)


def hash_beginnings(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, size: int) -> Words:
    """Hash the first ``size`` bytes of every word."""
    of = codes[data]
    starts = word_starts(of, offsets)
    total, inside = np.full(len(starts), size, np.uint64), np.ones(len(starts), bool)
    last = np.append(offsets[1:], len(data))[np.searchsorted(offsets, starts, "right") - 1] - 1
    for k in range(size):
        code = of[np.minimum(starts + k, last)]
        inside &= (code != 0) & (starts + k <= last)
        total = total * np.uint64(_BASE) + np.where(inside, code, 0)
    return Words(mix(total), np.searchsorted(starts, offsets))


def word_slices(column: pa.Array, codes: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """(first document, past the last, their words) for each slice of a string column."""
    data, offsets = text_bytes(column)
    for lo, hi in slices(offsets):
        own = offsets[lo:hi + 1]
        yield lo, hi, hash_words(data[own[0]:own[-1]], own - own[0], codes)


def chain(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of equally long columns of hashes; order matters."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = total * np.uint64(0xD6E8FEB86659FD93) + part
    return mix(total)


def shingles(words: Words, k: int) -> Words:
    """Hashes of each k consecutive words; fewer words than k, but not none, make one shingle."""
    n = words.counts
    made = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    out = np.empty(first[-1], np.uint64)
    h = words.hashes
    if len(h) >= k:
        full = chain([h[j:len(h) - k + 1 + j] for j in range(k)])
        keep = np.zeros(len(full), bool)
        long = n >= k
        edge = np.zeros(len(h) + 1, np.int64)
        np.add.at(edge, words.first[:-1][long], 1)
        np.add.at(edge, (words.first[1:] - k + 1)[long], -1)
        keep = np.cumsum(edge)[:len(full)] > 0
        place = np.repeat(long, made)
        out[place] = full[keep]
    short = np.flatnonzero((n > 0) & (n < k))
    if len(short):
        at, end = words.first[short], words.first[short + 1]
        out[first[short]] = chain([np.where(at + j < end, h[np.minimum(at + j, len(h) - 1)], _PAD)
                                   for j in range(k)])
    return Words(out, first)


def distinct_sorted(sets: Words) -> Words:
    """Each document's distinct hashes in ascending order."""
    h = sets.hashes.copy()
    for lo, hi in zip(sets.first[:-1].tolist(), sets.first[1:].tolist()):
        h[lo:hi].sort()
    keep = np.ones(len(h), bool)
    keep[1:] = h[1:] != h[:-1]
    keep[sets.first[:-1][sets.first[:-1] < len(h)]] = True
    at = np.concatenate([[0], np.cumsum(keep)])
    return Words(h[keep], at[sets.first])


def list_column(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An array<long> column with the values of each document."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)),
                                    pa.array(values.view(np.int64)))


__all__ = ["NOT_ALPHANUMERIC", "WHITE_SPACE", "Words", "byte_codes", "chain", "distinct_sorted",
           "hash_beginnings", "hash_words", "list_column", "mix", "shingles", "slices", "text_bytes", "word_slices"]
