"""Find passages of benchmark items in documents with a Wu-Manber search over words.

Every run of ``window`` consecutive item words is a pattern; an item with fewer
words is one pattern.  Patterns of one length share a shift table on blocks of
two words: it says how far the search may move on when a block ends at the
current word, so most words are never looked at.  Where the shift is zero, the
hash of the whole window selects the patterns to compare word by word.  All
documents of a batch are searched in step, as numpy lanes.

Items are sent to the workers in blocks of bounded size.  However large the
benchmark is, each block is searched over all documents and the hits are merged
per document.

Defined results: a null or empty text has no words and is never contaminated;
items without words match nothing; repeated items count once per distinct id;
items with a null id mark words but are not listed.  Documents are reported one
row per input row if ``doc_id`` is unique, as it should be; rows that share an
id are merged.  Other columns of the tables are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.words import (NOT_ALPHANUMERIC, Words, byte_codes, chain, hash_words,
                                text_bytes, word_slices)

WINDOW = 13
BLOCK_WORDS = 1_000_000
#: End positions that one lane searches at most; long documents take several lanes.
LANE = 512
_HITS = "doc_id long, n_words long, starts array<long>, ends array<long>, items array<string>"


@dataclass
class PatternTable:
    """Patterns of ``length`` words: sorted hashes, their words, their items and the shifts."""

    length: int
    hashes: np.ndarray
    words: np.ndarray
    items: np.ndarray
    shifts: np.ndarray

    @property
    def block(self) -> int:
        return min(2, self.length)


def build_tables(items: Words, window: int = WINDOW) -> list[PatternTable]:
    """One table for each pattern length that the items have."""
    tables, counts = [], items.counts
    lengths = np.minimum(counts, window)
    for m in np.unique(lengths[lengths > 0]).tolist():
        at, owner = [], []
        for i in np.flatnonzero(lengths == m).tolist():
            begin = np.arange(items.first[i], items.first[i + 1] - m + 1)
            at.append(begin)
            owner.append(np.full(len(begin), i))
        at, owner = np.concatenate(at), np.concatenate(owner)
        words = items.hashes[at[:, None] + np.arange(m)]
        hashes = chain(list(words.T))
        order = np.argsort(hashes, kind="stable")
        block = min(2, m)
        size = 1 << max(12, int(4 * len(at) * m).bit_length())
        shifts = np.full(size, m - block + 1, np.int64)
        for end in range(block - 1, m):
            key = chain([words[:, end - block + 1 + j] for j in range(block)]) & np.uint64(size - 1)
            np.minimum.at(shifts, key.astype(np.int64), m - 1 - end)
        tables.append(PatternTable(m, hashes[order], words[order], owner[order], shifts))
    return tables


def search(table: PatternTable, docs: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, first word's place among all words, pattern's row) of each occurrence."""
    m, b, h = table.length, table.block, docs.hashes
    lanes, stops, owners = [], [], []
    for d in np.flatnonzero(docs.counts >= m).tolist():
        ends = np.arange(docs.first[d] + m - 1, docs.first[d + 1], LANE)
        lanes.append(ends)
        stops.append(np.minimum(ends + LANE, docs.first[d + 1]))
        owners.append(np.full(len(ends), d))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    if lanes:
        at, stop, owner = map(np.concatenate, (lanes, stops, owners))
        mask = np.uint64(len(table.shifts) - 1)
        while len(at):
            key = chain([h[at - b + 1 + j] for j in range(b)]) & mask
            shift = table.shifts[key.astype(np.int64)]
            hit = shift == 0
            if hit.any():
                found.append((owner[hit], at[hit] - m + 1))
            at = at + np.maximum(shift, 1)
            live = at < stop
            at, stop, owner = at[live], stop[live], owner[live]
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none
    owner, begin = (np.concatenate(x) for x in zip(*found))
    whole = chain([h[begin + j] for j in range(m)])
    lo = np.searchsorted(table.hashes, whole, "left")
    n = np.searchsorted(table.hashes, whole, "right") - lo
    owner, begin, lo = np.repeat(owner, n), np.repeat(begin, n), np.repeat(lo, n)
    row = lo + np.arange(len(lo)) - np.repeat(np.cumsum(n) - n, n)
    same = (h[begin[:, None] + np.arange(m)] == table.words[row]).all(axis=1)
    return owner[same], begin[same], row[same]


def _hits(words: Words, tables: list[PatternTable]) -> list[tuple[list, list, list]]:
    """For each document the disjoint runs of hit words and the items found."""
    spans = [search(t, words) for t in tables]
    doc = np.concatenate([s[0] for s in spans] or [np.zeros(0, np.int64)])
    begin = np.concatenate([s[1] for s in spans] or [doc])
    end = np.concatenate([s[1] + t.length for s, t in zip(spans, tables)] or [doc])
    item = np.concatenate([t.items[s[2]] for s, t in zip(spans, tables)] or [doc])
    out = [([], [], []) for _ in range(len(words.first) - 1)]
    if not len(doc):
        return out
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, begin, 1)
    np.add.at(depth, end, -1)
    inside = np.cumsum(depth)[:-1] > 0
    for d in np.unique(doc).tolist():
        own = np.diff(np.concatenate([[0], inside[words.first[d]:words.first[d + 1]], [0]]).astype(np.int8))
        out[d] = (np.flatnonzero(own == 1).tolist(), np.flatnonzero(own == -1).tolist(),
                  np.unique(item[doc == d]).tolist())
    return out


def _item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for number, text in benchmark.toLocalIterator():
        block.append((number, text))
        size += len(text) // 2 + 1
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            block_words: int = BLOCK_WORDS) -> DataFrame:
    """Hit words and items per document.

    Returns ``doc_id, n_words, n_hit, item_ids`` (the distinct ids as strings, in order).
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    found = None
    for block in _item_blocks(rows, block_words):
        shared = spark.sparkContext.broadcast(block)

        def run(batches, shared=shared):
            codes = byte_codes(NOT_ALPHANUMERIC)
            names, items = zip(*shared.value)
            tables = build_tables(hash_words(*text_bytes(pa.array(items, pa.string())), codes), window)
            for batch in batches:
                for lo, hi, words in word_slices(batch.column(1), codes):
                    hits = _hits(words, tables)
                    runs = [pa.array([h[k] for h in hits], pa.list_(pa.int64())) for k in range(2)]
                    ids = pa.array([[names[i] for i in h[2] if names[i] is not None] for h in hits],
                                   pa.list_(pa.string()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(lo, hi - lo), pa.array(words.counts), *runs, ids],
                        ["doc_id", "n_words", "starts", "ends", "items"])

        part = texts.mapInArrow(run, _HITS).select(
            "doc_id", "n_words", F.arrays_zip("starts", "ends").alias("runs"), "items")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return find_benchmark_passages(docs, spark.createDataFrame([("", "")], "item_id string, text string"),
                                       window, block_words)
    merged = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("runs", start, lambda a, r: F.struct(
        F.greatest(a["end"], r["ends"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), r["ends"] - F.greatest(a["end"], r["starts"]))).alias("n")))
    return merged.select("doc_id", "n_words", covered["n"].alias("n_hit"), "item_ids")


def is_contaminated() -> F.Column:
    """At least a twentieth of the document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


__all__ = ["find_benchmark_passages", "is_contaminated", "build_tables", "search", "PatternTable"]
