"""Score texts with an interpolated modified Kneser-Ney bigram model counted in Spark.

Tasks count the words and word pairs of their documents in sorted arrays and send
them on in blocks, one per shard of the hash range, so a very common word or pair
costs each task one entry.  Shards are merged into sorted hash arrays in the
shared work folder, and the tasks that score map these into memory.  The number
of shards is ``spark.sql.shuffle.partitions``; set it with the size of the corpus.

A text is its words, A-Z in lower case, and one end token.  The end token is also
the context of the first word.  A word that training has not seen gets its share
of the uniform distribution over the vocabulary and one more word.

Defined results: a null or empty text is one end token; without any training text
every probability is that of the uniform distribution; documents that share an id
are scored one by one.  Other columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltspan.llm.key_blocks import BLOCKS, count_blocks, joined, key_blocks, shard_of, sum_by_key
from voltspan.llm.shared_arrays import map_array, save_array
from voltspan.llm.words import WHITE_SPACE, Words, byte_codes, mix, word_slices
from voltspan.session import scratch_path

END = np.uint64(0x2545F4914F6CDD1D)
UNKNOWN = np.int64(-1)


def with_end(words: Words) -> Words:
    """Every document's words and its end token."""
    return Words(np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first)))


@dataclass
class Vocabulary:
    """Word hashes in shards; a word's number is its place among all of them."""

    files: list[tuple[str, str]]
    base: list[int]

    def open(self) -> "Vocabulary":
        self.hashes, self.counts = zip(*[(map_array(h), map_array(n)) for h, n in self.files]) if self.files else ((), ())
        return self

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, training count) of each hash; UNKNOWN and 0 for new words."""
        some, back = np.unique(hashes, return_inverse=True)
        number, count = np.full(len(some), UNKNOWN), np.zeros(len(some), np.int64)
        edges = np.searchsorted(shard_of(some, max(1, len(self.files))), np.arange(len(self.files) + 1))
        for k, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
            if lo < hi and len(self.hashes[k]):
                at = np.minimum(np.searchsorted(self.hashes[k], some[lo:hi]), len(self.hashes[k]) - 1)
                known = self.hashes[k][at] == some[lo:hi]
                number[lo:hi] = np.where(known, at + self.base[k], UNKNOWN)
                count[lo:hi] = np.where(known, self.counts[k][at], 0)
        return number[back], count[back]


def pair_keys(number: np.ndarray, first: np.ndarray, end: np.int64) -> np.ndarray:
    """The numbers of each token's predecessor and of the token, in one value."""
    before = np.empty_like(number)
    before[1:] = number[:-1]
    before[first[:-1]] = end
    return before.astype(np.uint64) << np.uint64(32) | number.astype(np.uint64) & np.uint64(0xFFFFFFFF)


def discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and more, from how many keys have counts 1 to 4."""
    n1, n2, n3, n4 = (float(x) for x in n)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0.0] + [min(max(d, 0.05), k + 0.95) for k, d in enumerate(raw)])


def _few(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


class BigramModel:
    """A trained model: names of its array files and a few totals."""

    def __init__(self, docs: DataFrame):
        """Learn from every text of ``docs``."""
        self.spark = docs.sparkSession
        self.shards = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = scratch_path(self.spark, "language-model")
        texts = docs.select("text")
        self._count_words(texts)
        self._count_pairs(texts)
        self._sum_contexts()

    def _merge(self, blocks: DataFrame) -> list:
        """Add up the blocks of each shard and write its arrays; what returns is one short row a shard."""
        folder = self.folder

        def merge(key, table):
            keys, n = sum_by_key(joined(table["keys"], np.uint64), joined(table["counts"], np.int64))
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "size": [len(keys)],
                             "total": [int(n.sum())], "few": [_few(n)],
                             "keys": [save_array(folder, keys)],
                             "counts": [save_array(folder, n.astype(np.min_scalar_type(n.max())))]})

        return blocks.groupBy("shard").applyInArrow(
            merge, "shard long, size long, total long, few array<long>, keys string, counts string"
        ).orderBy("shard").collect()

    def _count_words(self, texts: DataFrame) -> None:
        shards = self.shards

        def run(batches):
            codes = byte_codes(WHITE_SPACE)
            parts = (with_end(w).hashes for b in batches for _, _, w in word_slices(b.column(0), codes))
            yield from count_blocks(parts, lambda keys: shard_of(keys, shards))

        rows = {r.shard: r for r in self._merge(texts.mapInArrow(run, BLOCKS))}
        self.tokens, self.words = sum(r.total for r in rows.values()), sum(r.size for r in rows.values())
        if self.words >= 1 << 32:
            raise ValueError("more than 2**32 distinct words")
        none = (save_array(self.folder, np.zeros(0, np.uint64)),) * 2
        files = [(rows[k].keys, rows[k].counts) if k in rows else none for k in range(shards)]
        sizes = [rows[k].size if k in rows else 0 for k in range(shards)]
        self.vocabulary = Vocabulary(files, np.concatenate([[0], np.cumsum(sizes)]).tolist())

    def _count_pairs(self, texts: DataFrame) -> None:
        shards, vocabulary = self.shards, self.vocabulary

        def run(batches):
            codes, known = byte_codes(WHITE_SPACE), vocabulary.open()
            end = known.find(np.array([END]))[0][0]
            parts = (pair_keys(known.find(t.hashes)[0], t.first, end) for b in batches
                     for _, _, w in word_slices(b.column(0), codes) for t in [with_end(w)])
            yield from count_blocks(parts, lambda keys: shard_of(mix(keys), shards))

        rows = {r.shard: r for r in self._merge(texts.mapInArrow(run, BLOCKS))}
        self.pairs = [(rows[k].keys, rows[k].counts) if k in rows else None for k in range(shards)]
        self.pair_types = sum(r.size for r in rows.values())
        self.pair_discounts = discounts(np.sum([r.few for r in rows.values()] or [[0] * 4], axis=0))

    def _sum_contexts(self) -> None:
        """For each word: the mass its pairs leave to the lower order, and how many words it follows."""
        base, folder, cut = self.vocabulary.base, self.folder, self.pair_discounts

        def run(batches):
            for batch in batches:
                for keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                    keys, counts = map_array(keys), map_array(counts)
                    before, word = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
                    left, mass = sum_by_key(before, cut[np.minimum(counts, 3).astype(np.int64)])
                    word, follows = np.unique(word, return_counts=True)
                    shard = lambda x: np.searchsorted(base, x, "right") - 1
                    yield key_blocks(left, mass, 2 * shard(left))
                    yield key_blocks(word, follows.astype(np.float64), 2 * shard(word) + 1)

        def merge(key, table):
            k = key[0].as_py()
            keys, values = joined(table["keys"], np.uint64), joined(table["counts"], np.float64)
            out = np.bincount((keys - np.uint64(base[k // 2])).astype(np.int64), values, base[k // 2 + 1] - base[k // 2])
            return pa.table({"shard": pa.array([k], pa.int64()), "few": [_few(out) if k % 2 else [0] * 4],
                             "more": [int((out > 2).sum())], "name": [save_array(folder, out.astype(np.float32))]})

        names = self.spark.createDataFrame([p for p in self.pairs if p], "keys string, counts string")
        rows = names.repartition(max(1, len(self.pairs))).mapInArrow(run, BLOCKS).groupBy("shard").applyInArrow(
            merge, "shard long, few array<long>, more long, name string").collect()
        at = {r.shard: r.name for r in rows}
        self.mass = [at.get(2 * k) for k in range(self.shards)]
        self.follows = [at.get(2 * k + 1) for k in range(self.shards)]
        few = np.sum([r.few for r in rows] or [[0] * 4], axis=0)
        self.word_discounts = discounts(few)
        more = sum(r.more for r in rows if r.shard % 2)
        self.left = float(self.word_discounts[1:] @ [few[0], few[1], more]) / max(1, self.pair_types)
        if not self.pair_types:
            self.left = 1.0

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, n_tokens, n_known, base_score, score`` for every text, in log10."""
        m = {k: v for k, v in vars(self).items() if k != "spark"}

        def run(batches):
            scorer = _Scorer(m)
            codes = byte_codes(WHITE_SPACE)
            for batch in batches:
                for lo, hi, words in word_slices(batch.column(1), codes):
                    tokens = with_end(words)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(lo, hi - lo), *map(pa.array, scorer.score(tokens))],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


class _Scorer:
    """A model's arrays, mapped by one task."""

    def __init__(self, m: dict):
        self.m, self.vocabulary = m, m["vocabulary"].open()
        self.base = np.array(self.vocabulary.base)
        self.mass, self.follows = ([map_array(x) if x else None for x in m[k]] for k in ("mass", "follows"))
        self.pairs = [tuple(map(map_array, p)) if p else None for p in m["pairs"]]
        self.end = self.vocabulary.find(np.array([END]))[0][0]

    def _of_word(self, arrays: list, number: np.ndarray) -> np.ndarray:
        some, back = np.unique(number, return_inverse=True)
        out = np.zeros(len(some))
        edges = np.searchsorted(some, self.base)
        for k, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
            if lo < hi and arrays[k] is not None:
                out[lo:hi] = arrays[k][some[lo:hi] - self.base[k]]
        return out[back]

    def _pair_counts(self, keys: np.ndarray) -> np.ndarray:
        shard = shard_of(mix(keys), len(self.pairs))
        order = np.argsort(shard.astype(np.uint16) if len(self.pairs) < 1 << 16 else shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(len(self.pairs) + 1))
        out = np.zeros(len(keys), np.int64)
        for pair, lo, hi in zip(self.pairs, edges[:-1], edges[1:]):
            if lo < hi and pair is not None:
                own = np.sort(keys[order[lo:hi]])
                place = order[lo:hi][np.argsort(keys[order[lo:hi]], kind="stable")]
                at = np.minimum(np.searchsorted(pair[0], own), len(pair[0]) - 1)
                out[place] = np.where(pair[0][at] == own, pair[1][at], 0)
        return out

    def score(self, tokens: Words) -> tuple[np.ndarray, ...]:
        """(tokens, known tokens, base score, model score) of each document."""
        m, first = self.m, tokens.first
        number, count = self.vocabulary.find(tokens.hashes)
        base = np.log10((count + 1) / (m["tokens"] + m["words"] + 1))
        follows = self._of_word(self.follows, number)
        cut = m["word_discounts"][np.minimum(follows, 3).astype(np.int64)]
        p = np.maximum(follows - cut, 0) / max(1, m["pair_types"]) + m["left"] / (m["words"] + 1)
        before = np.concatenate([[self.end], number[:-1]])
        before[first[:-1]] = self.end
        seen = np.concatenate([[0], count[:-1]])
        seen[first[:-1]] = self.vocabulary.find(np.array([END]))[1][0]
        known = (before != UNKNOWN) & (seen > 0)
        pairs = np.zeros(len(number), np.int64)
        both = known & (number != UNKNOWN)
        keys = before[both].astype(np.uint64) << np.uint64(32) | number[both].astype(np.uint64)
        pairs[both] = self._pair_counts(keys)
        total = np.maximum(seen, 1)
        own = np.maximum(pairs - m["pair_discounts"][np.minimum(pairs, 3)], 0) / total
        p = np.where(known, own + self._of_word(self.mass, before) / total * p, p)
        add = lambda x: np.add.reduceat(x, first[:-1]) if len(first) > 1 else x[:0]
        return tokens.counts, add((count > 0).astype(np.int64)), add(base), add(np.log10(p))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in seven is not learned from; its id decides."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


__all__ = ["BigramModel", "Vocabulary", "discounts", "is_held_out", "sum_by_key", "with_end"]
