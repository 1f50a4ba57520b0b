"""Drop lines that many documents share; documents can be added and taken back.

The index is a table with the number of documents that hold each line.  Lines
held by at least ``min_documents`` are common.  Their fingerprints are kept in
cuckoo filters, one per shard of the hash range, which the tasks map into memory
from the shared work folder: while a task reads documents it looks up only the
lines that a filter knows among those whose exact count is high enough.  Unlike a
Bloom filter, a cuckoo filter can forget a line, so taking documents out of the
index undoes exactly what adding them did.

A line's key is its text without white space at both ends, A-Z in lower case.

Defined results: a null or empty text is one empty line; empty lines are never
common; a line counts once per document however often it is repeated there.
Adding a document twice counts it twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from voltspan.llm.key_set import KeySet, key_shard
from voltspan.llm.shared_arrays import map_array, save_array
from voltspan.llm.words import WHITE_SPACE, byte_codes, mix, slices, text_bytes
from voltspan.session import materialize, scratch_path

MIN_DOCUMENTS = 10
SLOTS, MOST_MOVES = 4, 500
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class CuckooFilter:
    """Fingerprints of 64-bit keys in buckets of four; supports insertion, deletion and lookup."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, n: int) -> "CuckooFilter":
        """An empty filter that is at most about 80 % full with n keys."""
        return cls(np.zeros((1 << max(2, int(n / (0.8 * SLOTS))).bit_length(), SLOTS), np.uint16))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprint, first bucket, second bucket) of each key."""
        mark = (keys & np.uint64(0xFFFF)).astype(np.uint16)
        mark[mark == 0] = 1
        last = len(self.table) - 1
        one = (mix(keys) & np.uint64(last)).astype(np.int64)
        return mark, one, one ^ self._step(mark)

    def _step(self, mark: np.ndarray) -> np.ndarray:
        return (mix(np.asarray(mark).astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, one, two = self.places(keys)
        return (self.table[one] == mark[:, None]).any(axis=1) | (self.table[two] == mark[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """False if the filter is too full; it must then be built anew."""
        for mark, one, two in zip(*(x.tolist() for x in self.places(keys))):
            for turn in range(MOST_MOVES):
                bucket = self.table[one]
                free = np.flatnonzero(bucket == 0)
                if not len(free) and turn == 0:
                    one, bucket = two, self.table[two]
                    free = np.flatnonzero(bucket == 0)
                if len(free):
                    bucket[free[0]] = mark
                    break
                slot = (turn + mark) % SLOTS  # this one moves to its other bucket
                mark, bucket[slot] = int(bucket[slot]), mark
                one ^= int(self._step(np.array([mark]))[0])
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Forget keys that were inserted."""
        for mark, one, two in zip(*(x.tolist() for x in self.places(keys))):
            for bucket in (self.table[one], self.table[two]):
                if len(at := np.flatnonzero(bucket == mark)):
                    bucket[at[0]] = 0
                    break


def line_keys(column: pa.Array):
    """(first document, past the last, line keys, each document's first line); 0 is an empty line."""
    visible = byte_codes(WHITE_SPACE)
    codes = mix(np.arange(1, 257, dtype=np.uint64))[_FOLD]
    data, offsets = text_bytes(column)
    for lo, hi in slices(offsets):
        own, part = offsets[lo:hi + 1] - offsets[lo], data[offsets[lo]:offsets[hi]]
        breaks = np.flatnonzero(part == 10)
        # A line ends at each line break and at the end of its document.
        ends = np.concatenate([breaks, own[1:]])
        doc = np.concatenate([np.searchsorted(own, breaks, "right") - 1, np.arange(hi - lo)])
        order = np.lexsort((ends, doc))
        ends, doc = ends[order], doc[order]
        starts = np.concatenate([[0], ends[:-1] + 1])
        first = np.searchsorted(doc, np.arange(hi - lo + 1))
        starts[first[:-1]] = own[:-1]
        seen = np.flatnonzero(visible[part] != 0)
        a, b = np.searchsorted(seen, starts), np.searchsorted(seen, ends)
        keys = np.zeros(len(ends), np.uint64)
        full = np.flatnonzero(b > a)
        begin, end = seen[a[full]], seen[b[full] - 1] + 1
        power = np.full(len(part) + 1, 0x9E3779B97F4A7C15, np.uint64)
        power[0] = 1
        power = np.multiply.accumulate(power)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[part] * power[:-1], dtype=np.uint64)])
        # Scaling by the powers that are left makes equal lines equal wherever they stand.
        scaled = (total[end] - total[begin]) * power[len(part) - begin]
        keys[full] = np.maximum(mix(scaled * np.uint64(pow(0x9E3779B97F4A7C15, -len(part), 1 << 64))), np.uint64(1))
        yield lo, hi, keys, first


def _shard(key: str, shards: int):
    return F.pmod(F.shiftright(F.col(key), 40), F.lit(shards))


class LineIndex:
    """How many documents hold each line, with filters for the common ones."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.min_documents = spark, min_documents
        self.shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = scratch_path(spark, "line-filters")
        self.counts: DataFrame | None = None
        self.filters: dict[int, str] = {}
        self.common = KeySet(self.shards, {})

    def add(self, docs: DataFrame) -> "LineIndex":
        """Count the lines of more documents."""
        return self._change(docs, 1)

    def remove(self, docs: DataFrame) -> "LineIndex":
        """Undo ``add`` for these documents."""
        return self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> "LineIndex":
        def run(batches):
            for batch in batches:
                for _, _, keys, first in line_keys(batch.column(0)):
                    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                    order = np.lexsort((keys, doc))
                    keys, doc = keys[order], doc[order]
                    new = np.ones(len(keys), bool)
                    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
                    keys, n = np.unique(keys[new & (keys != 0)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sign * n)], ["key", "n"])

        change = docs.select("text").mapInArrow(run, "key long, n long").withColumn("before", F.lit(0).cast("long"))
        if self.counts is not None:
            change = change.unionByName(self.counts.select("key", "n", F.col("n").alias("before")))
        counts = materialize(self.spark, change.groupBy("key").agg(
            F.sum("n").alias("n"), F.sum("before").alias("before")).where("n != 0 or before != 0"), "line-counts")
        self._update_filters(counts)
        self.counts = counts.where("n != 0").select("key", "n")
        return self

    def _update_filters(self, counts: DataFrame) -> None:
        """Bring the filters in line with the lines that became common or no longer are."""
        old, folder, least = self.filters, self.folder, self.min_documents

        def update(key, table):
            shard = key[0].as_py()
            keys = table["key"].to_numpy().view(np.uint64)
            now, before = table["n"].to_numpy() >= least, table["before"].to_numpy() >= least
            held = CuckooFilter(np.array(map_array(old[shard]))) if shard in old else CuckooFilter.for_keys(now.sum())
            held.delete(keys[before & ~now])
            size = int(now.sum())
            fits = size <= 0.9 * held.table.size and held.insert(keys[now & ~before])
            while not fits:
                held = CuckooFilter.for_keys(size)
                fits, size = held.insert(keys[now]), 2 * size
            return pa.table({"shard": pa.array([shard], pa.int64()), "name": [save_array(folder, held.table)],
                             "keys": [save_array(folder, np.sort(keys[now]))]})

        common = counts.where((F.col("n") >= least) | (F.col("before") >= least))
        made = common.groupBy(F.pmod("key", F.lit(self.shards)).cast("long").alias("shard")).applyInArrow(
            update, "shard long, name string, keys string").collect()
        self.filters = {**old, **{r.shard: r.name for r in made}}
        self.common = KeySet(self.shards, {**self.common.names, **{r.shard: r.keys for r in made}})

    def _find_common(self):
        """A function for tasks: which of the line keys are common."""
        filters, common, shards = self.filters, self.common, self.shards

        def opened():
            held, exact = {k: CuckooFilter(map_array(name)) for k, name in filters.items()}, common.open()

            def find(keys: np.ndarray) -> np.ndarray:
                shard, known = key_shard(keys, shards), np.zeros(len(keys), bool)
                order = np.argsort(shard, kind="stable")
                edges = np.searchsorted(shard[order], np.arange(shards + 1))
                for k, table in held.items():
                    own = order[edges[k]:edges[k + 1]]
                    if len(own):
                        known[own] = table.contains(keys[own])
                maybe = np.flatnonzero(known & (keys != 0))
                known[:] = False
                known[maybe] = exact.contains(keys[maybe])
                return known
            return find
        return opened

    def _without(self, docs: DataFrame, counts: bool) -> DataFrame:
        """``docs`` with common lines gone from ``text``; and, if asked for, how many lines there were and went."""
        opened, place = self._find_common(), docs.columns.index("text")

        def run(batches):
            find = opened()
            for batch in batches:
                for lo, hi, keys, first in line_keys(batch.column(place)):
                    part = batch.slice(lo, hi - lo)
                    drop = find(keys)
                    dropped = np.diff(np.concatenate([[0], np.cumsum(drop)])[first])
                    texts = part.column(place).to_pylist()
                    for i in np.flatnonzero(dropped).tolist():
                        gone = drop[first[i]:first[i + 1]].tolist()
                        texts[i] = "\n".join(line for line, out in zip(texts[i].split("\n"), gone) if not out)
                    columns = [*part.columns]
                    columns[place] = pa.array(texts, pa.string())
                    more = [pa.array(np.diff(first)), pa.array(dropped)] if counts else []
                    yield pa.RecordBatch.from_arrays(columns + more, names)

        schema = StructType([StructField(f.name, f.dataType) for f in docs.schema])
        if counts:
            schema = schema.add("n_lines", "long").add("n_dropped", "long")
        names = schema.names
        return docs.mapInArrow(run, schema)

    def line_report(self, docs: DataFrame) -> DataFrame:
        """``doc_id, text, n_lines, n_dropped``: the text without common lines."""
        return self._without(docs.select("doc_id", "text"), counts=True)

    def drop_common_lines(self, docs: DataFrame) -> DataFrame:
        """``docs`` as it was, but with common lines gone from ``text``."""
        return self._without(docs, counts=False)


__all__ = ["CuckooFilter", "LineIndex", "line_keys"]
