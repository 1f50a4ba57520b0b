"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidates.

A document's set holds its distinct shingles of five words.  One hash of every
shingle fills all bins of its signature: the hash range is cut into equal bins
and each bin keeps its smallest hash.  Empty bins borrow from filled bins chosen
by a hash of the bin number alone, so two documents borrow alike (optimal
densification).  Bands of bins are bucket keys.

Documents with equal sets are grouped first and one of them takes part in the
search.  In each bucket every member is compared with a few centres, not with
every other member, so the number of pairs grows with the rows of the buckets.
Candidate pairs are confirmed on full shingle sets.  Buckets whose members are
then still in different components are given new centres until a round finds no
further link.  This joins large groups at little cost.  What buckets hold of
different components after that is compared in full, block against block, so
no two documents of a bucket stay apart untested.

Defined results: a null text or a text without words has an empty set, links
with nothing and stays alone; fewer than five words count as one shingle; of
equal documents the smallest ``doc_id`` is the component.  Other columns are
not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.components import join_components
from voltspan.llm.key_set import KeySet, key_set
from voltspan.llm.shared_lists import SharedLists, shared_lists
from voltspan.llm.words import (WHITE_SPACE, Words, byte_codes, chain, distinct_sorted, list_column,
                                mix, shingles, word_slices)
from voltspan.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 48, 6
#: Members of a bucket that are compared with as many others at a time.
BLOCK = 512


def signatures(sets: Words, bins: int) -> np.ndarray:
    """One row of ``bins`` values per document; rows of documents without shingles are 0."""
    n = len(sets.first) - 1
    doc = np.repeat(np.arange(n), sets.counts)
    place = doc * bins + ((sets.hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    head = np.ones(len(place), bool)
    head[1:] = place[1:] != place[:-1]
    values = np.zeros(n * bins, np.uint64)
    filled = np.zeros(n * bins, bool)
    values[place[head]] = sets.hashes[head]  # hashes ascend, so the first of a bin is its smallest
    filled[place[head]] = True
    any_row = np.flatnonzero(sets.counts)
    empty = np.flatnonzero(~filled.reshape(n, bins)[any_row].ravel())
    row, cell = any_row[empty // bins], empty % bins
    attempt = 0
    while len(row):
        attempt += 1
        lender = (mix((cell + attempt * bins * 2 + 1).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        ok = filled[row * bins + lender]
        values[row[ok] * bins + cell[ok]] = values[row[ok] * bins + lender[ok]]
        row, cell = row[~ok], cell[~ok]
    return values.reshape(n, bins)


def _shingle_sets(batches, codes):
    for batch in batches:
        for lo, hi, words in word_slices(batch.column(1), codes):
            yield batch.column(0).slice(lo, hi - lo), distinct_sorted(shingles(words, SHINGLE_WORDS))


def _sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return (total[first[1:]] - total[first[:-1]]).view(np.int64)


def sketch(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, key1, key2, buckets``: the keys are equal for equal sets."""
    def run(batches):
        for ids, sets in _shingle_sets(batches, byte_codes(WHITE_SPACE)):
            table = signatures(sets, bands * rows)
            n = len(ids)
            keys = chain([np.tile(np.arange(bands, dtype=np.uint64), n)]
                         + [table[:, k::rows].ravel() for k in range(rows)])
            many = np.where(sets.counts > 0, bands, 0)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sets.counts), pa.array(_sum(sets.hashes, sets.first)),
                 pa.array(_sum(mix(sets.hashes), sets.first)),
                 list_column(keys[np.repeat(many > 0, bands)], np.concatenate([[0], np.cumsum(many)]))],
                ["doc_id", "n_shingles", "key1", "key2", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, key1 long, key2 long, buckets array<long>")


def _full_sets(docs: DataFrame, used: KeySet) -> DataFrame:
    def run(batches):
        for ids, sets in _shingle_sets(map(used.open().rows, batches), byte_codes(WHITE_SPACE)):
            yield pa.RecordBatch.from_arrays([ids, list_column(sets.hashes, sets.first)], ["id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "id long, shingles array<long>")


def star_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pair each bucket's members with its centres if they are in different components.

    ``members`` has bucket, id, n and component.  The sizes of both sets must allow the similarity.
    """
    by_hash = lambda k: F.min(F.struct(F.xxhash64(F.lit(2 * turn + k), F.col("component"), F.col("id")).alias("h"),
                                       "id", "n", "component"))
    smallest = F.min(F.struct(F.lit(0).cast("long").alias("h"), "id", "n", "component"))
    centres = members.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.array(smallest, by_hash(0), by_hash(1)).alias("centres")).where(
        "lo < hi").select("bucket", "centres")
    fits = lambda c: (c["component"] != F.col("component")) & (
        100 * F.least(F.col("n"), c["n"]) >= SIMILARITY_PERCENT * F.greatest(F.col("n"), c["n"]))
    # Close copies meet the same centres in most of their buckets, so a member's centres are gathered before pairs are made.
    near = members.join(centres, "bucket").select("id", F.transform(F.filter("centres", fits), lambda c: c["id"]).alias("near"))
    return near.where(F.size("near") > 0).groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_set("near"))).alias("near")).select("id", F.explode("near").alias("c")).select(
        F.least("id", "c").alias("a"), F.greatest("id", "c").alias("b")).distinct()


def confirm(pairs: DataFrame, sets: SharedLists) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def run(batches):
        known = sets.open()
        for batch in batches:
            similar = []
            for a, b in zip(*(column.to_pylist() for column in batch.columns)):
                few, many = sorted((known.get(a).view(np.uint64), known.get(b).view(np.uint64)), key=len)
                at = np.minimum(np.searchsorted(many, few), len(many) - 1)
                common = int(np.count_nonzero(many[at] == few))
                similar.append(100 * common >= SIMILARITY_PERCENT * (len(few) + len(many) - common))
            yield batch.filter(pa.array(similar, pa.bool_()))

    # Few bytes, much work: a given number of partitions is not merged into fewer.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.select("a", "b").repartition(tasks, "a", "b").sortWithinPartitions("a").mapInArrow(run, "a long, b long")


def count_common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` shares with each set of ``right``."""
    a, b = np.concatenate(left), np.concatenate(right)
    values = np.intersect1d(a, b)
    found = np.zeros((len(left), len(right)), np.int64)
    if not len(values):
        return found

    def cells(flat, sets):
        at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
        held = values[at] == flat
        row, at = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[held], at[held]
        order = np.argsort(at, kind="stable")
        return row[order], at[order]

    sides = [(len(sets), *cells(flat, sets)) for flat, sets in ((a, left), (b, right))]
    width = max(1024, (1 << 22) // (len(left) + len(right)))
    for lo in range(0, len(values), width):
        dense = []
        for n, row, at in sides:
            i, j = np.searchsorted(at, [lo, lo + width])
            dense.append(np.zeros((n, min(width, len(values) - lo)), np.float32))
            dense[-1][row[i:j], at[i:j] - lo] = 1
        found += (dense[0] @ dense[1].T).astype(np.int64)
    return found


def _links_between(left, right, sets: SharedLists):
    """Similar pairs of different components; both sides are ids with their components."""
    (a, a_of), (b, b_of) = left, right
    names, counts = np.unique(b_of, return_counts=True)
    main = names[counts.argmax()]  # members of the largest component need not meet each other
    for mine, theirs in ((a_of != main, np.ones(len(b), bool)), (a_of == main, b_of != main)):
        if not mine.any() or not theirs.any():
            continue
        x, y = ([sets.get(i) for i in ids.tolist()] for ids in (a[mine], b[theirs]))
        common = count_common(x, y)
        total = np.add.outer([len(s) for s in x], [len(s) for s in y])
        i, j = np.nonzero((100 * common >= SIMILARITY_PERCENT * (total - common))
                          & (a_of[mine][:, None] != b_of[theirs]))
        yield a[mine][i], b[theirs][j]


def remaining_links(members: DataFrame, sets: SharedLists) -> DataFrame:
    """All similar pairs that share a bucket and are in different components.

    ``members`` has bucket, id and component.  Buckets of two are left out: their pair was a member and its centre.
    """
    spark = members.sparkSession
    mixed = members.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("size")).where(
        "lo < hi and size > 2").select("bucket", F.ceil(F.col("size") / BLOCK).alias("parts"))
    parts = materialize(spark, members.join(mixed, "bucket").groupBy(
        "bucket", "parts", F.pmod(F.xxhash64("id"), "parts").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("id", "component"))).alias("held")), "bucket-parts")
    alone = parts.where("parts = 1").select("held").distinct().select("held", F.col("held").alias("other"))
    several = parts.where("parts > 1")
    other = several.select("bucket", F.col("part").alias("to"), F.col("held").alias("other"))
    blocks = alone.unionByName(several.join(other, "bucket").where("part <= to").select("held", "other"))

    def run(batches):
        known = sets.open()
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [[side[row].values.field(k).to_numpy() for k in (0, 1)] for side in batch.columns]
                for a, b in _links_between(*sides, known):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    # Few bytes, much work: a given number of partitions is not merged into fewer.
    return blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("held", "other")).mapInArrow(
        run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document."""
    spark = docs.sparkSession
    sketches = materialize(spark, sketch(docs, bands, rows), "sketches")
    whole = ["n_shingles", "key1", "key2"]
    classes = materialize(spark, sketches.where("n_shingles > 0").groupBy(*whole).agg(
        F.min("doc_id").alias("id")), "classes")
    buckets = sketches.join(classes.select("id"), F.col("doc_id") == F.col("id")).select(
        "id", F.col("n_shingles").alias("n"), F.explode("buckets").alias("bucket"))
    shared = materialize(spark, buckets.join(
        buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket"), "bucket"),
        "buckets")
    # Tasks look the sets up, so that only ids are dealt out from here on.
    sets = shared_lists(_full_sets(docs, key_set(shared.select("id").distinct())))
    labels, tried, turn = None, None, 0
    while True:
        members = shared.withColumn("component", F.col("id")) if labels is None else shared.join(
            labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        pairs = star_pairs(members, turn)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialize(spark, pairs, "pairs")
        found = materialize(spark, confirm(pairs, sets), "links")
        if turn and found.isEmpty():
            break
        labels = materialize(spark, join_components(labels, found), "labels")
        tried = pairs if tried is None else tried.unionByName(pairs)
        turn += 1
    labels = materialize(spark, join_components(labels, materialize(
        spark, remaining_links(members, sets), "links")), "labels")
    classes = classes.join(labels, "id", "left").select(*whole, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.drop("buckets").join(classes, whole, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


__all__ = ["near_duplicates", "sketch", "signatures", "star_pairs", "confirm", "remaining_links"]
