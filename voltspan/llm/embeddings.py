"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key of several random hashes (which axis of a
random projection it points along most) and sorts all vectors by it.  Vectors
at a small angle share a long prefix of the key, so they come to lie next to
each other in some pass, where each is compared with the next ``WINDOW``
vectors in double precision.  The links of all passes are united.  Among more
vectors, a common prefix says less, so the number of passes grows with the table.

A dense group may be far larger than the window.  Its links are counted, not
listed: all vectors of a component are compared in blocks, and only each
vector's count leaves a task.

Defined results: a vector that is null, empty, all zeros or holds a null, NaN or
infinity links with nothing; vectors of different length are never linked;
equal vectors are searched once.  Other columns are not read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.llm.components import component_labels
from voltspan.session import materialize

COSINE = 0.9
HASHES, WINDOW = 6, 64
#: Sorted vectors that one task compares at a time.
BLOCK = 4096
#: Vectors of one component that a task compares with as many others.
PART = 8192
#: Axes of a random projection at most.
AXES = 64


def passes_for(vectors: int) -> int:
    """Four passes more for ten times the vectors keep the share of links found about even."""
    return max(8, math.ceil(4 * (math.log10(max(vectors, 1)) - 2)))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equally long vectors, scaled to length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pass_keys(rows: np.ndarray, turn: int, hashes: int = HASHES) -> list[bytes]:
    """One sort key for each vector: two bytes for each random hash."""
    size = rows.shape[1]
    random = np.random.default_rng([turn, size])
    key = np.empty((len(rows), hashes), ">u2")
    for k in range(hashes):
        seen = rows @ random.standard_normal((size, min(size, AXES)))
        axis = np.abs(seen).argmax(axis=1)
        key[:, k] = 2 * axis + (seen[np.arange(len(rows)), axis] < 0)
    return [row.tobytes() for row in key]


def _by_length(lengths: np.ndarray):
    for n in np.unique(lengths).tolist():
        yield np.flatnonzero(lengths == n)


def _keyed(passes: int):
    def run(batches):
        for batch in batches:
            lengths = np.array(batch.column(1).value_lengths())
            for own in _by_length(lengths):
                part = batch.take(pa.array(own))
                rows = unit_vectors(part.column(1))
                for turn in range(passes):
                    keys = [bytes([turn]) + len(rows[0]).to_bytes(4, "big") + k for k in pass_keys(rows, turn)]
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *part.columns],
                                                     ["key", "id", "vector"])
    return run


def _compare(window: int, cosine: float):
    def run(key, table):
        table = table.combine_chunks().sort_by("place")
        ids, vectors = table["id"].to_numpy(), table["vector"].combine_chunks()
        lengths, found = np.array(vectors.value_lengths()), set()
        for own in _by_length(lengths):
            rows, mine = unit_vectors(vectors.take(pa.array(own))), ids[own]
            for lo in range(0, len(rows), 256):
                near = rows[lo:lo + 256] @ rows[lo:lo + 256 + window].T
                a, b = np.nonzero(near >= cosine)
                ok = (b > a) & (b <= a + window)
                a, b = mine[lo + a[ok]], mine[lo + b[ok]]
                found.update(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist()))
        pairs = [p for p in found if p[0] != p[1]]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()),
                         "b": pa.array([p[1] for p in pairs], pa.int64())})
    return run


def sorted_pass_links(vectors: DataFrame, passes: int, window: int = WINDOW,
                      cosine: float = COSINE) -> DataFrame:
    """``a, b``: linked pairs among ``vectors`` (id, vector) that lie close in one of the passes."""
    spark = vectors.sparkSession
    number = F.monotonically_increasing_id()
    ordered = materialize(spark, vectors.mapInArrow(_keyed(passes), "key binary, id long, vector array<double>")
                          .repartitionByRange("key", "id").sortWithinPartitions("key", "id")
                          .select("id", "vector", F.shiftright(number, 33).alias("part"),
                                  number.bitwiseAND((1 << 33) - 1).alias("row")), "sorted-vectors")
    before = ordered.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.col("row")
    blocks = F.array_distinct(F.array(F.floor(F.col("place") / BLOCK),
                                      F.floor(F.greatest(F.lit(0), F.col("place") - window) / BLOCK)))
    return ordered.join(before, "part").select("id", "vector", place.alias("place")).withColumn(
        "block", F.explode(blocks)).groupBy("block").applyInArrow(
        _compare(window, cosine), "a long, b long").distinct()


def _count(cosine: float):
    def run(key, table):
        table = table.combine_chunks().sort_by([("component", "ascending"), ("part", "ascending")])
        ids, component, part, copies = (table[c].to_numpy() for c in ("id", "component", "part", "copies"))
        vectors, links = table["vector"].combine_chunks(), np.zeros(len(ids), np.int64)
        low, high = key[1].as_py(), key[2].as_py()
        edges = np.flatnonzero(np.diff(component)) + 1
        for lo, hi in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
            rows = unit_vectors(vectors.slice(lo, hi - lo))
            middle = np.searchsorted(part[lo:hi], high) if low != high else 0
            ends = middle if low != high else hi - lo
            for start in range(0, ends, 512):
                own = slice(start, min(start + 512, ends))
                near = rows[own] @ rows[middle:].T >= cosine
                links[lo:hi][own] += near @ copies[lo + middle:hi]
                if low != high:
                    links[lo + middle:hi] += copies[lo:hi][own] @ near
        return pa.table({"id": ids, "links": links})
    return run


def count_links(members: DataFrame, cosine: float = COSINE, size: int = PART) -> DataFrame:
    """``id, links``: how many vectors of its component each one is linked with, itself and all copies included.

    ``members`` has id, vector, component and copies.  Small components share
    tasks; a large one is split into parts, and each two parts meet in a task.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    tasks = members.count() // size + 1
    parts = F.ceil(F.col("n") / size)
    shared = F.pmod(F.xxhash64("component"), F.lit(tasks))
    dealt = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("id"), parts)).withColumn(
        "group", F.when(parts == 1, -1 - shared).otherwise(F.col("component"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.groupBy("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).applyInArrow(
        _count(cosine), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(table: DataFrame, passes: int | None = None, window: int = WINDOW,
                           cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table`` (vec_id, embedding)."""
    spark = table.sparkSession
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                        F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = materialize(spark, rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    links = materialize(spark, sorted_pass_links(
        classes.select("id", "vector"), passes or passes_for(classes.count()), window, cosine), "links")
    labels = materialize(spark, component_labels(links), "labels")
    members = materialize(spark, classes.join(labels, "id").select("id", "vector", "component", "copies"), "members")
    counts = count_links(members, cosine)
    found = classes.join(labels, "id", "left").join(counts, "id", "left").select(
        "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", "copies") - 1).alias("links"))
    component = F.coalesce("component", "vec_id")
    return rows.join(found, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


__all__ = ["count_links", "near_duplicate_vectors", "pass_keys", "passes_for", "sorted_pass_links", "unit_vectors"]
