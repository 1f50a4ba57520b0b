"""Whiten embeddings along their principal components, from exact integer sums.

Each entry becomes an integer level, ``floor(256 * c)``.  The components are fitted
on the distinct vectors of levels, so copies carry no extra weight.  Tasks add up
products of levels as integers; these sums alone, whose number depends on the
dimensions only, reach the driver, where :mod:`~voltspan.llm.exact_spectrum` finds
the components.

Defined results: rows whose vector is null, empty or holds a null or non-finite
entry are left out, as are vectors of another length than most (the longer one
where two lengths are equally common).  Components without any variance aren't
returned, so equal vectors alone, or an empty table, give no rows.  Repeated rows
are returned as often as they occur; other columns are left out.  ``deviation`` is
null where it doesn't fit into a long.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.exact_spectrum import principal_components
from voltspan.session import materialize

SCALE = 256
COMPONENTS = 4


def level_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, levels``: the integer levels of all vectors that can be compared."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    levels = vectors.where(F.size("embedding") > 0).where(F.forall("embedding", entry)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("levels"))
    length = levels.groupBy(F.size("levels").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return levels.where(F.size("levels") == (length.length if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _products(rows: np.ndarray) -> list[list[int]]:
    """Sums of products of all pairs of columns, exact: floats hold whole numbers up to 2**53."""
    largest = max(int(rows.max()), -int(rows.min()), 1)
    fits = len(rows) * largest * largest < 1 << 53
    rows = rows.astype(np.float64 if fits else object)
    return [[int(x) for x in row] for row in rows.T @ rows]


def fit_sums(distinct: DataFrame) -> list[list[int]]:
    """Sums of products of all pairs of entries, each vector of levels with a 1 before it."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                levels = _matrix(batch.column(0))
                own = _products(np.concatenate([np.ones((len(levels), 1), np.int64), levels], 1))
                total = own if total is None else [[a + b for a, b in zip(*rows)] for rows in zip(total, own)]
        if total:
            sums = [x for row in total for x in row]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums, pa.decimal128(38, 0))],
                                             ["cell", "total"])

    cells = distinct.mapInArrow(add, "cell long, total decimal(38,0)").groupBy("cell").agg(
        F.sum("total").alias("total")).collect()
    sums = [int(r.total) for r in sorted(cells)]
    width = math.isqrt(len(sums))
    return [sums[i * width:(i + 1) * width] for i in range(width)]


def _project(rows: DataFrame, n: int, sums: list[int], axes: list[list[float]]) -> DataFrame:
    """``deviation`` and ``whitened``, one value for each axis, beside the other columns."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(sums, object)
        for batch in batches:
            levels = _matrix(batch.column(batch.schema.get_field_index("levels")))
            largest = int(np.abs(levels).max(initial=0)) * n + max(map(abs, sums))
            fits = largest * largest * len(sums) < 1 << 63
            centred = levels * n - exact.astype(np.int64) if fits else levels.astype(object) * n - exact
            deviation = [x if x < 1 << 63 else None for x in (centred * centred).sum(1).tolist()]
            values = centred.astype(np.float64) @ np.array(axes).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(deviation, pa.int64()),
                 pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(axes)).cast(pa.list_(pa.float64()))],
                [*batch.schema.names, "deviation", "whitened"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(project, f"{kept}, deviation long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    ``n`` counts the distinct vectors, ``deviation`` sums the squares of ``n * level - sum`` over the
    dimensions, ``explained`` is the component's share of the variance, and ``identity_error`` tells how
    far the covariance of all whitened distinct vectors is from the identity at most.
    """
    spark = vectors.sparkSession
    levels = level_vectors(vectors, scale)
    distinct = materialize(spark, levels.select("levels").distinct(), "distinct-vectors")
    products = fit_sums(distinct)
    n, sums = (products[0][0], products[0][1:]) if products else (0, [])
    # n * n times the covariance, in whole numbers
    scatter = [[n * x - a * b for x, b in zip(row[1:], sums)] for row, a in zip(products[1:], sums)]
    found = principal_components(spark, scatter, components) if any(map(any, scatter)) else []
    if not found:
        return levels.select("vec_id", F.lit(0).alias("component"), F.lit(n).cast("long").alias("n"),
                             F.lit(0).cast("long").alias("deviation"), *(F.lit(0.0).alias(c) for c in (
                                 "whitened", "explained", "identity_error"))).limit(0)
    trace = sum(scatter[i][i] for i in range(len(sums)))
    axes = [[x / math.sqrt(value) for x in vector] for value, vector in found]
    fitted = _project(distinct, n, sums, axes).select(*(F.col("whitened")[i].alias(f"w{i}") for i in range(len(axes))))
    pairs = list(combinations_with_replacement(range(len(axes)), 2))
    error = max(abs(value - (i == j)) for value, (i, j) in zip(
        fitted.agg(*(F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs)).first(), pairs))
    explained = F.array(*(F.lit(value / trace) for value, _ in found))
    return _project(levels, n, sums, axes).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


__all__ = ["fit_sums", "level_vectors", "whiten"]
