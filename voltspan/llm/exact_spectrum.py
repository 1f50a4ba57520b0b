"""The largest eigenvalues of an integer covariance matrix and their eigenvectors, to any precision.

The characteristic polynomial is exact: Spark tasks reduce the matrix to
Hessenberg form modulo one prime each, and Chinese remaindering joins the
coefficients.  All its roots are real and none is negative, so the changes of sign
in the coefficients of P(x + t) count the roots above t exactly (Descartes).
Bisection with that count isolates each root, repeated ones included.  The
components are the null space of the matrix minus a root, found by inverse
iteration in decimal arithmetic.

All of it depends on the number of dimensions only, never on the number of rows.
"""

from __future__ import annotations

import decimal
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary places of the eigenvalues, and decimal digits when solving for their vectors.
PLACES = 160
DIGITS = 120


def is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every number below 3.2 billion."""
    if n % 2 == 0:
        return n == 2
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if n != base and x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(xI - matrix) modulo a prime below 2**31, the constant first."""
    a, n = matrix.copy(), len(matrix)
    for m in range(1, n - 1):
        below = np.flatnonzero(a[m:, m - 1])
        if not len(below):
            continue
        pivot = m + int(below[0])
        a[[m, pivot]] = a[[pivot, m]]
        a[:, [m, pivot]] = a[:, [pivot, m]]
        factor = a[m + 1:, m - 1] * pow(int(a[m, m - 1]), -1, p) % p
        a[m + 1:] = (a[m + 1:] - factor[:, None] * a[m] % p) % p
        a[:, m] = (a[:, m] + (a[:, m + 1:] * factor % p).sum(1)) % p
    leading = np.zeros((n + 1, n + 1), np.int64)  # the polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(n):
        leading[k + 1, 1:] = leading[k, :-1]
        weights, product = [int(a[k, k])], 1
        for i in range(k, 0, -1):
            product = product * int(a[i, i - 1]) % p
            weights.append(product * int(a[i - 1, k]) % p)
        part = np.array(weights[::-1], np.int64)[:, None] * leading[:k + 1] % p
        leading[k + 1] = (leading[k + 1] - part.sum(0)) % p
    return leading[n].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients of det(xI - matrix), the constant first, for a matrix without negative eigenvalues."""
    n = len(matrix)
    trace = sum(matrix[i][i] for i in range(n))
    largest = (trace // n + 2) ** n  # no coefficient exceeds (1 + trace / n) ** n
    primes, product, candidate = [], 1, 1 << 31
    while product <= 2 * largest:
        candidate -= 1
        if is_prime(candidate):
            primes.append(candidate)
            product *= candidate

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            found = [polynomial_modulo(np.array([[x % p for x in row] for row in matrix], np.int64), p) for p in own]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(found, pa.list_(pa.int64()))], ["p", "rests"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(
        reduce, "p long, rests array<long>").collect()
    total = [0] * (n + 1)
    for p, rests in rows:
        unit = product // p
        unit *= pow(unit, -1, p)
        total = [t + unit * r for t, r in zip(total, rests)]
    return [(t + product // 2) % product - product // 2 for t in total]


def roots_above(polynomial: list[int], t: int) -> int:
    """How many roots of a polynomial with real roots only exceed t, repeated ones counted each time."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += t * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots times ``2 ** PLACES``, rounded up, by falling size.

    The roots must be real and none negative.  Repeated roots are listed as often as they occur.
    """
    n = len(polynomial) - 1
    scaled = [c << PLACES * (n - i) for i, c in enumerate(polynomial)]
    above = {0: roots_above(scaled, 0), -scaled[n - 1]: 0}  # no root exceeds the sum of all
    roots = []
    for k in range(1, min(count, above[0]) + 1):
        low = max(t for t, more in above.items() if more >= k)
        high = min(t for t, more in above.items() if more < k)
        while high - low > 1:
            middle = (low + high) // 2
            if above[low] == k and above[high] == k - 1:  # root k alone is here, and the sign tells its side
                above[middle] = k if (-1) ** k * evaluate(scaled, middle) > 0 else k - 1
            else:
                above[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] >= k else (low, middle)
        roots.append(high)
    return roots


def evaluate(polynomial: list[int], t: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * t + c
    return total


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination on decimals; a pivot of zero counts as a very small one."""
    a, n = np.concatenate([matrix, right], 1), len(matrix)
    for m in range(n):
        pivot = m + int(np.argmax(np.abs(a[m:, m])))
        a[[m, pivot]] = a[[pivot, m]]
        a[m, m] = a[m, m] or decimal.Decimal(10) ** -DIGITS
        a[m + 1:, m:] -= np.outer(a[m + 1:, m] / a[m, m], a[m, m:])
    x = a[:, n:]
    for m in range(n - 1, -1, -1):
        x[m] = (x[m] - a[m, m + 1:n] @ x[m + 1:]) / a[m, m] if m < n - 1 else x[m] / a[m, m]
    return x


def null_space(matrix: list[list[int]], root: int, count: int) -> list[list[float]]:
    """``count`` orthonormal vectors that the matrix stretches by ``root / 2 ** PLACES``.

    The entry of the largest size is positive, so that reruns agree.
    """
    with decimal.localcontext(prec=DIGITS):
        shifted = np.array([[decimal.Decimal(x) for x in row] for row in matrix], object)
        shifted[np.diag_indices(len(matrix))] -= decimal.Decimal(root) / (1 << PLACES)
        draw = random.Random(1)
        vectors = np.array([[decimal.Decimal(draw.randint(-999, 999)) for _ in range(count)] for _ in matrix], object)
        for _ in range(2):
            vectors = solve(shifted, vectors)
            for k in range(count):
                for _ in range(2):  # twice, as the solutions are nearly parallel
                    for before in range(k):
                        vectors[:, k] -= vectors[:, before] * (vectors[:, before] @ vectors[:, k])
                    vectors[:, k] /= (vectors[:, k] @ vectors[:, k]).sqrt()
        found = [[float(x) for x in column] for column in vectors.T]
    return [[-x for x in v] if max(v, key=abs) < 0 else v for v in found]


def principal_components(spark: SparkSession, matrix: list[list[int]], count: int) -> list[tuple[float, list[float]]]:
    """(eigenvalue, unit eigenvector) of the largest positive eigenvalues, by falling size."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    return [(root / (1 << PLACES), vector) for root in dict.fromkeys(roots)
            for vector in null_space(matrix, root, roots.count(root))]


__all__ = ["characteristic_polynomial", "largest_roots", "null_space", "principal_components", "roots_above"]
