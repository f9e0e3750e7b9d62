"""Leading eigenvalues and eigenvectors of a symmetric integer matrix, from its exact characteristic polynomial."""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bits to which roots are known, and decimal digits of the arithmetic that finds their vectors.
ROOT_BITS = 220
DIGITS = 130
PRIMES_IN_A_TASK = 24


def _primes_below(top: int) -> Iterator[int]:
    """Primes in falling order; these bases decide for every number below 3,215,031,751."""
    for n in range(top - 1, 2, -1):
        if all(n % p for p in (2, 3, 5, 7)):
            odd, twos = n - 1, 0
            while odd % 2 == 0:
                odd, twos = odd // 2, twos + 1
            if all((x := pow(base, odd, n)) == 1 or any(pow(x, 1 << k, n) == n - 1 for k in range(twos)) for base in (2, 3, 5, 7)):
                yield n


def hessenberg(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Matrices similar to ``matrix[k]`` modulo ``primes[k]``, with zeros below the first subdiagonal."""
    a, size, every = matrix.copy(), matrix.shape[1], np.arange(len(primes))
    p = primes[:, None, None]
    for k in range(size - 2):
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(axis=1)
        for axis in (0, 1):
            line = a if axis == 0 else a.transpose(0, 2, 1)
            line[every, k + 1], line[every, pivot] = line[every, pivot], line[every, k + 1].copy()
        inverse = np.array([pow(int(x), -1, int(m)) if x else 0 for x, m in zip(a[:, k + 1, k], primes, strict=True)])
        factors = a[:, k + 2 :, k] * inverse[:, None] % p[:, 0]
        a[:, k + 2 :] = (a[:, k + 2 :] - factors[:, :, None] * a[:, None, k + 1] % p) % p
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * factors[:, None] % p).sum(axis=2)) % p[:, 0]
    return a


def residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomials modulo the primes, constant term first."""
    h, size, p = hessenberg(matrix, primes), matrix.shape[1], primes[:, None]
    known = np.zeros((len(primes), size + 1, size + 1), np.int64)
    known[:, 0, 0] = 1
    for k in range(1, size + 1):
        known[:, k, 1:] = known[:, k - 1, :-1]
        weights, product = np.empty((len(primes), k), np.int64), np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            weights[:, i] = h[:, i, k - 1] * product % primes
            product = product * h[:, i, i - 1] % primes if i else product
        taken = (weights[:, :, None] * known[:, :k] % p[:, :, None]).sum(axis=1)
        known[:, k] = (known[:, k] - taken) % p
    return known[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(xI - matrix), constant term first.

    The matrix is reduced modulo as many primes as the largest possible coefficient asks for, a few
    in each task, and the remainders are combined on the driver.
    """
    most = 2 * (1 + max(sum(map(abs, row)) for row in matrix)) ** len(matrix)
    primes, modulus = [], 1
    for prime in _primes_below(1 << 31):
        if modulus > most:
            break
        primes.append(prime)
        modulus *= prime
    groups = math.ceil(len(primes) / PRIMES_IN_A_TASK)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array(matrix, dtype=object)
        for batch in batches:
            for group in batch.column(0).to_pylist():
                own = primes[group::groups]
                left = residues(np.array([(whole % prime).astype(np.int64) for prime in own]), np.array(own))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(left.tolist(), pa.list_(pa.int64()))], ["prime", "left"])

    found = spark.range(0, groups, 1, groups).mapInArrow(reduce, "prime long, left array<long>").collect()
    total = [0] * (len(matrix) + 1)
    for prime, left in found:
        rest = modulus // prime
        unit = rest * pow(rest, -1, prime)
        total = [x + unit * y for x, y in zip(total, left, strict=True)]
    return [x - modulus if x > modulus // 2 else x for x in (x % modulus for x in total)]


def _changes(coefficients: list[int]) -> int:
    signs = [x > 0 for x in coefficients if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _above(polynomial: list[int], number: int, shift: int) -> int:
    """How many roots exceed ``number / 2**shift``: as all are real, the sign changes beyond that point."""
    if not number:
        return _changes(polynomial)
    degree = len(polynomial) - 1
    falling = [x * number**k << shift * (degree - k) for k, x in enumerate(polynomial)][::-1]
    moved = []
    while falling:
        falling = list(accumulate(falling))
        moved.append(falling.pop())
    return _changes(moved)


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The ``count`` largest roots, or all positive ones if fewer, as ``number / 2**shift``.

    All roots of ``polynomial`` must be real. Repeated roots are given repeatedly. Each is bisected
    until it is known to ``bits`` bits; the polynomial's sign decides once no other root is near.
    """
    # No root is larger than the root of the sum of their squares.
    squares = polynomial[-2] ** 2 - 2 * (polynomial[-3] if len(polynomial) > 2 else 0)
    top = (math.isqrt(squares) + 1).bit_length()
    found = []
    for k in range(1, min(count, _above(polynomial, 0, 0)) + 1):
        low, high, shift = 0, 1 << top, 0
        below, above = len(polynomial), 0
        while high - low > low >> bits:
            if high - low == 1:
                low, high, shift = 2 * low, 2 * high, shift + 1
            middle = (low + high) // 2
            if below - above == 1:
                value = 0
                for power, x in enumerate(reversed(polynomial)):
                    value = value * middle + (x << shift * power)
                beyond = below if (value > 0) == (below % 2 == 0) and value else above
            else:
                beyond = _above(polynomial, middle, shift)
            if beyond >= k:
                low, below = middle, beyond
            else:
                high, above = middle, beyond
        found.append((low + high, shift + 1))
    return found


def null_vectors(matrix: list[list[int]], roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit eigenvector for each root, as rows; those of equal roots are orthogonal.

    Solving with the nearly singular matrix minus root brings any start close to its null space.
    """
    size, found = len(matrix), []
    with localcontext(prec=DIGITS):
        scale = Decimal(max(1, *(abs(x) for row in matrix for x in row)))
        for number, shift in roots:
            a = np.array([[Decimal(x) / scale for x in row] for row in matrix], dtype=object)
            a[np.arange(size), np.arange(size)] -= Decimal(number) / Decimal(1 << shift) / scale
            order = np.arange(size)
            for k in range(size):
                best = k + int(np.argmax(np.abs(a[k:, k])))
                a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
                a[k, k] = a[k, k] or Decimal(10) ** -DIGITS
                a[k + 1 :, k] /= a[k, k]
                a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
            vector = np.array([Decimal(int(x)) for x in np.random.default_rng(len(found)).integers(1, 1_000, size)], dtype=object)
            for _ in range(3):
                vector = vector[order]
                for k in range(1, size):
                    vector[k] -= a[k, :k] @ vector[:k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - (a[k, k + 1 :] @ vector[k + 1 :] if k + 1 < size else 0)) / a[k, k]
                for other in found:
                    vector = vector - (vector @ other) / (other @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, dtype=float).reshape(len(found), size)
