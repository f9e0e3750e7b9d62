"""Whitening of embeddings on components that come from exact integer statistics."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from . import exact_spectrum

STEPS = 256
LIMB = 60


class Whitening(NamedTuple):
    """What was learnt from ``n`` distinct vectors: sums, components (rows) and how they spread.

    ``spread`` holds the eigenvalues of ``n`` squared times the covariance, ``explained`` their shares
    of its trace, and ``identity_error`` how far the whitened vectors' covariance is from the identity.
    """

    n: int
    sums: list[int]
    largest: int
    components: np.ndarray
    spread: np.ndarray
    explained: list[float]
    identity_error: float | None


def _steps(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: usable vectors in whole steps of 1/256."""
    usable = F.expr("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("long")).alias("x"))


def _filled(width: int) -> Column:
    return F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))).alias("x")


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The whitening of ``vectors`` (``embedding``) on its ``components`` leading directions.

    Entries are floored to steps of 1/256, so that counts, sums and products are whole numbers and
    the covariance is exact. Each distinct vector counts once, however often it is repeated. Vectors
    that are null or hold null or non-finite entries are left out; shorter ones count as if zeros
    followed. Directions without any spread are not components. Returns None if no entries are left.

    Tasks add up products, and only their sums, one number for each pair of dimensions, reach the driver.
    """
    rows = _steps(vectors)
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    distinct = materialize(rows.select(_filled(width)).distinct(), "distinct-vectors")
    largest = distinct.agg(F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()[0]
    n, sums, products = _totals(distinct, width, int(largest))
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    trace = sum(scatter[i][i] for i in range(width))
    roots = []
    if trace:
        polynomial = exact_spectrum.characteristic_polynomial(vectors.sparkSession, scatter)
        roots = exact_spectrum.largest_roots(polynomial, components)
    spread = np.array([number / (1 << shift) for number, shift in roots])
    explained = [number / (trace << shift) for number, shift in roots]
    found = Whitening(n, sums, int(largest), exact_spectrum.null_vectors(scatter, roots), spread, explained, None)
    return found._replace(identity_error=_identity_error(distinct, found))


def _totals(distinct: DataFrame, width: int, largest: int) -> tuple[int, list[int], list[list[int]]]:
    """The number of vectors, their sums and the sums of their products, all exact."""
    pairs = np.triu_indices(width + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pairs[0]), dtype=object)
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([np.ones(batch.num_rows, np.int64), _rows(batch.column(0), width)])
                # Doubles hold whole numbers up to 2**53.
                exact = float if max(1, largest) ** 2 * len(x) < 1 << 53 else object
                x = x.astype(exact)
                total += np.array([int(value) for value in (x.T @ x)[pairs]], dtype=object)
        high, low = ([Decimal(int(value)) for value in part] for part in (total >> LIMB, total & ((1 << LIMB) - 1)))
        kind = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(high, kind), pa.array(low, kind)], ["at", "high", "low"])

    parts = distinct.mapInArrow(add, "at int, high decimal(38,0), low decimal(38,0)")
    whole = [[0] * (width + 1) for _ in range(width + 1)]
    for at, high, low in parts.groupBy("at").agg(F.sum("high"), F.sum("low")).collect():
        i, j = int(pairs[0][at]), int(pairs[1][at])
        whole[i][j] = whole[j][i] = (int(high) << LIMB) + int(low)
    return whole[0][0], whole[0][1:], [row[1:] for row in whole[1:]]


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """``vec_id, deviation, whitened`` for each usable row of ``vectors`` (``vec_id, embedding``).

    ``whitened`` holds one value for each component, with mean 0 and variance 1 over the distinct
    vectors of the fit. ``deviation`` is the exact squared distance from their mean, times n squared,
    or null beyond 38 digits. Rows that ``fit`` leaves out are left out here; entries beyond the
    length of the fitted vectors are ignored.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = len(model.sums)
    return _steps(vectors).select("vec_id", F.slice(_filled(width), 1, width).alias("x")).mapInArrow(_projector(model), schema)


def _projector(model: Whitening):
    width, sums = len(model.sums), np.array(model.sums, dtype=object)
    turned = (model.components / np.sqrt(model.spread)[:, None]).T
    fitted = max(model.largest, *(abs(x) // model.n + 1 for x in model.sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1), width)
            most = 2 * model.n * max(fitted, int(np.abs(x.astype(float)).max(initial=0)) + 1)
            exact = np.int64 if width * most**2 < 1 << 63 else object
            away = x.astype(exact) * model.n - sums.astype(exact)
            squares = [Decimal(int(value)) if value < 10**38 else None for value in (away * away).sum(axis=1)]
            whitened = away.astype(float) @ turned
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(squares, pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    return project


def _identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    count = len(model.spread)
    if not count:
        return None
    rows = distinct.select(F.lit(0).alias("vec_id"), "x").mapInArrow(_projector(model), "vec_id int, deviation decimal(38,0), whitened array<double>")
    values = [F.col("whitened")[k] for k in range(count)]
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    found = rows.agg(*(F.covar_pop(values[i], values[j]).alias(f"{i}_{j}") for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))
