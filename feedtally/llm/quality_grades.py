"""Expected quality grades of texts: cumulative-link regression over hashed text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from .arrow import of_texts, row_slices, text_buffer

SAMPLE = 6_000
SLOTS = 4_096
NEUTRAL = 64


@dataclass(frozen=True)
class GradeModel:
    """One weight for each hash slot, shared by all grades, and ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _slots(data: np.ndarray) -> np.ndarray:
    """A hash slot for every three bytes in a row."""
    data = data.astype(np.uint32)
    return ((data[:-2] * 0x9E3779B1 ^ data[1:-1] * 0x85EBCA77 ^ data[2:] * 0xC2B2AE3D) * np.uint32(0x27D4EB2F)) >> 20


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The hash slots of each text in turn."""
    data, bounds = text_buffer(column)
    for first, last in row_slices(bounds):
        for k in range(first, last):
            yield _slots(data[bounds[k] : bounds[k + 1]]) if bounds[k + 1] - bounds[k] > 2 else np.zeros(0, np.uint32)


def fit(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Learns from at most ``sample`` documents with a grade (``grades``: ``doc_id, grade`` from 0).

    A text's score is the mean weight of its three-byte slots, and the chance of a grade above k is
    the logistic function of the score less the k-th threshold. Without grades, or with one only,
    all texts get that grade.
    """
    chosen = grades.where("grade is not null and doc_id is not null").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(np.bincount(x, minlength=SLOTS) / (len(x) + NEUTRAL)).astype(np.float32).tobytes() for x in _texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["grade", "shares"])

    found = of_texts(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text").mapInArrow(counted, "grade int, shares binary")
    found = materialize(found, "graded-texts").toArrow()
    graded = found.column("grade").to_numpy().astype(int)
    if not len(graded) or graded.min() == graded.max():
        top = int(graded.max(initial=0))
        return GradeModel(np.zeros(SLOTS), np.full(top, -30.0))
    shares = np.empty((len(graded), SLOTS), np.float32)
    for k, row in enumerate(found.column("shares")):
        shares[k] = np.frombuffer(row.as_py(), np.float32)
    del found
    return _fitted(shares, graded)


def _fitted(rows: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.05, ridge: float = 1e-3) -> GradeModel:
    """Adam over weights, the first threshold, and the logarithms of the gaps between thresholds; scales ``rows`` in place."""
    squares = sum((part.astype(float) ** 2).sum(axis=0) for part in np.array_split(rows, 50)) / len(rows)
    scale = 1 / (np.sqrt(np.maximum(squares - rows.mean(axis=0, dtype=float) ** 2, 0)) + 1e-4)
    rows *= scale.astype(np.float32)
    levels = int(grades.max())
    middle = rows.mean(axis=0)
    above = (grades[:, None] > np.arange(levels)).mean(axis=0).clip(0.001, 0.999)
    cuts = -np.log(above / (1 - above))
    values = np.concatenate([np.zeros(SLOTS), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[:SLOTS], np.exp(values[SLOTS + 1 :])
        edges = np.concatenate([[-np.inf], values[SLOTS] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = rows @ weights.astype(np.float32) - middle @ weights
        low, high = (1 / (1 + np.exp(np.clip(score - edges[grades + k], -30, 30))) for k in (0, 1))
        chance = np.maximum(high - low, 1e-9)
        by_low, by_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = (by_low * (grades > 0) - by_high * (grades < levels)) / len(grades)
        by_edge = np.array([by_high[grades == k].sum() - by_low[grades == k + 1].sum() for k in range(levels)]) / len(grades)
        slope = np.concatenate([by_score.astype(np.float32) @ rows - middle * by_score.sum() - ridge * weights,
                                [by_edge.sum()], np.cumsum(by_edge[::-1])[::-1][1:] * gaps])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = values[:SLOTS]
    edges = values[SLOTS] + np.concatenate([[0.0], np.cumsum(np.exp(values[SLOTS + 1 :]))])
    return GradeModel(weights * scale, edges + middle @ weights)


def grade(docs: DataFrame, model: GradeModel, least: int = 1) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail``, the chance of grade ``least`` or a better one.

    Null and empty texts get what a text without evidence gets. Repeated rows and other columns stay.
    """

    @F.pandas_udf("expected_grade double, tail double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        scores = np.array([model.weights[x].sum() / (len(x) + NEUTRAL) for x in _texts(pa.array(texts, pa.string()))])
        above = 1 / (1 + np.exp(np.clip(model.thresholds - scores.reshape(-1, 1), -30, 30)))
        tail = above[:, least - 1] if least <= above.shape[1] else np.zeros(len(above))
        return pd.DataFrame({"expected_grade": above.sum(axis=1), "tail": tail})

    return of_texts(docs).withColumn("_graded", graded("text")).withColumns(
        {"expected_grade": F.col("_graded.expected_grade"), "tail": F.col("_graded.tail")}).drop("_graded")
