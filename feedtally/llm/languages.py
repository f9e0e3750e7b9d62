"""Languages of texts: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import of_texts

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
LONGEST = 3
SLICE = 1 << 18
UNKNOWN = "und"

PER_LANGUAGE = 2_000
SHARDS = 4
PASSES = 4
# Step size, its damping, and the penalties on absolute and squared weights.
RATE, DAMPING, SPARSE, SMALL = 0.5, 0.1, 0.02, 0.01


class Languages(NamedTuple):
    """What was learnt: names, the rarity of each n-gram bucket, weights by bucket and language, temperature."""

    names: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, a mark as it is, or a space; no letters lie beyond."""
    table = np.full(0x32400, 32, np.uint32)
    for point in range(len(table)):
        letter = chr(point)
        if letter.isalpha():
            lower = letter.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
        elif unicodedata.category(letter)[0] == "M":
            table[point] = point
    return table


def ngram_counts(text: str) -> np.ndarray:
    """How often the text's runs of 1 to ``LONGEST`` letters fall into each bucket; other characters part words."""
    table = _folded()
    points = table[np.minimum(np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), len(table) - 1)]
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    counts = np.zeros(BUCKETS, np.float32)
    for first in range(0, len(points), SLICE):
        part = points[first : first + SLICE + LONGEST - 1]
        run, runs = np.zeros(len(part), np.uint32), []
        for length in range(1, LONGEST + 1):
            run = run[: len(part) - length + 1] * np.uint32(0x9E3779B1) + part[length - 1 :] + np.uint32(length)
            # The last letters of a slice begin the next one.
            runs.append(run[:SLICE])
        mixed = np.concatenate(runs)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return counts


def _features(text: str, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF values of length one."""
    values = ngram_counts(text) * rarity
    return values / max(float(np.sqrt(values @ values)), 1e-9)


def _chances(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE) -> Languages:
    """A model of the languages in ``docs`` (``doc_id, text, lang``); rows without text or lang are left out.

    N-gram frequencies come from all these rows. Weights are learnt from about ``per_language`` rows
    of each language, chosen by a hash of doc_id and text: ``SHARDS`` tasks each follow the
    regularised leader through their share ``PASSES`` times, and the mean of their weights counts. A
    fifth of the chosen rows is left out of that and sets the temperature that makes scores match
    how often they are right. Each language takes 128 KB of memory in a task.
    """
    docs = of_texts(docs.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang")))
    sizes = {row.lang: row.n for row in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return Languages([], np.ones(BUCKETS, np.float32), np.zeros((BUCKETS, 0), np.float32), 1.0)
    frequency = np.zeros(BUCKETS)
    for bucket, n in docs.select("text").mapInArrow(_frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        frequency[bucket] = n
    rarity = np.log((1 + sum(sizes.values())) / (1 + frequency)).astype(np.float32)
    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    bound = F.create_map(*(F.lit(x) for name in names for x in (name, int(min(1.0, per_language / sizes[name]) * (1 << 40)))))
    chosen = docs.where(turn < bound[F.col("lang")]).withColumn("part", F.pmod(F.hash("text", "doc_id"), F.lit(5 * SHARDS)))
    place = {name: k for k, name in enumerate(names)}

    def learn(table: pa.Table) -> pa.Table:
        texts, labels = table.column("text").to_pylist(), [place[x] for x in table.column("lang").to_pylist()]
        weights = follow_the_leader(texts, labels, rarity, len(names))
        buckets = np.flatnonzero(weights.any(axis=1))
        return pa.table({"bucket": pa.array(buckets, pa.int32()), "weights": pa.array(list(weights[buckets].astype(float)), pa.list_(pa.float64()))})

    shard = F.floor(F.col("part") / 5).alias("shard")
    learnt = chosen.where("part % 5 > 0").select(shard, "text", "lang").groupBy("shard").applyInArrow(learn, "bucket int, weights array<double>")
    weights = np.zeros((BUCKETS, len(names)), np.float32)
    for bucket, own in learnt.toLocalIterator():
        weights[bucket] += np.array(own) / SHARDS
    model = Languages(names, rarity, weights, 1.0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [(_features(text, rarity) @ weights).astype(float) for text in batch.column(0).to_pylist()]
            labels = [place[x] for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(logits, pa.list_(pa.float64())), pa.array(labels, pa.int32())], ["logits", "label"])

    judged = chosen.where("part % 5 = 0").select("text", "lang").mapInArrow(judge, "logits array<double>, label int").collect()
    return model._replace(temperature=calibrated(np.array([x for x, _ in judged]), np.array([x for _, x in judged], int)))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            total += ngram_counts(text.as_py()) > 0
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["bucket", "n"])


def follow_the_leader(texts: list[str], labels: list[int], rarity: np.ndarray, languages: int) -> np.ndarray:
    """Weights that minimise all past losses, each replaced by its slope, under elastic-net penalties.

    Every weight has a step of its own, which shrinks with the slopes it has seen, and is exactly
    zero until their sum exceeds ``SPARSE``.
    """
    rows = []
    for text in texts:
        values = _features(text, rarity)
        held = np.flatnonzero(values).astype(np.int32)
        rows.append((held, values[held]))
    slopes, squares = np.zeros((2, BUCKETS, languages), np.float32)

    def leader(held: np.ndarray | slice) -> np.ndarray:
        z = slopes[held]
        return -np.sign(z) * np.maximum(np.abs(z) - SPARSE, 0) / ((DAMPING + np.sqrt(squares[held])) / RATE + SMALL)

    rng = np.random.default_rng(11)
    for _ in range(PASSES):
        for k in rng.permutation(len(rows)):
            held, values = rows[k]
            weights = leader(held)
            miss = _chances(values @ weights)
            miss[labels[k]] -= 1
            slope = values[:, None] * miss
            grown = squares[held] + slope**2
            slopes[held] += slope - (np.sqrt(grown) - np.sqrt(squares[held])) / RATE * weights
            squares[held] = grown
    return leader(slice(None))


def calibrated(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, from 1/50 to 50, at which the labels are likeliest; 1 without any.

    One further text is taken to be mislabelled, so that a faultless sample does not make scores certain.
    """
    if not len(labels):
        return 1.0
    wrong = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, wrong / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - wrong
    steps = np.geomspace(0.02, 50, 200)
    losses = [-(targets * np.log(_chances(logits / step) + 1e-12)).sum() for step in steps]
    return float(steps[int(np.argmin(losses))])


def identify(docs: DataFrame, model: Languages) -> DataFrame:
    """``docs`` with ``language`` and ``confidence`` (0 to 1), which replace columns of those names.

    Only ``text`` is looked at, and all of it. Texts that are null or hold no letter are ``und`` with
    a confidence of 0, as are all texts if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, confidence double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        known, found = shared.value, []
        for text in texts:
            if not known.names or text is None or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0))
                continue
            chances = _chances((_features(text, known.rarity) @ known.weights).astype(float) / known.temperature)
            best = int(chances.argmax())
            found.append((known.names[best], float(chances[best])))
        return pd.DataFrame(found, columns=["language", "confidence"])

    names = [x for x in docs.columns if x not in ("language", "confidence")]
    return of_texts(docs).select(*names, guess("text").alias("_guess")).select(*names, "_guess.language", "_guess.confidence")
