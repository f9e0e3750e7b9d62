"""Toxic texts: a learnt lexicon, matched through misspellings and weighed by context."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from .arrow import of_texts
from .spelling import FuzzyLexicon

SAMPLE = 20_000
EVIDENCE = 10.0
STEM = 8
WINDOW = 6
MEASURES = ("total", "share")
EDITED = 0.8
# Logarithm of how many times likelier a term is in toxic texts, from which on its misspellings count.
CLEAR = 3.0
_WORD = re.compile(r"[^\W_]+")
_QUOTES = re.compile("[\"“”„«»‹›]")

# Words near a term that show reported speech, and words that address the reader.
REPORTING = frozenset("said says wrote writes quote quoted quotes called word term sagte schrieb zitat wort dit écrit citation mot dijo escribió cita palabra".split())
ADDRESSING = frozenset("you your youre u du dich dein ihr euch tu toi ton vous votre tú ti usted ustedes vosotros".split())


@dataclass(frozen=True)
class ToxicityModel:
    """``(term, is_stem, weight)`` and the logistic weights of a constant and of each of ``MEASURES``."""

    terms: tuple[tuple[str, bool, float], ...]
    weights: tuple[float, ...]


def in_training(doc_id: Column) -> Column:
    """Four of five documents, by a checksum of the id; the others are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 != 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learns from at most ``sample`` labelled documents (``labels``: ``doc_id, toxic`` 0 or 1).

    Words, and their beginnings as stems, become terms if they are found in toxic documents far
    more often than chance has it. Rows held out by ``in_training`` are never read. Without labels
    of both kinds every score is 0.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & in_training(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = materialize(of_texts(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")
    size = {row.toxic: row.n for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(size) < 2:
        return ToxicityModel((), (-20.0, 0.0, 0.0))
    terms = texts.mapInArrow(_counted, "term string, t long, n long").groupBy("term").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    chance = F.col("n") * (size[1] / (size[0] + size[1]))
    terms = terms.withColumn("evidence", F.col("t") * F.log(F.col("t") / chance) - F.col("t") + chance).withColumn(
        "weight", F.log((F.col("t") + 0.5) / (size[1] + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (size[0] + 1)))
    best = terms.where((F.col("t") > 2) & (F.col("evidence") >= EVIDENCE) & (F.col("weight") > 2)).orderBy(
        F.desc("evidence"), "term").collect()
    known = _longest(best)
    seen = texts.select("toxic", _measured(known)("text").alias("found")).select("toxic", "found.*").toPandas()
    return ToxicityModel(known, _logistic(seen[list(MEASURES)].to_numpy(), seen["toxic"].to_numpy(float)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1. Null and empty texts hold no term and score as such.

    Repeated rows and extra columns stay; a column named ``toxicity`` is replaced.
    """
    found = of_texts(docs).withColumn("toxicity", _measured(model.terms)("text"))
    total = sum((weight * F.col(f"toxicity.{name}") for name, weight in zip(MEASURES, model.weights[1:], strict=True)), F.lit(model.weights[0]))
    return found.withColumn("toxicity", 1 / (1 + F.exp(-total)))


def _measured(terms: tuple):
    @F.pandas_udf(", ".join(f"{name} double" for name in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        matcher = _matcher(terms)
        return pd.DataFrame([_matches(text or "", matcher) for text in texts], columns=list(MEASURES), dtype=float)

    return measured


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often toxic texts, and all texts, hold each word or stem; a stem ends with an asterisk.

    A word counts once in a text and a stem once for each word that begins with it.
    """
    for batch in batches:
        found = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(_WORD.findall((text or "").lower()))
            found[toxic].update(words)
            found[toxic].update(f"{word[:k]}*" for word in words for k in range(4, min(STEM, len(word)) + 1))
        terms = sorted(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([found[1][x] for x in terms], pa.int64()), pa.array([found[0][x] + found[1][x] for x in terms], pa.int64())],
            ["term", "t", "n"])


def _longest(rows: list) -> tuple[tuple[str, bool, float], ...]:
    """Terms without the stems of which a longer term is found in nearly as many toxic texts."""
    found = {row.term: row.t for row in rows}
    longer: dict[str, int] = {}
    for term, count in found.items():
        spelt = term.rstrip("*")
        for k in range(4, len(spelt) + (term == spelt)):
            longer[spelt[:k]] = max(count, longer.get(spelt[:k], 0))
    return tuple(
        (row.term.rstrip("*"), row.term[-1] == "*", float(row.weight))
        for row in rows if row.term[-1] != "*" or longer.get(row.term[:-1], 0) < 0.9 * row.t)


class _Matched(dict):
    """Words already matched; emptied when it grows large."""

    def __init__(self, terms: tuple):
        self.lexicon = FuzzyLexicon(terms, fuzzy_weight=CLEAR)

    def __missing__(self, word: str) -> tuple[float, float] | None:
        if len(self) > 100_000:
            self.clear()
        exact, edited = self.lexicon.match(word)
        self[word] = found = (exact, edited) if exact or edited else None
        return found


@lru_cache(maxsize=2)
def _matcher(terms: tuple) -> _Matched:
    return _Matched(terms)


def _matches(text: str, matcher: _Matched) -> tuple[float, float]:
    """The text's ``MEASURES``: logarithms of the summed weights of its terms, and of that sum per 50 words.

    A term spelt with an edit counts ``EDITED`` times. A match counts less inside quotation marks or
    near words of reported speech, and more near words that address the reader.
    """
    words = _WORD.findall(text.lower())
    hits = [(k, found) for k, word in enumerate(words) if (found := matcher[word])]
    if not hits:
        return 0.0, 0.0
    quoted = _in_quotes(text) if _QUOTES.search(text) else frozenset()
    total = 0.0
    for k, (exact, edited) in hits:
        near = words[max(0, k - WINDOW) : k + WINDOW + 1]
        share = 0.25 if k in quoted or not REPORTING.isdisjoint(near) else 1.5 if not ADDRESSING.isdisjoint(near) else 1.0
        total += share * max(exact, EDITED * edited)
    return math.log1p(total), math.log1p(total / (1 + len(words) / 50))


def _in_quotes(text: str) -> frozenset[int]:
    """Numbers of the words between a quotation mark and the next one on the same line."""
    found, count = set(), 0
    for line in text.lower().split("\n"):
        parts = _QUOTES.split(line)
        for k, part in enumerate(parts):
            size = len(_WORD.findall(part))
            if k % 2 and k < len(parts) - 1:
                found.update(range(count, count + size))
            count += size
    return frozenset(found)


def _logistic(values: np.ndarray, wanted: np.ndarray, ridge: float = 0.1, passes: int = 30) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method."""
    rows = np.column_stack([np.ones(len(values)), values])
    weights, penalty = np.zeros(rows.shape[1]), np.diag([1e-3, *[ridge] * values.shape[1]])
    for _ in range(passes):
        likely = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (wanted - likely) - penalty @ weights
        weights = weights + np.clip(np.linalg.solve(rows.T * (likely * (1 - likely)) @ rows + penalty, slope), -3, 3)
    return tuple(float(x) for x in weights)
