"""Language identification on held-out texts, and n-gram counts against plain ones."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from feedtally.llm import languages

# Letters that four made-up languages prefer.
LETTERS = {"aa": "etaoinshrd", "bb": "etaoinüäöß", "cc": "аеиоуктнс", "dd": "etaoléèçux"}


def test_ngrams_are_those_of_letters_and_single_spaces(monkeypatch):
    text = "Ein  Satz, 12 Wörter?\nİstanbul été ❤️ 漢字!" * 40
    letters = "".join(c.lower() if c.isalpha() and len(c.lower()) == 1 else c if c.isalpha() or unicodedata.category(c)[0] == "M" else " " for c in f" {text} ")
    letters = re.sub(" +", " ", letters)
    runs = Counter(letters[k : k + n] for n in (1, 2, 3) for k in range(len(letters) - n + 1))
    whole = languages.ngram_counts(text)
    assert whole.sum() == runs.total() and (whole > 0).sum() <= len(runs)
    assert sorted(whole[whole > 0], reverse=True)[:5] == [n for _, n in runs.most_common(5)]
    for size in (1, 2, 7, 100):
        monkeypatch.setattr(languages, "SLICE", size)
        assert (languages.ngram_counts(text) == whole).all()


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(5)
    rows = []
    for k in range(800):
        name = rng.choice(["aa", "aa", "aa", "bb", "cc", "dd"])
        words = ["".join(rng.choice(LETTERS[name]) for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(6, 90))]
        rows.append((k, " ".join(words), name, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, confidence string")


def test_languages_of_held_out_texts(spark, texts):
    odd = spark.createDataFrame(
        [(None, None, "aa", None), (-1, "", None, ""), (-2, "12 + 3 = 15 ❤️", "bb", ""), (-3, "е" * 600_000, None, ""), (-3, "е" * 600_000, None, "")], texts.schema)
    model = languages.fit(texts.where("doc_id % 4 <> 2").unionByName(odd))
    assert model.names == ["aa", "bb", "cc", "dd"] and (model.weights == 0).mean() > 0.5
    found = languages.identify(texts.unionByName(odd), model)
    assert found.columns == ["doc_id", "text", "lang", "language", "confidence"]
    held_out = found.where("doc_id % 4 = 2 and doc_id >= 0").collect()
    right = [row.language == row.lang for row in held_out]
    assert len(right) == 200 and sum(right) >= 190
    assert abs(np.mean([row.confidence for row in held_out]) - np.mean(right)) < 0.05
    rest = found.where("doc_id is null or doc_id < 0").select("doc_id", "language", "confidence").collect()
    assert sorted((row.doc_id or 0, row.language) for row in rest) == [(-3, "cc"), (-3, "cc"), (-2, "und"), (-1, "und"), (0, "und")]
    assert all((row.confidence == 0) == (row.language == "und") for row in rest)


def test_a_model_without_texts_or_with_one_language(texts):
    nothing = languages.fit(texts.where("false"))
    assert {row.language for row in languages.identify(texts.limit(5), nothing).collect()} == {"und"}
    one = languages.fit(texts.where("lang = 'aa'").limit(9))
    assert {(row.language, row.confidence) for row in languages.identify(texts.limit(5), one).collect()} == {("aa", 1.0)}
    assert languages.identify(texts.where("false"), one).count() == 0


def test_scores_follow_how_often_labels_are_right():
    rng = np.random.default_rng(3)
    logits = rng.standard_normal((20_000, 3)) * 2
    chances = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    labels = (chances.cumsum(axis=1) < rng.random((len(logits), 1))).sum(axis=1)
    assert languages.calibrated(logits * 4, labels) == pytest.approx(4, rel=0.1)
