"""Toxicity and quality grades on held-out texts, and misspellings against an edit distance."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedtally.llm import quality_grades, toxicity
from feedtally.llm.spelling import FuzzyLexicon

INSULTS = "grumblewort snarkfiend blightmouth dunderhex vilespawn".split()  # made up for the test


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i, *row[1:]], row
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


def test_misspelt_terms_are_those_within_one_edit():
    rng = random.Random(8)
    terms = ["".join(rng.choice("abc") for _ in range(rng.randint(5, 7))) for _ in range(6)]
    lexicon = FuzzyLexicon([(term, False, 1.0) for term in terms])
    for _ in range(4_000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 8)))
        exact, edited = lexicon.match(word)
        nearest = min(edits(word, term) for term in terms)
        assert (exact > 0, exact > 0 or edited > 0) == (nearest == 0, nearest <= 1), word


@pytest.fixture(scope="module")
def rated(spark):
    """Documents of which some insult the reader; odd ids are graded by how many long words they hold."""
    rng = random.Random(6)
    common = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [(None, "text without id", "x"), (-1, None, "x"), (-2, "", "x")], [(-1, None, None), (None, 1, 2)]
    for k in range(600):
        words, toxic, grade = rng.choices(common, k=rng.randint(20, 80)), k % 4 == 0, k % 3
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        words += ["zq" * 3] * (grade * len(words) // 3)
        rng.shuffle(words)
        docs.append((k, " ".join(words), "x"))
        labels.append((k, int(toxic), grade))
    return spark.createDataFrame(docs, "doc_id long, text string, toxicity string"), spark.createDataFrame(labels, "doc_id long, toxic int, grade int")


def test_toxicity_of_held_out_texts(rated):
    docs, labels = rated
    model = toxicity.fit(docs, labels)
    scored = toxicity.score(docs, model).join(labels, "doc_id").where(~toxicity.in_training(docs["doc_id"]) & labels["toxic"].isNotNull()).collect()
    assert len(scored) > 60 and all(0 <= row["toxicity"] <= 1 for row in scored)
    assert sum((row["toxicity"] >= 0.5) == bool(row["toxic"]) for row in scored) >= 0.95 * len(scored)
    assert all(row["toxicity"] < 0.5 for row in toxicity.score(docs, model).where("text is null or text = ''").collect())


def test_quoted_insults_weigh_less():
    terms = tuple((x, False, 3.0) for x in INSULTS)
    plain, quoted = (toxicity._matches(text, toxicity._matcher(terms))[0] for text in ("you are a snarkfiend", 'the word "snarkfiend" was written here'))
    assert plain > quoted > 0


def test_without_labels_nothing_is_toxic(rated):
    docs, labels = rated
    assert toxicity.score(docs, toxicity.fit(docs, labels.where("false"))).where("toxicity >= 0.5").count() == 0


def test_grades_of_texts_left_out_of_training(rated):
    docs, labels = rated
    graded = quality_grades.grade(docs, quality_grades.fit(docs, labels.where("doc_id % 5 <> 0")), least=1)
    rows = graded.join(labels, "doc_id").where("doc_id >= 0 and doc_id % 5 = 0").collect()
    assert sum(round(row["expected_grade"]) == row["grade"] for row in rows) >= 0.9 * len(rows)
    assert sum((row["tail"] >= 0.5) == (row["grade"] >= 1) for row in rows) >= 0.9 * len(rows)
    assert graded.count() == docs.count()
    assert quality_grades.grade(docs, quality_grades.fit(docs, labels.where("false"))).where("expected_grade > 0.01").count() == 0


def test_misspellings_count_by_a_terms_own_weight():
    lexicon = FuzzyLexicon([("grumblewort", False, 7.5), ("snarkfiend", False, 3.2), ("blightmo", True, 3.2), ("vilespawn", False, 2.5)], fuzzy_weight=3.0)
    assert [lexicon.match(word) for word in ("grumblwort", "snrkfiend", "bligtmouth", "vilespwn")] == [(0.0, 7.5), (0.0, 3.2), (0.0, 3.2), (0.0, 0.0)]


def test_misspelt_insults_of_held_out_texts_in_every_language(spark):
    rng = random.Random(21)
    # Made up for the test; some clean texts hold the rarer languages' insults too.
    insults = {"en": INSULTS[:3], "de": ["knarzwicht", "muffelkopp", "schlurfnase"], "fr": ["grognardeau", "pouachinet", "vilebrique"], "es": ["zopencudo", "malandrajo", "bribonazo"]}
    docs, labels, kinds = [], [], {}
    for k in range(1_000):
        lang = ["en", "en", "de", "fr", "es"][k % 5]
        toxic = k // 5 % 4 == 0
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 6))) for _ in range(40)]
        used = rng.sample(insults[lang], 3) if toxic else [rng.choice(insults[lang])] if lang != "en" and k // 5 % 20 == 1 else []
        for word in used:
            words.insert(rng.randrange(len(words)), word)
        docs.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
        kinds[k] = lang, toxic, bool(used)
    table, known = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(table, known)
    misspelt = [(k, " ".join(x[:2] + x[3:] if x in insults[kinds[k][0]] else x for x in text.split())) for k, text in docs]
    held_out = toxicity.score(spark.createDataFrame(misspelt, "doc_id long, text string"), model).where(~toxicity.in_training(F.col("doc_id"))).collect()
    for lang in insults:
        marked = [row.toxicity >= 0.5 for row in held_out if kinds[row.doc_id][:2] == (lang, True)]
        assert len(marked) > 3 and sum(marked) >= 0.9 * len(marked), lang
    assert not any(row.toxicity >= 0.5 for row in held_out if not kinds[row.doc_id][2])
