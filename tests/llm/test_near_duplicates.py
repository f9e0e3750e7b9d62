"""Near-duplicate texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import Row

from feedtally.llm import near_texts, near_vectors

KINDS = "doc_id long, text string, component_id string"


def shingles(text: str | None, width: int = 5) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def smallest_reached(ids: list, linked) -> list:
    """For each row the smallest id that links reach, itself included."""
    group = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if group[a] != group[b] and linked(a, b):
                group = [group[b] if x == group[a] else x for x in group]
    return [min(ids[b] for b in range(len(ids)) if group[b] == group[a]) for a in range(len(ids))]


def made_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgÉß") for _ in range(rng.randint(1, 6)))
    texts: list[str | None] = [None, "", " \t\n", "one two", "One  TWO", "one two three four five", " ", "x " * 3_000, "x " * 20]
    shared = " ".join(word() for _ in range(60))
    for _ in range(25):
        words = [word() for _ in range(rng.randint(4, 150))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = word()
            texts.append(rng.choice([" ", "\n"]).join(changed).upper() if rng.random() < 0.2 else " ".join(changed))
    return texts + [f"{shared} {word()}" for _ in range(20)]


def test_texts_are_grouped_as_by_comparing_all_pairs(spark):
    texts = made_texts(3)
    ids = random.Random(1).sample(range(10_000), len(texts))
    sets = [shingles(x) for x in texts]

    def linked(a: int, b: int) -> bool:
        shared = len(sets[a] & sets[b])
        return shared > 0 and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared)

    docs = spark.createDataFrame([(i, x, "kept out of the way") for i, x in zip(ids, texts)], KINDS)
    found = {row.doc_id: row for row in near_texts.near_duplicates(docs).collect()}
    assert len(found) == len(ids)
    for doc_id, own, least in zip(ids, sets, smallest_reached(ids, linked)):
        assert found[doc_id] == Row(doc_id=doc_id, n_shingles=len(own), component_id=least, kept=doc_id == least)


def test_repeated_rows_and_null_ids_and_empty_tables(spark):
    text = "a text that is long enough to have shingles of its own"
    rows = [(4, text, ""), (4, text, ""), (None, text, ""), (9, None, "")]
    found = near_texts.near_duplicates(spark.createDataFrame(rows, KINDS)).collect()
    assert sorted((row.doc_id or 0, row.component_id, row.kept) for row in found) == [(0, 4, False), (4, 4, True), (4, 4, True), (9, 9, True)]
    assert near_texts.near_duplicates(spark.createDataFrame([], KINDS)).count() == 0


def test_vectors_are_linked_as_by_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((120, 16))
    near = np.concatenate([base[rng.integers(0, 120, 150)] + rng.standard_normal((150, 16)) * rng.choice([0.0, 0.2, 0.45], (150, 1)), base])
    vectors = [[float(np.float32(x)) for x in row] for row in near]
    vectors += [vectors[0]] * 3 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    ids = rng.permutation(5_000)[: len(vectors)].tolist()
    table = spark.createDataFrame(list(zip(ids, vectors, ["x"] * len(ids))), "vec_id long, embedding array<float>, node string")
    usable = [bool(x) and None not in x and bool(np.isfinite(x).all() and np.any(x)) for x in vectors]
    units = np.array([np.array(x) / np.linalg.norm(x) if good else np.zeros(16) for x, good in zip(vectors, usable)])
    close = (units @ units.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    found = {row.vec_id: row for row in near_vectors.near_duplicates(table).collect()}
    assert [found[x].n_links for x in ids] == close.sum(axis=1).tolist()
    least = smallest_reached(ids, lambda a, b: close[a, b])
    assert [found[x].component_id for x in ids] == least
    assert [found[x].kept for x in ids] == [x == y for x, y in zip(ids, least)]
    assert near_vectors.near_duplicates(table.where("false")).count() == 0


@pytest.mark.parametrize("rank", [3, 5, 8, 64])
def test_near_vectors_meet_in_a_cell_whatever_their_rank(rank):
    rng = np.random.default_rng(rank)
    inner = rng.standard_normal((2_000, rank))
    units = np.concatenate([inner, inner + 0.4 * rng.standard_normal(inner.shape)]) @ rng.standard_normal((rank, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    tables = near_vectors.choose_tables(units, 50_000, 0.9)
    homes = [near_vectors.cells_of(units, table) for table in tables]
    one, two = np.nonzero(np.triu(units @ units.T >= 0.9, 1))
    met = np.any([home[one] == home[two] for home in homes], axis=0)
    assert len(met) > 1_000 and met.mean() >= 0.999
    compared = sum((home[:, None] == home).mean() for home in homes)
    # Where vectors fill few dimensions, a good part of all pairs is close; where they fill many, few are compared.
    assert compared < (0.15 if rank == 64 else 1.01)


def test_comparisons_grow_with_the_number_of_vectors_and_not_its_square():
    rng = np.random.default_rng(2)
    units = rng.standard_normal((6_000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    work = []
    for count in (20_000, 20_000_000):
        homes = [near_vectors.cells_of(units, table) for table in near_vectors.choose_tables(units, count, 0.9)]
        pairs = sum(((sizes := np.bincount(np.unique(home, return_inverse=True)[1]).astype(float)) * (sizes - 1)).sum() for home in homes)
        work.append(count * pairs / len(units) ** 2)
    assert work[1] < 20 * work[0]


def test_repeated_and_missing_vector_ids(spark):
    near = [1.0, 0.1, 0.0]
    rows = [(7, [1.0, 0.0, 0.0]), (7, [1.0, 0.0, 0.0]), (7, near), (None, near), (9, [0.0, 0.0, 1.0]), (3, None)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((row.vec_id or 0, row.n_links, row.component_id, row.kept) for row in found) == [
        (0, 3, 7, False), (3, 0, 3, True), (7, 3, 7, True), (7, 3, 7, True), (7, 3, 7, True), (9, 0, 9, True)]
