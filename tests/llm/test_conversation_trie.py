"""The trie of conversation prefixes against one that compares all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from feedtally.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def nodes_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every distinct prefix, described by comparing it with all others."""
    prefixes = {tuple(turns[:depth]) for turns in conversations.values() for depth in range(len(turns) + 1)}
    members = {p: sorted(c for c, turns in conversations.items() if tuple(turns[: len(p)]) == p) for p in prefixes}
    children = {p: [q for q in prefixes if len(q) == len(p) + 1 and q[: len(p)] == p] for p in prefixes}
    found = []
    for p in prefixes:
        subtree = [q for q in prefixes if q[: len(p)] == p]
        ends = ",".join(str(c) for c in members[p] if len(conversations[c]) == len(p))
        found.append((
            members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]),
            sum(not children[q] for q in subtree), sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in subtree if q),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("most", [1, 7, 4_096])
def test_nodes_equal_those_found_by_comparing_all_prefixes(spark, most):
    rng = random.Random(most)
    # Short chat turns made up for the test; texts and roles that run together must stay apart.
    said = [("user", "hi"), ("user", "où?"), ("userh", "i"), ("bot", ""), (None, "x"), ("", None), ("bot", "ß" * 400)]
    conversations = {c: [rng.choice(said[: rng.choice([1, 2, 7])]) for _ in range(rng.randint(0, 6))] for c in rng.sample(range(-50, 5_000), 90)}
    conversations |= {c: [said[0], said[1]] for c in range(6_000, 6_040)}
    rows = [(c, None if at == 0 else at, *turn, "x") for c, turns in conversations.items() for at, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, *conversations, None]], "conv_id long")
    trie = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], TURNS), ids, most)
    plain = {c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()}
    assert sorted(map(tuple, trie.collect()), key=str) == nodes_of(plain)


def test_repeated_rows_are_turns_and_an_empty_table_has_no_nodes(spark):
    rows = spark.createDataFrame([(4, 1, "user", "hi", "x")] * 3 + [(5, 1, "user", "hi", "x")], TURNS)
    assert sorted((row.depth, row.conv_id, row.n_convs, row.saved_tokens) for row in prefix_trie(rows).collect()) == [
        (0, 4, 2, 2), (1, 4, 2, 2), (2, 4, 1, 0), (3, 4, 1, 0)]
    assert prefix_trie(rows.where("false")).count() == 0
