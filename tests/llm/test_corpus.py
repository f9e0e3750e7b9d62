"""Source mixing, quality rules, packing, revisits and the whole pipeline on small tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedtally.llm import mixing, packing, quality_rules, revisits
from feedtally.llm.differencing import balanced_sets
from feedtally.llm.tokens import encode

WORD = r"[^\x20\x09-\x0D]+"


def filled(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Targets by sharing again and again what limited sources leave."""
    targets, left, free = {}, sum(sizes.values()), set(sizes)
    while free:
        share = {x: left * weights[x] / sum(weights[y] for y in free) for x in free}
        over = {x for x in free if share[x] > most * sizes[x]}
        if not over:
            return targets | share
        targets |= {x: most * sizes[x] for x in over}
        left -= sum(most * sizes[x] for x in over)
        free -= over
    return targets


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_the_targets(spark, seed):
    rng = random.Random(seed)
    sources = [None, *"abcdefg"[: rng.randint(1, 7)]]
    weights = {x: rng.randint(1, 5) for x in sources}
    rows = [(k, x, rng.choice([0, 1, 7, 90]), "x") for x in sources for k in rng.sample(range(1_000), rng.choice([3, 40, 200]))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    table = spark.createDataFrame(list(weights.items()), "source string, weight long")
    mixed = mixing.mix(docs.drop("target"), table).collect()
    sizes, taken = Counter(), Counter()
    for doc_id, source, size, _ in rows:
        sizes[source] += size
    for row in mixed:
        taken[row.source] += row.copies * row["size"] + row.part
        assert row.source_size == sizes[row.source] and row.copies * row["size"] + row.part <= 3 * row["size"]
    goal = filled(dict(sizes), weights)
    assert len(mixed) == len(rows)
    for row in mixed:
        assert row.target == pytest.approx(goal[row.source])
    assert all(abs(taken[x] - goal[x]) <= 2 for x in sources)
    assert sorted(mixed, key=repr) == sorted(mixing.mix(docs.drop("target").repartition(5), table).collect(), key=repr)


def measures(text: str | None) -> tuple:
    text = text or ""
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often, inside = Counter(windows), set()
    for k, window in enumerate(windows):
        if often[window] > 1:
            inside.update(range(k, k + 5))
    return len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_equal_a_plain_count(spark):
    rng = random.Random(11)
    texts = [None, "", "\n\n", "𝒳é " * 9, "word " * 12]
    texts += ["".join(rng.choice(["ab", "cd", "#", "ef gh", " ", " ", "\n", " ", "\x0b", "ab cd ef gh ij ", "𝒳"]) for _ in range(rng.randint(1, 80))) for _ in range(150)]
    rows = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in rows:
        plain = measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain, texts[row.doc_id]
        assert row.base_failed == (plain[0] < 10 or 100 * plain[4] > 20 * plain[0])
        assert not (row.base_failed and row.kept)


def test_differencing_keeps_sets_nearly_equal():
    rng = np.random.default_rng(2)
    for sets in (1, 2, 7):
        sizes = rng.integers(1, 500, 400)
        sums = np.bincount(balanced_sets(sizes, sets), sizes, sets)
        assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 20


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(3)
    texts = [None, "", "<|endoftext|> as text", "a" * 5_000, *(" ".join(rng.choice(["the", "Haus", "été", "42", "\n"]) for _ in range(rng.randint(1, 4_000))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(2)
    pieces, windows = defaultdict(list), defaultdict(list)
    for row in packing.pack(docs).collect():
        pieces[row.doc_id].append(row)
        windows[row.sequence_id].append(row)
    for doc_id, text in enumerate(texts):
        own = sorted(pieces[doc_id], key=lambda x: x.start)
        ids = np.frombuffer(b"".join(x["ids"] for x in own), "<u4").tolist()
        assert ids == [*encode(text or ""), 1] and own[0].doc_tokens == len(ids)
        assert [x.start for x in own] == np.cumsum([0, *(x.length for x in own[:-1])]).tolist()
    for rows in windows.values():
        rows.sort(key=lambda x: x.offset)
        assert [x.offset for x in rows] == np.cumsum([0, *(x.length for x in rows[:-1])]).tolist()
        assert sum(x.length for x in rows) <= packing.WINDOW
    assert packing.pack(docs.where("false")).count() == 0


def test_token_ids_equal_the_tokenizer_file():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choice(["it's", " we'LL", "é", "é", "  ", "\n\n", "\t", "١٢", "漢字", "🙂", "x1", "--", " ", "\x1c", "ß", "<|", "|>"]) for _ in range(rng.randint(0, 20)))
        assert encode(text) == whole.encode(text, add_special_tokens=False).ids, text


def test_revisits_find_the_latest_earlier_response(spark):
    rng, start = random.Random(9), datetime(2024, 1, 1)
    urls = ["http://www.a.org/x/", "https://A.org/x#top", "http://a.org/x?utm_source=q", "http://b.org", None]
    rows = []
    for k in range(300):
        headers = {rng.choice(["ETag", "etag"]): f'"{rng.randint(1, 2)}"', "X-From": str(k), "Content-Length": str(k)} if rng.random() < 0.8 else None
        rows.append((k, rng.choice(urls), start + timedelta(minutes=rng.randint(0, 400)) if k else None, rng.choice([200, 304, 304, 500]), headers))
    found = {row.record_id: row for row in revisits.resolve(spark.createDataFrame(rows, "record_id long, url string, captured timestamp, status int, headers map<string,string>")).collect()}
    page = {url: "b" if url and "b.org" in url else "a" for url in urls}
    tag = lambda headers: next((v for k, v in (headers or {}).items() if k.lower() == "etag"), None)
    assert len(found) == sum(row[3] == 304 for row in rows)
    for record_id, url, captured, status, headers in rows:
        if status == 304:
            earlier = [x for x in rows if x[3] == 200 and url and x[1] and captured and x[2] and page[x[1]] == page[url] and x[2] < captured]
            last = max(earlier, key=lambda x: (x[2], x[0]), default=None)
            outcome = "missing" if not last else "resolved" if tag(headers) in (None, tag(last[4])) else "changed"
            row = found[record_id]
            assert (row.outcome, row.response_id) == (outcome, last and last[0])
            if outcome == "resolved" and headers and last[4]:
                assert row.headers["x-from"] == str(record_id) and row.headers["content-length"] == str(last[0])


def test_revisits_are_resolved_row_by_row(spark):
    at = lambda minute: datetime(2024, 1, 1, 0, minute)
    rows = [(5, "http://a.org", at(0), 200, {"ETag": "1", "X": "a"}), (5, "http://b.org", at(0), 200, {"ETag": "2", "X": "b"}),
            (5, "http://a.org", at(1), 304, None), (5, "http://b.org", at(1), 304, None), (5, "http://b.org", at(1), 304, None), (None, "http://a.org", at(2), 304, None),
            (None, "http://c.org", at(0), 200, {"X": "c"}), (8, "http://c.org", at(3), 304, None)]
    schema = "record_id long, url string, captured timestamp, status int, headers map<string,string>"
    found = revisits.resolve(spark.createDataFrame(rows, schema)).collect()
    assert sorted((row.url, row.record_id or 0, row.outcome, row.response_id or 0, row.headers["x"]) for row in found) == [
        ("http://a.org", 0, "resolved", 5, "a"), ("http://a.org", 5, "resolved", 5, "a"), ("http://b.org", 5, "resolved", 5, "b"),
        ("http://b.org", 5, "resolved", 5, "b"), ("http://c.org", 8, "resolved", 0, "c")]
    assert revisits.resolve(spark.createDataFrame([], schema)).count() == 0


def test_a_mix_replaces_columns_named_like_its_own(spark):
    names = ["source_size", "target", "copies", "part", "whole", "held", "weight", "rest"]
    docs = spark.createDataFrame([(k, "ab"[k % 2], 5, *["x"] * len(names)) for k in range(20)], f"doc_id long, source string, size long, {', '.join(f'{x} string' for x in names)}")
    mixed = mixing.mix(docs, spark.createDataFrame([("a", 1), ("b", 1)], "source string, weight int"))
    rows = mixed.select("doc_id", "target", "copies", "part", "source_size", "whole", "held", "weight", "rest").collect()
    assert len(rows) == 20 and all((row.target, row.copies, row.source_size, row.whole, row.held, row.weight, row.rest) == (50.0, 1, 50, "x", "x", "x", "x") for row in rows)
    assert mixing.mix(docs.where("false"), spark.createDataFrame([], "source string, weight int")).count() == 0


def test_the_cascade_keeps_what_every_rule_keeps(spark):
    rng = random.Random(13)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    marks = [word, lambda: word().upper(), lambda: "#", lambda: word() + "...\n", lambda: f"\n- {word()}", lambda: "\nsame line\n", lambda: word() * 9]
    texts = [None, ""]
    for _ in range(300):
        often, rare = rng.choice(marks), rng.choice(marks)
        texts.append(" ".join(rng.choice([word, word, often, often, rare])() for _ in range(rng.randint(8, 60))))
    judged = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    every = F.lit(True)
    for rule in quality_rules.RULES.values():
        every &= ~F.coalesce(F.expr(rule), F.lit(False))
    rows = judged.select("base_failed", "kept", every.alias("every")).collect()
    assert all(row.kept == (not row.base_failed and row.every) for row in rows)
    assert 20 < sum(row.kept for row in rows) < 280 and any(not row.kept and not row.base_failed for row in rows)
    assert quality_rules.judge(judged.where("false")).count() == 0


def test_many_empty_and_short_texts_are_packed_in_bounded_groups(spark, monkeypatch):
    from feedtally.llm import packing as module

    seen = []
    monkeypatch.setattr(module, "balanced_sets", lambda sizes, sets: seen.append(len(sizes) * sets) or balanced_sets(sizes, sets))
    monkeypatch.setattr(module, "NUMBERS", 1 << 14)
    pieces = [("", np.zeros(1), k) for k in range(9)]
    assert len(module._placed([(k, 0, x, 1) for _, x, k in pieces], 4, 0)[0]) == 9 and seen
    docs = spark.range(60_000).selectExpr("id as doc_id", "case when id % 3 = 0 then 'a' when id % 3 = 1 then '' end as text").coalesce(1)
    windows = packing.pack(docs).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("pieces")).collect()
    assert sum(row.pieces for row in windows) == 60_000 and sum(row.n for row in windows) == 80_000
    assert max(row.n for row in windows) <= 2_048 and len(windows) <= 1.05 * 80_000 / 2_048 + 1


def test_pipeline_drops_copies_and_masks_secrets(spark, scratch):
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)) for _ in range(40)]
    rows = [(k, text, "en", "ab"[k % 2], len(text or "")) for k, text in enumerate([*texts, *texts[:5], None, f"{texts[0][:200]} password=abcdef1"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert clean.count() == len(rows) and clean.columns == docs.columns
    single = corpus_pipeline.drop_near_copies(spark, docs, scratch)
    assert sorted(row.doc_id for row in single.collect()) == [*range(40), 45, 46]
    masked = corpus_pipeline.mask_secrets(spark, docs, scratch)
    assert masked.where(F.col("text").contains("password=")).count() == 0 and masked.count() == len(rows)
    pieces = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} <= {*range(40), 45, 46}
    assert pieces.count() > 30


def test_texts_four_fifths_alike_are_near_copies(spark, scratch):
    rng = random.Random(14)
    rows = []
    for k in range(60):
        words = ["".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(49 + k % 12)]
        changed = [*words[:20], "changed", *words[21:]]
        # One changed word in the middle replaces five of the shingles: 80 to 83 percent stay shared.
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(row.doc_id for row in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()) == list(range(0, 120, 2))


def test_one_row_of_each_group_stays_whatever_the_ids(spark, scratch):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(30)) for name in "abcd")
    rows = [(7, one), (7, one), (3, one), (None, one), (3, two), (None, three), (None, three), (5, four), (5, four), (None, None), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(row) for row in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()]
    assert Counter(kept) == Counter([(3, one), (3, two), (None, three), (5, four), (None, None), (None, None), (8, "")])
