"""Personal data and secrets: exact patterns against plain regular expressions, learnt ones on unseen texts."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from feedtally.llm import personal_data, secret_scan
from feedtally.llm.arrow import text_buffer
from feedtally.llm.semi_markov import Segment, best_segments
from feedtally.llm.trigrams import TrigramIndex, trigram_query

import pyarrow as pa
import pytest


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    total = 0
    for k, x in enumerate(reversed(digits)):
        x = int(x) * (1 + k % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits_of(m[0])) <= 19 and luhn(digits_of(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits_of(m[0])) <= 15),
}


def made_up(rng: random.Random, pieces: list[str], most: int) -> str:
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, most)))


def test_exact_personal_data_equals_the_plain_patterns():
    rng = random.Random(2)
    pieces = ["a", "b.c", "@", "@", ".", "-", "+", " ", "(", ")", "1", "25", "256", "4", "0", "٣", "é", "+49", "192.168.0.1", "4111 1111 1111 1111", "\n", "%"]
    for _ in range(4_000):
        text = made_up(rng, pieces, 24)
        plain = sorted((kind, *m.span()) for kind, (pattern, fits) in PLAIN.items() for m in re.finditer(pattern, text) if fits(m))
        assert sorted(personal_data.exact_spans(text)) == plain, text


def test_learnt_personal_data_on_unseen_sentences():
    weights = personal_data.trained()
    right = wrong = missed = 0
    for text, spans in personal_data.examples(300, seed=77):
        found = {(x["kind"], x["start"], x["end"]) for x in personal_data.spans_of(text, weights) if not x["base"]}
        right, wrong, missed = right + len(found & set(spans)), wrong + len(found - set(spans)), missed + len(set(spans) - found)
    assert right / (right + wrong) > 0.9 and right / (right + missed) > 0.9


def test_the_best_cut_equals_the_best_of_all_cuts():
    rng = random.Random(6)
    for _ in range(200):
        tokens = rng.randint(1, 7)
        spans = {(a, b) for a, b in ((rng.randrange(tokens), rng.randint(1, tokens)) for _ in range(8)) if a < b}
        segments = [Segment(a, b, kind, (f"{a} {b}",)) for a, b in spans for kind in ("x", "y")]
        weights = {f"{s.kind} {s.features[0]}": rng.uniform(-1, 2) for s in segments}
        score = lambda cut: sum(weights[f"{s.kind} {s.features[0]}"] for s in cut)
        cuts = [[]]
        for segment in segments:
            cuts += [[*cut, segment] for cut in cuts if all(segment.last <= x.first or x.last <= segment.first for x in cut)]
        assert score(best_segments(tokens, segments, weights)) == pytest.approx(max(map(score, cuts)))


def test_personal_data_of_odd_rows(spark):
    rows = [(None, "x"), ("", "x"), ("write to a@b.org, a@b.org", "x"), ("7 " * 60_000, "x")]
    found = personal_data.find(spark.createDataFrame(rows, "text string, personal_data string")).collect()
    assert sorted(len([x for x in row.personal_data if x["kind"] == "email"]) for row in found) == [0, 0, 0, 2]
    assert personal_data.find(spark.createDataFrame([], "text string")).count() == 0


# Made-up credentials in the shapes that the rules look for.
SECRETS = ["password = hunter22", "PASSWD:'abc123'", "api_key=\"xyz.123\"", "Api-key: no", "token ", ":", "=", " ", "AKIA" + "Z9" * 9, "AKIA", "0123456789abcdef" * 2, "abc", "é", "\n",
           "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 20, "xoxb-1234567890-ab", "https://me:secret@host", "ſecret=abcdefgh", "toKen:abcdefg"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    return [None, "", *(made_up(rng, SECRETS, 12) for _ in range(400)), "filler " * 50_000 + "secret=abcdef"]


def test_secrets_equal_a_search_without_an_index(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    found = {row.doc_id: sorted((x.kind, x.start, x.end) for x in row.secrets) for row in secret_scan.find(table).collect()}
    for k, text in enumerate(texts):
        plain = sorted((rule.kind, *m.span()) for rule in secret_scan.RULES for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.least)
        assert found[k] == plain, text


@pytest.mark.parametrize("pattern", ["abcd|xyz", "(foo|ba?r)baz[0-9]+end", "a+b", "(?i:HeLLo) world", "x{3}yz", "[ab]cde", r"no\d?pe!", "(?:optional)?tail"])
def test_trigram_queries_never_lose_a_match(pattern):
    rng = random.Random(pattern)
    rows = [made_up(rng, ["abcd", "xyz", "foo", "bar", "br", "baz7end", "a", "b", "HELLO", "hello world", "xxxyz", "bcde", "nope!", "no3pe!", "optional", "tail", " "], 6) for _ in range(500)]
    index = TrigramIndex([trigram_query(pattern)])
    index.add(*text_buffer(pa.array(rows)))
    candidates = set(index.rows_for(trigram_query(pattern)).tolist())
    assert {k for k, row in enumerate(rows) if re.search(pattern, row)} <= candidates


def test_masked_text_keeps_everything_else(spark):
    table = spark.createDataFrame([("a password=abcdef b",), ("plain",), (None,)], "text string")
    found = secret_scan.find(table)
    assert [row[0] for row in found.select(secret_scan.masked(found["text"], found["secrets"])).collect()] == ["a [SECRET] b", "plain", None]


def test_texts_are_masked_where_they_are_searched(spark):
    # Made-up credentials; the second text's secrets touch.
    texts = ["ä password=abcdef b", "token=password=abcdef, 0123456789abcdef01234567", "plain", "", None]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    found = secret_scan.find(table, mask="[SECRET]")
    assert found.columns == ["text", "secrets", "masked"]
    apart = secret_scan.find(table)
    expected = apart.select("*", secret_scan.masked(apart["text"], apart["secrets"]).alias("masked")).collect()
    assert found.collect() == expected and expected[0].masked == "ä [SECRET] b"


def test_masking_takes_one_python_process_in_each_task(spark, scratch):
    docs = spark.createDataFrame([(1, "plain", 5)], "doc_id long, text string, n_chars long")
    plan = corpus_pipeline.mask_secrets(spark, docs, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_no_part_of_a_private_key_is_left(spark):
    rng = random.Random(12)
    # Made-up keys: random letters between the lines that enclose a real one.
    lines = ["".join(rng.choice("ABCDwxyz0189+/") for _ in range(size)) for size in (64, 64, 64, 22)]
    lines[-1] += "=="
    head, tail = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    locked = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    whole = [[head, *lines, tail], [head, *locked, *lines, tail], [head, *lines], [head, *locked, *lines], [head, *lines[:2], lines[2][:9]]]
    texts = [f"before {mark.join(key)}{after}" for key in whole for mark in ("\n", "\r\n", "\\n", "\n  ", "\n> ") for after in ("", "\nand some words after")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = secret_scan.find(table)
    rows = found.select("doc_id", secret_scan.masked(found["text"], found["secrets"])).collect()
    assert len(rows) == len(texts)
    for doc_id, text in rows:
        assert re.fullmatch(r"before \[SECRET\](\s+and some words after)?", text), (texts[doc_id], text)
        assert text.endswith("after") == texts[doc_id].endswith("after")


@pytest.mark.parametrize("address", ["10[.]0[.]0[.]1", "8[.]8[.]8[.]8", "1 . 1 . 1 . 1", "127(.)0(.)0(.)1", "192[.]168[.]0[.]1"])
def test_short_addresses_that_are_spelt_out(address):
    for text in (address, f"the server {address} was down", f"see {address}, please"):
        found = [(x["kind"], text[x["start"] : x["end"]]) for x in personal_data.spans_of(text, personal_data.trained())]
        assert found == [("ip", address)]


@pytest.mark.parametrize("text", ["steps 1, 2, 3, 4 and so on", "as shown [1] [2] [3] [4] before", "scores 3:1 2:0 in all", "on 1/2/20 or 3/4/21", "rows 1 2 3 4 5 6"])
def test_short_lists_are_no_addresses(text):
    assert personal_data.spans_of(text, personal_data.trained()) == []


# Sentences written by hand; numbers and names are made up.
@pytest.mark.parametrize("text,kind,entity", [
    ("tel 06 12 34 56 78", "phone", "06 12 34 56 78"), ("Telefon 030 1234567", "phone", "030 1234567"), ("teléfono 912 345 678", "phone", "912 345 678"),
    ("call 020 7946 0958", "phone", "020 7946 0958"), ("My number is (020) 7946 0958.", "phone", "(020) 7946 0958"), ("móvil: 612 34 56 78, gracias", "phone", "612 34 56 78"),
    ("Sie erreichen uns unter 0171 2345678 oder per Mail.", "phone", "0171 2345678"), ("Handy 0151/23456789", "phone", "0151/23456789"),
    ("jane [dot] doe [at] example [dot] com", "email", "jane [dot] doe [at] example [dot] com"),
    ("Please write to max(dot)muster(at)post(dot)example(dot)de today", "email", "max(dot)muster(at)post(dot)example(dot)de"),
])
def test_phones_and_addresses_as_people_of_four_languages_write_them(text, kind, entity):
    found = personal_data.spans_of(text, personal_data.trained())
    assert [(x["kind"], text[x["start"] : x["end"]]) for x in found] == [(kind, entity)]


@pytest.mark.parametrize("text", [
    "In 2019 wurden 1234 Stück verkauft.", "We sold 912 345 678 units.", "Le code est 75011 Paris, 12 rue X.", "the years 1999 2001 2015", "un prix de 12 500 000 euros", "am 12.03.2021 um 14:30",
    "order 4500123456 shipped", "version 1.2.3 build 20230405"])
def test_other_numbers_of_everyday_texts_are_left_alone(text):
    assert personal_data.spans_of(text, personal_data.trained()) == []
