"""Raw feed lines: Spark parsing against a plain-Python parse of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest

from pyspark.sql import types as T

from feedtally.feeds import FEEDS
from feedtally.plans import feed_files
from feedtally.sources import feed_lines as fl

INT_RANGE = {"poradi_davky": 2**31, "pocet_davek": 2**63, "volna_kapacita": 2**63,
             "maximalni_kapacita": 2**63}


def python_header_ok(feed: str, text: str) -> bool:
    if text.startswith("﻿"):
        text = text[1:]
    return text.split(",") == FEEDS[feed].columns


def python_parse(feed: str, text: str):
    """(reason, values) for one data line, parsed with the csv module."""
    spec = FEEDS[feed]
    fields = next(csv.reader([text]))
    if len(fields) != len(spec.columns):
        return "field_count", None
    values = [f if f != "" else None for f in fields]
    out, bad_date, bad_int = [], False, False
    for name, v in zip(spec.columns, values):
        if v is not None and name in spec.date_fields:
            try:
                ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) is not None
                v = dt.date.fromisoformat(v) if ok else None
            except ValueError:
                v = None
            bad_date |= v is None
        elif v is not None and name in spec.integer_fields:
            if re.fullmatch(r"[+-]?[0-9]+", v) and -INT_RANGE[name] <= int(v) < INT_RANGE[name]:
                v = int(v)
            else:
                v, bad_int = None, True
        out.append(v)
    if bad_date:
        return "date", None
    if bad_int:
        return "integer", None
    return None, tuple(out)


def brute_force(lines):
    by_file: dict[int, list] = {}
    for r in lines:
        by_file.setdefault(r.file_id, []).append(r)
    accepted, rejected, headers = {}, [], {}
    for file_id, rows in by_file.items():
        rows.sort(key=lambda r: r.line_no)
        feed = rows[0].feed
        header = [r for r in rows if r.line_no == 1]
        ok = bool(header) and python_header_ok(feed, header[0].text)
        headers[file_id] = ok
        if not ok:
            continue
        for r in rows:
            if r.line_no == 1:
                continue
            reason, values = python_parse(feed, r.text)
            if reason:
                rejected.append((file_id, r.line_no, feed, reason, r.text))
            else:
                accepted.setdefault(feed, []).append((file_id, r.line_no) + values)
    return headers, accepted, rejected


# Made-up raw lines covering quoting, byte-order marks and malformed fields.
ODD_LINES = [
    (901, "reservations", 1, "﻿datum,ockovaci_misto_id,ockovaci_misto_nazev,kraj_nuts_kod,"
                             "kraj_nazev,volna_kapacita,maximalni_kapacita,kalendar_ockovani"),
    (901, "reservations", 2, '2021-03-01,s1,"Site, with comma",QX1, Kraj ,5,10,K1'),
    (901, "reservations", 3, '2021-03-01,s1,"He said ""hi""",QX1,Kraj,-5,+10,NA'),
    (901, "reservations", 4, "2021-02-30,s1,Name,QX1,Kraj,5,10,K1"),
    (901, "reservations", 5, "2021-03-01,s1,Name,QX1,Kraj, 5,10,K1"),
    (901, "reservations", 6, "2021-03-01,s1,Name,QX1,Kraj,5,10"),
    (901, "reservations", 7, "2021-03-01,s1,Name,QX1,Kraj,5,10,K1,extra"),
    (901, "reservations", 8, "0000-00-00,s1,Name,QX1,Kraj,,,"),
    (901, "reservations", 9, "2021-03-01,s1,,QX1,Kraj,99999999999999999999,1,K1"),
    (902, "reservations", 1, "datum,ockovaci_misto_id,ockovaci_misto_nazev,KRAJ_NUTS_KOD,"
                             "kraj_nazev,volna_kapacita,maximalni_kapacita,kalendar_ockovani"),
    (902, "reservations", 2, "2021-03-01,s1,Name,QX1,Kraj,5,10,K1"),
]


@pytest.fixture(scope="module")
def lines(spark, sf001):
    table = feed_files.load_lines(spark, sf001)
    odd = spark.createDataFrame(ODD_LINES, table.schema)
    return table.unionByName(odd)


def test_headers_and_loads_match_a_python_parse(spark, lines):
    headers, accepted, rejected = brute_force(lines.collect())
    got_headers = {r.file_id: r.ok for r in fl.header_check(lines).collect()}
    assert got_headers == headers
    for feed in FEEDS:
        got = [tuple(r) for r in fl.load_feed(lines, feed).collect()]
        assert sorted(got, key=repr) == sorted(accepted.get(feed, []), key=repr)
    got_rejected = [tuple(r) for r in fl.rejected_lines(lines).collect()]
    assert sorted(got_rejected) == sorted(rejected)


def test_odd_lines_are_parsed_as_specified(spark, lines):
    odd = lines.where("file_id >= 900")
    loaded = {r.line_no: r for r in fl.load_feed(odd, "reservations").collect()}
    assert loaded[2].ockovaci_misto_nazev == "Site, with comma"
    assert loaded[2].kraj_nazev == " Kraj "
    assert loaded[3].ockovaci_misto_nazev == 'He said "hi"'
    assert (loaded[3].volna_kapacita, loaded[3].maximalni_kapacita) == (-5, 10)
    assert loaded[3].kalendar_ockovani == "NA"
    reasons = {r.line_no: r.reason for r in fl.rejected_lines(odd).collect()}
    assert reasons == {4: "date", 5: "integer", 6: "field_count", 7: "field_count",
                       8: "date", 9: "integer"}
    assert {r.file_id: r.ok for r in fl.header_check(odd).collect()} == {901: True, 902: False}


def test_loaders_keep_rejected_files_and_lines(spark, lines, tmp_path):
    load = feed_files.load_from_lines(lines, "reservations")
    feed_files.keep_rejects(load, str(tmp_path))
    files = spark.read.parquet(str(tmp_path / "rejected_files")).collect()
    assert 902 in {r.file_id for r in files}
    bad = next(r for r in files if r.file_id == 902)
    assert "KRAJ_NUTS_KOD" in bad.found and "kraj_nuts_kod" in bad.expected
    kept = {(r.file_id, r.line_no): r.reason
            for r in spark.read.parquet(str(tmp_path / "rejected_lines")).collect()}
    assert kept[(901, 4)] == "date" and kept[(901, 6)] == "field_count"


def test_one_pass_load_stores_the_same_rows_and_rejects(spark, lines, tmp_path):
    for feed in FEEDS:
        expected = feed_files.load_from_lines(lines, feed)
        out = tmp_path / feed
        accepted = feed_files.store_load(lines, feed, str(out))
        assert accepted.columns == expected.accepted.columns
        assert sorted((tuple(r) for r in accepted.collect()), key=repr) == sorted(
            (tuple(r) for r in expected.accepted.collect()), key=repr
        )
        kept = sorted(tuple(r) for r in spark.read.parquet(str(out / "rejected_lines")).collect())
        assert kept == sorted(tuple(r) for r in expected.rejected_lines.collect())
        files = sorted(tuple(r) for r in spark.read.parquet(str(out / "rejected_files")).collect())
        assert files == sorted(tuple(r) for r in expected.rejected_files.collect())


def test_long_fields_and_line_ends_inside_values(spark):
    from pyspark.sql import functions as F

    from feedtally.sources import feed_lines as fl

    long, quotes = "x," * 100_000, '""' * 50_000
    lines = spark.createDataFrame([(f'"{long}",b',), (f'"{quotes}",b',)], "text string")
    fields = lines.select(F.transform(fl.split_fields(F.col("text")), fl.decode_field)).collect()
    assert [r[0] for r in fields] == [[long, "b"], ['"' * 50_000, "b"]]
    values = spark.createDataFrame([("5",), ("5\r",), ("5\n",), (" 5",)], "v string")
    assert [r[0] for r in values.select(fl.parse_integer(F.col("v"), T.LongType())).collect()] == [5, None, None, None]
    days = spark.createDataFrame([("2021-01-02",), ("2021-01-02\n",), ("2021-01-02\r",)], "v string")
    assert [r[0] is not None for r in days.select(fl.parse_date(F.col("v"))).collect()] == [True, False, False]


def test_unknown_names_are_counted_by_line_and_file(spark):
    from feedtally.operators.dictionary import Dictionary
    from feedtally.sources import feed_lines as fl

    header = ",".join(FEEDS["doses"].columns)
    # Made-up names; file 3 has a wrong header and its names don't count.
    files = {1: ["Vaxa", "Nova", "Nova", "", "vaxa"], 2: ["Nova", "\"Nova, new\""], 3: ["Nova"]}
    rows = []
    for file_id, names in files.items():
        rows.append((file_id, "doses", 1, header if file_id < 3 else header.upper()))
        rows += [(file_id, "doses", k, f"x,2021-01-02,{name},,1,,,,,5") for k, name in enumerate(names, 2)]
    rows.append((1, "doses", 9, "too,few,Other"))
    lines = spark.createDataFrame(rows, "file_id long, feed string, line_no int, text string")
    known = Dictionary(spark.createDataFrame([("Vaxa", "Pi", False)], "raw_name string, label string, single_dose boolean"))
    found = [tuple(r) for r in fl.unknown_names_in_files(lines, known).collect()]
    assert found == [("Nova", 3, 2), ("Nova, new", 1, 1), ("vaxa", 1, 1)]
