"""Generic operators on small made-up frames, checked against plain-Python answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtally.functions.columns import csv_field, csv_text
from feedtally.operators.aggregates import (
    category_values,
    cells_long,
    matrix_body,
    running_total,
)
from feedtally.plans import doses

from .helpers import rows_of


def test_global_running_total_spans_months_like_a_python_prefix_sum(spark):
    rng = random.Random(7)
    start = dt.date(2020, 12, 20)
    rows = [(start + dt.timedelta(days=i), rng.randint(-5, 50)) for i in range(0, 400, 3)]
    df = spark.createDataFrame(rows, "d date, v long").repartition(5)
    got = [(r.d, r.total) for r in running_total(df, "d", {"total": "v"}).orderBy("d").collect()]
    acc, expected = 0, []
    for d, v in rows:
        acc += v
        expected.append((d, acc))
    assert got == expected


def test_keyed_running_total(spark):
    rows = [("a", dt.date(2021, 1, i), i) for i in range(1, 6)] + [("b", dt.date(2021, 1, 3), 10)]
    df = spark.createDataFrame(rows, "k string, d date, v long")
    got = {(r.k, r.d): r.t for r in running_total(df, "d", {"t": "v"}, ["k"]).collect()}
    assert got[("a", dt.date(2021, 1, 5))] == 15 and got[("b", dt.date(2021, 1, 3))] == 10


def test_cells_pair_every_row_key_with_every_column_value(spark):
    reduced = spark.createDataFrame(
        [(1, "x", 5), (1, "y.z", 6), (2, "x", 7), (3, "Ž a", 1)], "r int, c string, v long"
    )
    values = category_values(reduced, "c")
    assert values == ["x", "y.z", "Ž a"]
    cells = cells_long(reduced, ["r"], "c", "v", fill=0)
    got = sorted(tuple(r) for r in cells.collect())
    assert got == [(1, "x", 5), (1, "y.z", 6), (1, "Ž a", 0), (2, "x", 7), (2, "y.z", 0),
                   (2, "Ž a", 0), (3, "x", 0), (3, "y.z", 0), (3, "Ž a", 1)]


def test_matrix_lines_fill_every_gap(spark):
    names = [f"n{k:05}" for k in range(10_001)]
    rows = [(1, "a", names[3], 7), (1, "a", names[-1], 8), (2, None, names[0], 9)]
    rows += [(3, "b,c", x, 1) for x in names]
    reduced = spark.createDataFrame(rows, "r int, s string, c string, v long")
    body, header = matrix_body(reduced, ["r", "s"], "c", "v", names, fill=0)
    lines = {row.r: row.text.split(",") for row in body.collect()}
    assert header.split(",") == ["r", "s", *names]
    assert lines[1] == ["1", "a", "0", "0", "0", "7", *["0"] * 9_996, "8"]
    assert lines[2] == ["2", "", "9", *["0"] * 10_000]
    assert lines[3] == ["3", '"b', 'c"', *["1"] * 10_001]


def test_csv_field_quotes_exactly_what_needs_quotes(spark):
    values = ["plain", "a,b", 'q"q', " lead", "trail ", "tab\t", "Čř", "", None, "x\ny"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(csv_field(F.col("s"), T.StringType())).collect()]
    assert got == [csv_text(v) if v is not None else "" for v in values]
    assert got[:6] == ["plain", '"a,b"', '"q""q"', '" lead"', '"trail "', '"tab\t"']


def test_only_rows_of_repeated_ids_are_compared(spark, monkeypatch):
    rows = [("a", 1, "x"), ("b", 2, None), ("b", 2, None), ("c", 3, "x"), ("c", 3, None), (None, 4, "x"), (None, 4, "x"), *[("d", None, "y")] * 5]
    table = spark.createDataFrame(rows, "id string, pocet_davek long, other string")
    for most in (2_000_000, 0):
        monkeypatch.setattr(doses, "MOST_IDS_SENT", most)
        found = doses.repeated_ids(table)
        assert rows_of(found) == [(None, 2, True, 4), ("b", 2, True, 2), ("c", 2, False, None), ("d", 5, True, 0)]
        assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
