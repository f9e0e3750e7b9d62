"""Numbered exports, exports of several ages, and reports revised from the first changed month on."""

from __future__ import annotations

import csv
import glob
import os
import random

from pyspark.sql import DataFrameReader

from feedtally.feeds import FIRST_REGISTRATIONS, REGISTRATIONS
from feedtally.plans import doses as dose_reports
from feedtally.plans import revisions
from feedtally.plans.registration_history import load_history
from .helpers import rows_of, same_rows
from .tables import REGISTRATION_ROWS, D
from .test_csv_refresh import land


def exported(out: str) -> dict[str, list]:
    found = {}
    for folder in glob.glob(f"{out}/file_no=*"):
        (part,) = glob.glob(f"{folder}/part-*")
        with open(part, encoding="utf-8", newline="") as f:
            found[os.path.basename(folder)] = list(csv.reader(f))
    return found


def test_exports_of_both_contracts_load_together(spark, scratch):
    columns = REGISTRATIONS.columns
    land(scratch, REGISTRATIONS, REGISTRATION_ROWS[:3], "new.csv")
    land(scratch, FIRST_REGISTRATIONS, [row[:10] for row in REGISTRATION_ROWS[3:]], "old.csv")
    land(scratch, REGISTRATIONS, REGISTRATION_ROWS, "swapped.csv", [columns[1], columns[0], *columns[2:]])
    rows, rejected = load_history(spark, scratch)
    assert rows.columns == ["n_columns", *columns]
    assert same_rows(rows_of(rows), [(14, *row) for row in REGISTRATION_ROWS[:3]] + [(10, *row[:10], None, None, None, None) for row in REGISTRATION_ROWS[3:]])
    assert [(row.file.rsplit("/", 1)[1], row.header[:2]) for row in rejected.collect()] == [("swapped.csv", [columns[1], columns[0]])]


def series(spark, rows):
    return spark.createDataFrame(rows, "date date, vaccine string, pocet_davek long")


def report_of(rows) -> list[tuple]:
    return sorted((d, v, n, sum(m for e, w, m in rows if w == v and e <= d)) for d, v, n in rows)


def test_revised_reports_equal_rebuilt_ones_and_list_what_changed(spark, scratch):
    rng = random.Random(9)
    days = [D(2021, month, day) for month in range(1, 9) for day in (1, 9, 28)]
    rows = {(d, v): rng.randint(0, 9) for d in days for v in "abc" if rng.random() < 0.6}
    rows[D(2021, 1, 1), "rare"] = 5
    revisions.store_report(series(spark, [(*k, n) for k, n in rows.items()]), scratch)
    late = {**rows, (D(2021, 6, 9), "a"): 50, (D(2021, 7, 1), "new"): 3, (D(2021, 8, 28), "rare"): 1}
    steps = [late, late, {k: n for k, n in late.items() if k != (D(2021, 7, 1), "new")}, {k: n for k, n in late.items() if k[0].month != 8},
             {**late, (D(2020, 12, 5), "a"): 1}, {}, rows]
    for step in steps:
        before = report_of([(*k, n) for k, n in rows.items()])
        rows = step
        now = report_of([(*k, n) for k, n in rows.items()])
        changed = revisions.revise_report(series(spark, [(*k, n) for k, n in rows.items()]), scratch)
        old, new = ({x[:2]: x[2:] for x in report} for report in (before, now))
        none = (None, None)
        assert rows_of(changed) == [(*k, *old.get(k, none), *new.get(k, none)) for k in sorted({*old, *new}) if old.get(k) != new.get(k)]
        assert sorted(rows_of(revisions.read_report(spark, scratch).select("date", "vaccine", "pocet_davek", "total_vaccinations"))) == now


def test_months_before_a_late_row_are_not_written(spark, scratch):
    rows = [(D(2021, month, 2), "a", month) for month in range(1, 7)]
    revisions.store_report(series(spark, rows), scratch)
    kept = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{scratch}/*/month=2021-0[1-4]*/*")}
    revisions.revise_report(series(spark, [*rows, (D(2021, 5, 3), "a", 100)]), scratch)
    assert len(kept) >= 8 and {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{scratch}/*/month=2021-0[1-4]*/*")} == kept
    assert revisions.read_report(spark, scratch).where("date = '2021-06-02'").first().total_vaccinations == 121


def test_large_exports_of_both_contracts_are_read_by_many_tasks(spark, scratch):
    land(scratch, REGISTRATIONS, REGISTRATION_ROWS * 300, "new.csv")
    land(scratch, FIRST_REGISTRATIONS, [row[:10] for row in REGISTRATION_ROWS] * 300, "old.csv")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        rows, _ = load_history(spark, scratch)
        sizes = rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sum(sizes) == 600 * len(REGISTRATION_ROWS) and max(sizes) < 150 * len(REGISTRATION_ROWS)


def test_exports_are_looked_at_once_before_they_are_parsed(spark, scratch, monkeypatch):
    land(scratch, REGISTRATIONS, REGISTRATION_ROWS, "new.csv")
    land(scratch, FIRST_REGISTRATIONS, [row[:10] for row in REGISTRATION_ROWS], "old.csv")
    looks, text = [], DataFrameReader.text
    monkeypatch.setattr(DataFrameReader, "text", lambda self, *args, **options: looks.append(args) or text(self, *args, **options))
    assert load_history(spark, scratch)[0].count() == 2 * len(REGISTRATION_ROWS)
    assert len(looks) == 1
