"""The morning run from CSV exports: headers of all files, plain files, failing feeds and reruns."""

from __future__ import annotations

import csv
import os

import pytest

from feedtally.feeds import DOSES, REGISTRATIONS, RESERVATIONS
from feedtally.operators.checks import ColumnContractError
from feedtally.operators.dictionary import Dictionary
from feedtally.plans.refresh import refresh_all
from feedtally.sources.csv_files import file_headers, read_feed_csv

from .tables import DICTIONARY, DICTIONARY_SCHEMA, DOSE_ROWS, REGISTRATION_ROWS, D, registration_row, reservation_row, write_tables

ODD = [registration_row(D(2021, 1, 17), "Kraj, \"A\"\nB "), registration_row(D(2021, 1, 17), " x")]


def land(folder, spec, rows, name="part-1.csv", header=None):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(header or spec.columns)
        out.writerows(["" if x is None else x for x in row] for row in rows)


@pytest.fixture()
def landed(scratch):
    """The feeds in several files each; one starts with a byte-order mark, another has only a header."""
    for k in range(3):
        land(f"{scratch}/landed/doses", DOSES, DOSE_ROWS[k::3], f"{k}.csv", ["﻿id", *DOSES.columns[1:]] if k == 1 else None)
    land(f"{scratch}/landed/registrations", REGISTRATIONS, [*REGISTRATION_ROWS, *ODD])
    land(f"{scratch}/landed/registrations", REGISTRATIONS, [], "empty.csv")
    land(f"{scratch}/landed/reservations", RESERVATIONS, [reservation_row(r[0], r[4]) for r in REGISTRATION_ROWS if r[0]])
    return f"{scratch}/landed"


@pytest.fixture()
def dictionary(spark):
    return Dictionary(spark.createDataFrame(DICTIONARY, DICTIONARY_SCHEMA))


def contents(folder) -> dict[str, bytes]:
    found = {}
    for name in os.listdir(folder):
        if not name.startswith("."):
            assert os.path.isfile(os.path.join(folder, name)), name
            with open(os.path.join(folder, name), "rb") as f:
                found[name] = f.read()
    return found


@pytest.mark.parametrize("change", [lambda c: c[:-1], lambda c: [*c, "more"], lambda c: [c[0].upper(), *c[1:]], lambda c: [f"{c[0]} ", *c[1:]]])
def test_any_other_header_in_a_folder_is_named(spark, scratch, change):
    land(f"{scratch}/x", RESERVATIONS, [], "good.csv")
    land(f"{scratch}/x", RESERVATIONS, [], "other.csv", change(RESERVATIONS.columns))
    with pytest.raises(ColumnContractError, match="other.csv"):
        read_feed_csv(spark, f"{scratch}/x", RESERVATIONS)


def test_headers_are_found_in_large_files_read_in_parts(spark, scratch):
    land(f"{scratch}/x", RESERVATIONS, [reservation_row(D(2021, 1, 1), f"r{k}") for k in range(3_000)], "a.csv")
    land(f"{scratch}/x", REGISTRATIONS, [], "b.csv")
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, "10000")
    try:
        found = {row.file.rsplit("/", 1)[1]: row.header for row in file_headers(spark, f"{scratch}/x").collect()}
        assert found == {"a.csv": ",".join(RESERVATIONS.columns), "b.csv": ",".join(REGISTRATIONS.columns)}
        assert read_feed_csv(spark, f"{scratch}/x/a.csv", RESERVATIONS).count() == 3_000
    finally:
        spark.conf.set(split, before)


def test_the_command_line_publishes_and_reports_failures(spark, landed, scratch, capsys):
    from feedtally.__main__ import main

    write_tables(spark, f"{scratch}/names")
    assert main(["refresh-csv", landed, f"{scratch}/names", f"{scratch}/out"]) == 0
    assert "doses\tby_region.csv\t3" in capsys.readouterr().out
    land(f"{landed}/doses", REGISTRATIONS, [], "wrong.csv")
    assert main(["refresh-csv", landed, f"{scratch}/names", f"{scratch}/out"]) == 1
    assert "doses\tFAILED" in capsys.readouterr().err
