"""The morning refresh: checks before writes, independent feeds, identical reruns."""

from __future__ import annotations

import datetime as dt
import glob
import os

from feedtally.plans import refresh

from .tables import DOSE_ROWS, PRAHA, dose_row, write_tables

D = dt.date


def snapshot(out: str) -> dict[str, bytes]:
    files = {}
    for part in sorted(glob.glob(os.path.join(out, "*.csv", "part-*"))):
        with open(part, "rb") as f:
            files[os.path.basename(os.path.dirname(part))] = f.read()
    return files


def test_rerun_leaves_identical_files(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    written, failed = refresh.refresh_all(spark, folder, out)
    assert not failed and len(written) == 10
    first = snapshot(out)
    assert len(first) == 10
    refresh.refresh_all(spark, folder, out)
    assert snapshot(out) == first
    with open(glob.glob(os.path.join(out, "by_region.csv", "part-*"))[0], encoding="utf-8") as f:
        assert f.read().splitlines() == [
            "region,pocet_davek,total_vaccinations",
            "Hlavní kraj,21,21",
            "Zlínský kraj,14,14",
            "Ústecký kraj,23,23",
        ]


def test_failing_feed_keeps_its_files_and_the_others_refresh(spark, tmp_path):
    out = str(tmp_path / "out")
    good = write_tables(spark, str(tmp_path / "good"))
    refresh.refresh_all(spark, good, out)
    before = snapshot(out)
    bad_rows = DOSE_ROWS + [dose_row(D(2020, 12, 30), "Unknown shot", 1, PRAHA, 1)]
    changed_registrations = [
        (D(2021, 2, 1), "s", "S", "QX", PRAHA, "80+", None, "CZ", "1", None, None, None, "0", None)
    ]
    bad = write_tables(spark, str(tmp_path / "bad"), doses=bad_rows,
                       registrations=changed_registrations)
    written, failed = refresh.refresh_all(spark, bad, out)
    assert set(failed) == {"doses"}
    assert {feed for feed, _, _ in written} == {"registrations", "reservations"}
    after = snapshot(out)
    for name in ("by_manufacturer.csv", "by_date_and_region.csv", "by_region.csv",
                 "aggregation.csv"):
        assert after[name] == before[name]
    assert after["registrations_by_date.csv"] != before["registrations_by_date.csv"]
