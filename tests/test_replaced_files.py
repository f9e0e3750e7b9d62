"""Files published again under their old names, in the loaded table and in streams."""

from __future__ import annotations

import os

import pytest

from feedtally.feeds import DOSES
from feedtally.operators.checks import FirstDateError
from feedtally.plans import doses as dose_reports
from feedtally.streaming import jobs

from .helpers import rows_of
from .tables import DOSE_ROWS, D, dose_row, write_tables


def append(spark, folder, rows, name="doses.parquet"):
    spark.createDataFrame(rows, DOSES.schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_a_stream_whose_first_day_comes_last_ends_like_the_batch_report(spark, scratch):
    folder = write_tables(spark, scratch, doses=[row for row in DOSE_ROWS if row[1] > D(2020, 12, 27)])
    for _ in range(2):
        with pytest.raises(FirstDateError):
            jobs.doses_national_series_stream(spark, folder)
    append(spark, folder, [row for row in DOSE_ROWS if row[1] <= D(2020, 12, 27)])
    assert rows_of(jobs.doses_national_series_stream(spark, folder)) == rows_of(dose_reports.doses_national_series(spark, folder))


def parts(folder):
    return {x for x in os.listdir(f"{folder}/doses.parquet") if x.startswith("part-")}


def publish_again(spark, scratch, folder, part, rows):
    """Puts a file with other rows in the place of ``part``, whether that is still there or not."""
    other = write_tables(spark, f"{scratch}/other", doses=rows)
    (new,) = parts(other)
    for name in (part, new):
        checksum = f"{folder}/doses.parquet/.{name}.crc"
        if os.path.exists(checksum):
            os.remove(checksum)
    os.replace(f"{other}/doses.parquet/{new}", f"{folder}/doses.parquet/{part}")
    spark.catalog.clearCache()


def test_streams_count_a_replaced_file_once(spark, scratch):
    folder = write_tables(spark, scratch)
    job, batch = jobs.doses_by_region_stream, dose_reports.doses_by_region
    assert rows_of(job(spark, folder)) == rows_of(batch(spark, folder))
    publish_again(spark, scratch, folder, min(parts(folder)), [*DOSE_ROWS, dose_row(D(2021, 1, 5), "Vaxa", 1, "Nový kraj", 70)])
    found = rows_of(job(spark, folder))
    assert ("Nový kraj", 70, 70) in found and found == rows_of(batch(spark, folder))
    append(spark, folder, [dose_row(D(2021, 1, 6), "Vaxa", 1, "Nový kraj", 1)])
    assert ("Nový kraj", 71, 71) in rows_of(job(spark, folder))


def test_streams_notice_a_file_that_comes_back_with_other_rows(spark, scratch):
    folder = write_tables(spark, scratch)
    job, batch = jobs.doses_by_region_stream, dose_reports.doses_by_region
    (first,) = parts(folder)
    append(spark, folder, [dose_row(D(2021, 1, 6), "Vaxa", 1, "Nový kraj", 1)])
    before = rows_of(job(spark, folder))
    os.replace(f"{folder}/doses.parquet/{first}", f"{scratch}/archived.parquet")
    assert rows_of(job(spark, folder)) == before
    publish_again(spark, scratch, folder, first, [*DOSE_ROWS, dose_row(D(2021, 1, 5), "Vaxa", 1, "Nový kraj", 70)])
    found = rows_of(job(spark, folder))
    assert ("Nový kraj", 71, 71) in found and found == rows_of(batch(spark, folder))


def test_streams_read_late_files_whatever_their_dates(spark, scratch):
    folder = write_tables(spark, scratch)
    job, batch = jobs.doses_by_region_stream, dose_reports.doses_by_region
    job(spark, folder)
    known = parts(folder)
    append(spark, folder, [dose_row(D(2021, 1, 6), "Vaxa", 1, "Nový kraj", 1)])
    (late,) = parts(folder) - known
    month_ago = os.path.getmtime(f"{folder}/doses.parquet/{late}") - 30 * 86400
    os.utime(f"{folder}/doses.parquet/{late}", (month_ago, month_ago))
    found = rows_of(job(spark, folder))
    assert ("Nový kraj", 1, 1) in found and found == rows_of(batch(spark, folder))
