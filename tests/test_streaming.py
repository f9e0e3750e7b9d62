"""Streams: late rows revise results, restarts resume, an unknown name stops the clean feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from feedtally.feeds import DOSES
from feedtally.operators.dictionary import Dictionary
from feedtally.plans import doses
from feedtally.streaming import jobs

from .tables import DICTIONARY, DOSE_ROWS, PRAHA, dose_row, write_tables

D = dt.date


def dictionary(spark):
    return Dictionary(
        spark.createDataFrame(DICTIONARY, "raw_name string, label string, single_dose boolean")
    )


def append(spark, folder, rows, name):
    spark.createDataFrame(rows, DOSES.schema).coalesce(1).write.parquet(f"{folder}/{name}")


def run(spark, source, state, report):
    stream = jobs.read_feed_stream(spark, f"{source}/*", DOSES)
    out = jobs.dose_report_stream(spark, stream, dictionary(spark), state, report)
    return [tuple(r) for r in spark.read.parquet(out).collect()]


def test_late_rows_revise_running_totals_and_restart_resumes(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    early = [r for r in DOSE_ROWS if r[1] <= D(2020, 12, 28)]
    late = [r for r in DOSE_ROWS if r[1] > D(2020, 12, 28)]
    late.append(dose_row(D(2020, 12, 27), "Vaxa", 1, PRAHA, 5, rid="late-row"))

    def report(cube):
        return doses.by_manufacturer(cube, sort=False)

    append(spark, source, early, "part1")
    first = run(spark, source, state, report)
    assert (D(2020, 12, 27), "Pi/Bio", 10, 10) in first
    append(spark, source, late, "part2")
    second = run(spark, source, state, report)
    batch_folder = write_tables(spark, str(tmp_path / "batch"), doses=early + late)
    expected = [tuple(r) for r in doses.doses_by_manufacturer(spark, batch_folder).collect()]
    assert sorted(second) == sorted(expected)
    assert (D(2020, 12, 27), "Pi/Bio", 15, 15) in second
    assert sorted(run(spark, source, state, report)) == sorted(expected)


def test_unknown_name_stops_the_clean_stream_and_its_batch_writes_nothing(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    append(spark, source, DOSE_ROWS[:5], "part1")
    stream = jobs.read_feed_stream(spark, f"{source}/*", DOSES)
    out = jobs.clean_dose_stream(stream, dictionary(spark), state)
    assert spark.read.parquet(out).count() == 5
    append(spark, source, [dose_row(D(2021, 1, 1), "vaxa", 1, PRAHA, 1)] + DOSE_ROWS[5:7], "p2")
    with pytest.raises(StreamingQueryException) as e:
        jobs.clean_dose_stream(
            jobs.read_feed_stream(spark, f"{source}/*", DOSES), dictionary(spark), state
        )
    assert "vaxa" in str(e.value)
    assert spark.read.parquet(out).count() == 5


def test_line_stream_with_files_split_across_batches_equals_one_ingest(spark, sf001, tmp_path):
    from feedtally.plans import feed_files

    lines = feed_files.load_lines(spark, sf001)
    source = str(tmp_path / "lines")
    lines.where("line_no % 2 = 1").coalesce(1).write.parquet(f"{source}/part1")
    lines.where("line_no % 2 = 0").coalesce(1).write.parquet(f"{source}/part2")
    stream = (
        spark.readStream.schema(jobs.LINES_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{source}/*")
    )
    got = [tuple(r) for r in jobs.ingest_line_stream(spark, stream, str(tmp_path / "s")).collect()]
    once = str(tmp_path / "once")
    expected = [tuple(r) for r in feed_files.ingest_files(spark, lines, once).collect()]
    assert sorted(got) == sorted((f, feed, s == "loaded", n, b) for f, feed, s, n, b in expected)
    for feed in ("doses", "registrations", "reservations"):
        a = sorted(tuple(r) for r in feed_files.read_feed_table(spark, str(tmp_path / "s"), feed).collect())
        b = sorted(tuple(r) for r in feed_files.read_feed_table(spark, once, feed).collect())
        assert a == b


def test_streams_read_tables_stored_as_folders_of_part_files(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "one"))
    parts = str(tmp_path / "parts")
    for name in ("doses", "vaccine_names"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.repartition(3).write.parquet(f"{parts}/{name}.parquet")
    expected = [tuple(r) for r in doses.doses_by_region(spark, folder).collect()]
    assert [tuple(r) for r in jobs.doses_by_region_stream(spark, parts).collect()] == expected


def test_lines_that_arrive_in_a_later_run_complete_their_file(spark, tmp_path):
    from feedtally.plans import feed_files

    header = ",".join(DOSES.columns)
    lines = [(7, "doses", 1, header), *((7, "doses", k, f"{k},2021-01-02,Vaxa,,1,,,,,5") for k in (2, 3, 4))]
    source, state = str(tmp_path / "lines"), str(tmp_path / "state")
    for name, part in (("p1", lines[:2]), ("p2", lines[2:])):
        spark.createDataFrame(part, jobs.LINES_SCHEMA).write.parquet(f"{source}/{name}")
        stream = spark.readStream.schema(jobs.LINES_SCHEMA).parquet(f"{source}/*")
        log = jobs.ingest_line_stream(spark, stream, state).collect()
    assert [(r.file_id, r.n_loaded, r.n_rejected) for r in log] == [(7, 3, 0)]
    assert feed_files.read_feed_table(spark, state, "doses").count() == 3


def test_a_run_reads_only_batches_with_lines_of_new_or_longer_files(spark, tmp_path, monkeypatch):
    from feedtally.plans import feed_files

    header, read = ",".join(DOSES.columns), []
    ingest = jobs.ingest_files
    monkeypatch.setattr(jobs, "ingest_files", lambda spark, lines, state: read.append(
        {r.file_id for r in lines.select("file_id").distinct().collect()}) or ingest(spark, lines, state))

    def data(file_id, k):
        return file_id, "doses", k, f"{file_id}-{k},2021-01-02,Vaxa,,1,,,,,5"

    source, state = str(tmp_path / "lines"), str(tmp_path / "state")
    runs = [[(1, "doses", 1, header), data(1, 2)], [(2, "doses", 1, header), data(2, 2)], [(3, "doses", 1, header), data(3, 2), data(2, 3)], []]
    for k, part in enumerate(runs):
        if part:
            spark.createDataFrame(part, jobs.LINES_SCHEMA).coalesce(1).write.parquet(f"{source}/p{k}")
        stream = spark.readStream.schema(jobs.LINES_SCHEMA).parquet(f"{source}/*")
        log = jobs.ingest_line_stream(spark, stream, state).collect()
    assert read == [{1}, {2}, {2, 3}]
    assert [(r.file_id, r.n_loaded, r.n_rejected) for r in log] == [(1, 1, 0), (2, 2, 0), (3, 1, 0)]
    assert feed_files.read_feed_table(spark, state, "doses").count() == 4
