"""Stored tables: exactly-once ingest, the aggregate merge and the id-keyed feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedtally.plans import doses, feed_files, stored

from .helpers import rows_of, same_rows
from .tables import DOSE_ROWS, write_tables

D = dt.date


def test_ingest_twice_or_resumed_appends_each_file_once(spark, sf001, tmp_path):
    lines = feed_files.load_lines(spark, sf001)
    once, resumed = str(tmp_path / "once"), str(tmp_path / "resumed")
    log = rows_of(feed_files.ingest_files(spark, lines, once))
    assert rows_of(feed_files.ingest_files(spark, lines, once)) == log
    first_files = [r[0] for r in log[:3]]
    feed_files.ingest_files(spark, lines.where(F.col("file_id").isin(first_files)), resumed)
    assert rows_of(feed_files.ingest_files(spark, lines, resumed)) == log
    for feed in ("doses", "registrations", "reservations"):
        a = rows_of(feed_files.read_feed_table(spark, once, feed))
        b = rows_of(feed_files.read_feed_table(spark, resumed, feed))
        assert same_rows(a, b)
        loaded = rows_of(feed_files.load_from_lines(lines, feed).accepted)
        assert same_rows(a, loaded)


def test_aggregate_merge_equals_the_new_snapshot_and_is_idempotent(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"))
    cube, _ = doses.checked_cube(spark, folder)
    new = doses.shared_aggregate(cube)
    old = new.where(F.col("datum") < F.lit(D(2020, 12, 29)))
    stale = old.withColumn("n_rows", F.col("n_rows") + 1)
    path = str(tmp_path / "agg")
    stored.store_aggregate(stale.unionByName(
        new.where(F.col("datum") == F.lit(D(2020, 12, 31))).withColumn("datum", F.lit(D(2020, 11, 30)))
    ), path)
    changed = stored.merge_aggregate(spark, new, path)
    assert changed
    assert same_rows(rows_of(stored.read_aggregate(spark, path)), rows_of(new))
    assert stored.merge_aggregate(spark, new, path) == []


def test_id_table_keeps_one_row_per_id_across_overlapping_feeds(spark, tmp_path):
    rows = DOSE_ROWS + [DOSE_ROWS[0]]
    folder = write_tables(spark, str(tmp_path / "in"), doses=rows)
    feed = doses.load_doses(spark, folder)
    path = str(tmp_path / "ids")
    first = feed.where(F.col("datum") < F.lit(D(2020, 12, 29)))
    stored.merge_new_ids(spark, first, path)
    assert spark.read.parquet(path).count() == first.select("id").distinct().count()
    stored.merge_new_ids(spark, feed, path)
    once = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    stored.merge_new_ids(spark, feed, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == once
    table = spark.read.parquet(path)
    assert table.count() == table.select("id").distinct().count() == len(set(r[0] for r in rows))


def test_no_task_holds_more_rows_as_the_feed_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "ROWS_IN_A_TASK", 50)
    feed = spark.range(2_000).select((F.col("id") % 1_500).cast("string").alias("id"), F.lit(1).alias("n"))
    stored.merge_new_ids(spark, feed, str(tmp_path / "ids"))
    table = spark.read.parquet(str(tmp_path / "ids"))
    in_files = [row["count"] for row in table.groupBy(F.col("_metadata.file_name")).count().collect()]
    assert sum(in_files) == 1_500 and max(in_files) < 100
