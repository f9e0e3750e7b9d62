"""Jobs over raw feed files: header checks, typed loads, quarantine and exactly-once ingest.

Ingest keeps three typed feed tables, a quarantine of rejected lines and an ingest log under
one state folder. Each is partitioned by ``file_id`` and written with dynamic partition
overwrite, so writing a file's rows again replaces exactly that file's partition: a rerun,
or a restart after a stop, can never append a file twice. The log is written last; files
already in the log are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import job_dir, materialize
from ..feeds import FEEDS
from ..sources import feed_lines as fl
from ..sources.tables import read_table
from .doses import load_dictionary


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


@dataclass
class FeedLoad:
    """A feed's load from raw lines: typed rows, rejected files and rejected lines."""

    accepted: DataFrame
    rejected_files: DataFrame
    rejected_lines: DataFrame


def load_from_lines(lines: DataFrame, feed: str) -> FeedLoad:
    """Typed rows of the feed's matching files, with what was rejected and why."""
    mine = lines.where(F.col("feed") == feed)
    headers = fl.header_check(mine)
    parsed = fl.parse_data_lines(fl.feed_data_lines(lines, feed), FEEDS[feed])
    return FeedLoad(
        accepted=fl.load_feed(lines, feed).orderBy("file_id", "line_no"),
        rejected_files=headers.where(~F.col("ok")).select("file_id", "feed", "expected", "found"),
        rejected_lines=parsed.where(F.col("reason").isNotNull()).select(
            "file_id", "line_no", "reason", "text"
        ),
    )


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None when there is none yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def _write_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_id")
        .parquet(path)
    )


LOG_SCHEMA = "file_id bigint, feed string, status string, n_loaded bigint, n_bad bigint"


def line_counts(lines: DataFrame) -> DataFrame:
    """``file_id, n_lines``: how many lines there are of each file."""
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))


def files_to_load(counts: DataFrame, log: DataFrame) -> DataFrame:
    """The ``file_id`` of files in ``counts`` that the ingest log lacks or has fewer lines of."""
    logged = log.select("file_id", (F.col("n_loaded") + F.col("n_bad") + 1).alias("_logged"))
    return (
        counts.join(logged, "file_id", "left")
        .where("_logged is null or n_lines > _logged")
        .select("file_id")
    )


def ingest_files(spark: SparkSession, lines: DataFrame, state: str) -> DataFrame:
    """Appends each file's accepted lines to its feed's table, once.

    A file is new if the log lacks it or counts fewer lines than it has now; all its lines are
    then written again in place of the earlier ones.

    Returns the ingest log: one row per file with its status and line counts.
    """
    log_path = f"{state}/ingest_log"
    done = read_or_none(spark, log_path, LOG_SCHEMA)
    pending = lines
    if done is not None:
        new = materialize(files_to_load(line_counts(lines), done), "new-files")
        if not new.take(1):
            return read_log(spark, state)
        pending = fl.lines_of(lines, new)
    headers = fl.header_check(pending).select("file_id", "feed", "ok")
    counts = []
    for feed, spec in FEEDS.items():
        data = fl.feed_data_lines(pending, feed)
        parsed = materialize(fl.parse_data_lines(data, spec), f"parsed-{feed}")
        _write_partitions(
            parsed.where(F.col("reason").isNull()).select(
                "file_id", F.col("line_no").cast("int").alias("line_no"), *spec.columns
            ),
            f"{state}/tables/{feed}",
        )
        _write_partitions(
            parsed.where(F.col("reason").isNotNull()).select(
                "file_id", "line_no", F.lit(feed).alias("feed"), "reason", "text"
            ),
            f"{state}/quarantine/{feed}",
        )
        counts.append(
            parsed.groupBy("file_id").agg(
                F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("long").alias("ok_n"),
                F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0))
                .cast("long")
                .alias("bad_n"),
            )
        )
    all_counts = counts[0].unionByName(counts[1]).unionByName(counts[2])
    data_lines = (
        pending.where(F.col("line_no") > 1).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    )
    log = (
        headers.join(all_counts, "file_id", "left")
        .join(data_lines, "file_id", "left")
        .select(
            F.col("file_id").cast("long").alias("file_id"),
            "feed",
            F.when(F.col("ok"), "loaded").otherwise("rejected").alias("status"),
            F.when(F.col("ok"), F.coalesce("ok_n", F.lit(0))).otherwise(0).cast("long").alias("n_loaded"),
            F.when(F.col("ok"), F.coalesce("bad_n", F.lit(0)))
            .otherwise(F.coalesce("n", F.lit(0)))
            .cast("long")
            .alias("n_bad"),
        )
    )
    _write_partitions(log, log_path)
    return read_log(spark, state)


def read_log(spark: SparkSession, state: str) -> DataFrame:
    """The ingest log (empty before the first file is ingested)."""
    log = read_or_none(spark, f"{state}/ingest_log", LOG_SCHEMA)
    if log is None:
        log = spark.createDataFrame([], LOG_SCHEMA)
    return log.select(
        F.col("file_id").cast("long").alias("file_id"), "feed", "status", "n_loaded", "n_bad"
    ).orderBy("file_id")


def read_feed_table(spark: SparkSession, state: str, feed: str) -> DataFrame:
    """The typed rows ingested so far for one feed."""
    t = spark.read.parquet(f"{state}/tables/{feed}")
    return t.select(F.col("file_id").cast("long").alias("file_id"), "line_no", *FEEDS[feed].columns)


# ---------------------------------------------------------------------------- jobs


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return fl.header_check(load_lines(spark, folder)).orderBy("file_id")


def keep_rejects(load: FeedLoad, path: str) -> None:
    """Stores the rejected files (expected and found headers) and rejected lines (reason)."""
    load.rejected_files.write.mode("overwrite").parquet(f"{path}/rejected_files")
    load.rejected_lines.write.mode("overwrite").parquet(f"{path}/rejected_lines")


def store_load(lines: DataFrame, feed: str, path: str) -> DataFrame:
    """Loads a feed from raw lines in one pass; returns its accepted rows.

    One job scans and parses the feed's data lines once and writes every parsed line under
    ``{path}/lines``, partitioned by ``status`` (accepted or rejected; the raw text is kept
    for rejected lines only). The accepted rows and the rejected lines are then read from
    there, so the raw lines are never scanned or parsed twice. Rejected files and rejected
    lines are stored as by ``keep_rejects``.
    """
    spark = lines.sparkSession
    spec = FEEDS[feed]
    parsed = fl.parse_data_lines(fl.feed_data_lines(lines, feed), spec)
    rejected = F.col("reason").isNotNull()
    table = parsed.select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        *spec.columns,
        "reason",
        F.when(rejected, F.col("text")).alias("text"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
    )
    table.write.mode("overwrite").partitionBy("status").parquet(f"{path}/lines")
    stored = spark.read.schema(table.schema).parquet(f"{path}/lines")
    headers = fl.header_check(lines.where(F.col("feed") == feed))
    headers.where(~F.col("ok")).select("file_id", "feed", "expected", "found").write.mode(
        "overwrite"
    ).parquet(f"{path}/rejected_files")
    stored.where(F.col("status") == "rejected").select(
        "file_id", "line_no", "reason", "text"
    ).write.mode("overwrite").parquet(f"{path}/rejected_lines")
    return (
        stored.where(F.col("status") == "accepted")
        .select("file_id", "line_no", *spec.columns)
    )


def _csv_load(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return store_load(load_lines(spark, folder), feed, job_dir(spark, f"{feed}_csv_load", folder))


def dose_feed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    return _csv_load(spark, folder, "doses")


def registration_feed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    return _csv_load(spark, folder, "registrations")


def reservation_feed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    return _csv_load(spark, folder, "reservations")


def feed_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return fl.rejected_lines(load_lines(spark, folder)).orderBy("file_id", "line_no")


def feed_unknown_vaccine_names(spark: SparkSession, folder: str) -> DataFrame:
    dictionary = load_dictionary(spark, folder)
    return fl.unknown_names_in_files(load_lines(spark, folder), dictionary)


def feed_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_files(spark, load_lines(spark, folder), job_dir(spark, "ingest", folder))
