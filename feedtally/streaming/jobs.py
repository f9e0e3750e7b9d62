"""Structured Streaming versions of the reports, kept current as feed rows arrive.

Each aggregate stream keeps one stateful ``groupBy`` in the checkpointed state store: for
doses, the dose cube (raw name, date, dose number, region -> dose sum, row count), for the
record feeds the row count per (date, region). Its size is bounded by the calendar, the
dictionary and the regions, not by the number of rows, so the query runs in complete mode
and every micro-batch derives the report from the whole current state with the same
functions as the batch jobs, then replaces the report table. Late and repeated rows simply
update their group, which revises that date and every later running total.

The runs use ``availableNow`` triggers and a checkpoint under the shared folder; running
again resumes from the checkpoint and processes only new input files. File streams know files
by their paths, so after a file has been replaced under its old name a job starts anew and reads
all files again: its result always equals the batch report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import job_dir, materialize
from ..feeds import DOSES, FEEDS, FIRST_DOSE_DATE, REGISTRATIONS, RESERVATIONS
from ..functions.columns import fill_missing
from ..operators.checks import require_first_date, require_known
from ..operators.dictionary import KNOWN, Dictionary, known_flag, recode_all_strings
from ..plans import doses as dose_reports
from ..plans.doses import load_dictionary
from ..plans.feed_files import files_to_load, ingest_files, line_counts, read_log, read_or_none
from ..sources.tracked_files import listing

BatchFn = Callable[[DataFrame, int], None]
OLDEST_FILE = "36500d"
LINES_SCHEMA = "file_id bigint, feed string, line_no int, text string"


def read_feed_stream(spark: SparkSession, path: str, spec, file_name: str | None = None):
    """The feed's parquet files in folder ``path`` as a stream of appended rows.

    ``file_name`` names the table in a folder that holds several side by side, be it one file
    or a folder of part files; a feed landing in a folder of its own needs no name.
    """
    return table_stream(spark, f"{path}/{file_name}" if file_name else path, spec.schema)


def table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stream of the parquet table at ``path``, be it one file or a folder.

    A file stream takes a single file only through a pattern, hence the brackets. Left to itself it
    would pass over files dated a week before the newest, as late exports copied with their times are.
    """
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFileAge", OLDEST_FILE).parquet(path)


def run_available(stream: DataFrame, mode: str, state: str, on_batch: BatchFn) -> None:
    """Processes everything available now, then stops; resumes from ``state`` next time.

    Handlers that act on a micro-batch more than once persist it for their duration, so
    its input is read once.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def resumable(spark: SparkSession, path: str, state: str) -> str:
    """The folder under ``state`` to go on from: a fresh one once a known file of ``path`` was replaced.

    Files that were removed since, say to an archive, do not count as replaced. They stay known, so one
    that comes back with other rows does.
    """
    files, known = listing(spark, path), read_or_none(spark, f"{state}/inputs")
    run = known.agg(F.max("run")).first()[0] if known is not None else 0
    if known is not None:
        before = known.where(F.col("run") == run).select("path", "length", "modified")
        then, now = (df.select("path", F.struct("length", "modified").alias(name)) for name, df in (("then", before), ("now", files)))
        if then.join(now, "path").where("then <> now").limit(1).count():
            run += 1
        else:
            files = materialize(files.unionByName(before.join(files, "path", "left_anti")), "known-files")
    files.write.mode("overwrite").parquet(f"{state}/inputs/run={run}")
    return f"{state}/{run}"


def job_state(spark: SparkSession, name: str, folder: str, table: str) -> str:
    """Where the job ``name`` goes on reading ``table`` of ``folder``."""
    return resumable(spark, f"{folder}/{table}.parquet", job_dir(spark, name, folder))


def replace_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_result(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------------------- doses


def dose_cube_stream(doses: DataFrame) -> DataFrame:
    """The streaming dose cube by raw name: its state is bounded by the calendar and keys."""
    return (
        doses.where(F.col("vakcina").isNotNull())
        .groupBy("vakcina", "datum", "poradi_davky", "kraj_nazev")
        .agg(
            F.sum(fill_missing("pocet_davek")).alias("dose_sum"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def labelled(cube: DataFrame, dictionary: Dictionary, check: bool = True) -> DataFrame:
    """Checks the cube's raw names (failing the stream on an unknown one) and adds labels.

    The result keeps the ``_known`` flag for reports about unknown names.
    """
    attached = dictionary.attach(cube)
    if check:
        require_known(attached, "vakcina", known_flag, weight="n_rows")
    return attached


def dose_report_stream(
    spark: SparkSession,
    source: DataFrame,
    dictionary: Dictionary,
    state: str,
    report: Callable[[DataFrame], DataFrame],
    check: bool = True,
) -> str:
    """Keeps ``report(cube)`` current in a table under ``state``; returns the table path."""
    out = f"{state}/result"

    def on_batch(cube: DataFrame, batch_id: int) -> None:
        cube.persist()
        try:
            replace_table(report(labelled(cube, dictionary, check)), out)
        finally:
            cube.unpersist()

    run_available(dose_cube_stream(source), "complete", state, on_batch)
    return out


def clean_dose_stream(source: DataFrame, dictionary: Dictionary, state: str) -> str:
    """Appends cleaned rows to a table; a batch with an unknown name writes nothing and fails.

    Each micro-batch goes to its own folder, replaced if the batch is replayed after a
    restart, so every row is written exactly once.
    """
    out = f"{state}/clean"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            names = dictionary.attach(dose_reports.name_counts(batch))
            require_known(names, "vakcina", known_flag, weight="n_rows")
            cleaned = recode_all_strings(batch.where(F.col("vakcina").isNotNull()), dictionary)
            cleaned.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        finally:
            batch.unpersist()

    run_available(source, "append", state, on_batch)
    return out


# ---------------------------------------------------------------------------- record feeds


def record_count_stream(
    source: DataFrame, state: str, report: Callable[[DataFrame], DataFrame]
) -> str:
    """Keeps ``report(counts)`` current, where counts are rows per (datum, kraj_nazev)."""
    out = f"{state}/result"

    def on_batch(counts: DataFrame, batch_id: int) -> None:
        replace_table(report(counts), out)

    stream = source.groupBy("datum", "kraj_nazev").agg(F.count(F.lit(1)).alias("n"))
    run_available(stream, "complete", state, on_batch)
    return out


def _sum_by(counts: DataFrame, key: str, name: str, out: str) -> DataFrame:
    return (
        counts.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(name))
        .agg(F.sum("n").alias(out))
    )


# ---------------------------------------------------------------------------- feed lines


def ingest_line_stream(spark: SparkSession, source: DataFrame, state: str) -> DataFrame:
    """Loads raw feed files arriving as lines, each file once, with rejects quarantined.

    Lines are staged per micro-batch and ingested when the run ends. A file of which a later
    run brings more lines is ingested again whole, so after any run the state equals one batch
    ingest of all lines so far. The line counts kept for each micro-batch tell which ones hold
    lines of new or longer files; only those are read, so a run's work follows what has arrived.
    """
    staged, arrived = f"{state}/staged", f"{state}/arrived"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id}"
        replace_table(batch, f"{staged}/{name}")
        stored = batch.sparkSession.read.schema(LINES_SCHEMA).parquet(f"{staged}/{name}")
        replace_table(line_counts(stored), f"{arrived}/{name}")

    run_available(source, "append", state, on_batch)
    counts = read_or_none(spark, arrived)
    if counts is not None:
        sizes = counts.groupBy("file_id").agg(F.sum("n_lines").alias("n_lines"))
        files = files_to_load(sizes, read_log(spark, state))
        batches = counts.join(files, "file_id", "left_semi").select("batch").distinct().collect()
        if batches:
            folders = [f"{staged}/batch={row.batch}" for row in batches]
            ingest_files(spark, spark.read.schema(LINES_SCHEMA).parquet(*folders), state)
    return read_log(spark, state).select(
        "file_id",
        "feed",
        (F.col("status") == "loaded").alias("header_ok"),
        "n_loaded",
        F.col("n_bad").alias("n_rejected"),
    )


# ---------------------------------------------------------------------------- jobs


def _dose_job(spark, folder, name, report, columns, check=True) -> DataFrame:
    out = dose_report_stream(
        spark,
        read_feed_stream(spark, folder, DOSES, "doses.parquet"),
        load_dictionary(spark, folder),
        job_state(spark, name, folder, DOSES.name),
        report,
        check,
    )
    return read_result(spark, out, columns)


def doses_by_region_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _dose_job(
        spark,
        folder,
        "doses_by_region_stream",
        dose_reports.by_region,
        ["region", "pocet_davek", "total_vaccinations"],
    ).orderBy("region")


def doses_by_date_and_region_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _dose_job(
        spark,
        folder,
        "doses_by_date_and_region_stream",
        lambda cube: dose_reports.rows_by_date_and_region(cube, "n_rows", "n_rows"),
        ["datum", "region", "n_rows"],
    ).orderBy("datum", "region")


def doses_by_manufacturer_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _dose_job(
        spark,
        folder,
        "doses_by_manufacturer_stream",
        dose_reports.by_manufacturer,
        ["date", "vaccine", "pocet_davek", "total_vaccinations"],
    ).orderBy("date", "vaccine")


def doses_national_series_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The series over all rows so far; fails unless it starts on the campaign's first day.

    That is checked once everything available has been read, as the first day's rows may come last.
    A failed check leaves the stream ready to go on.
    """
    dictionary = load_dictionary(spark, folder)
    series = _dose_job(
        spark,
        folder,
        "doses_national_series_stream",
        lambda cube: dose_reports.national_series(cube, dictionary, check=False),
        ["date", "vaccine", *dose_reports.MEASURES],
    )
    require_first_date(series.withColumn("date", F.col("date").cast("date")), "date", FIRST_DOSE_DATE)
    return series.orderBy("date")


def unknown_vaccine_names_stream(spark: SparkSession, folder: str) -> DataFrame:
    dictionary = load_dictionary(spark, folder)

    def unknown(cube: DataFrame) -> DataFrame:
        return (
            cube.where(~F.col(KNOWN))
            .groupBy("vakcina")
            .agg(F.sum("n_rows").alias("n_rows"))
        )

    return _dose_job(
        spark, folder, "unknown_vaccine_names_stream", unknown, ["vakcina", "n_rows"], check=False
    ).orderBy("vakcina")


def doses_clean_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = clean_dose_stream(
        read_feed_stream(spark, folder, DOSES, "doses.parquet"),
        load_dictionary(spark, folder),
        job_state(spark, "doses_clean_stream", folder, DOSES.name),
    )
    return read_result(spark, out, DOSES.columns)


def _record_job(spark, folder, feed, name, report, columns) -> DataFrame:
    out = record_count_stream(
        read_feed_stream(spark, folder, FEEDS[feed], f"{feed}.parquet"),
        job_state(spark, name, folder, feed),
        report,
    )
    return read_result(spark, out, columns)


def registrations_by_region_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _record_job(
        spark,
        folder,
        REGISTRATIONS.name,
        "registrations_by_region_stream",
        lambda c: _sum_by(c, "kraj_nazev", "region", "total_registrations"),
        ["region", "total_registrations"],
    ).orderBy("region")


def registrations_by_date_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _record_job(
        spark,
        folder,
        REGISTRATIONS.name,
        "registrations_by_date_stream",
        lambda c: _sum_by(c, "datum", "date", "total_registrations"),
        ["date", "total_registrations"],
    ).orderBy("date")


def registrations_by_date_and_region_stream(spark: SparkSession, folder: str) -> DataFrame:
    def cells(c: DataFrame) -> DataFrame:
        return c.where(F.col("datum").isNotNull() & F.col("kraj_nazev").isNotNull()).select(
            "datum", F.col("kraj_nazev").alias("region"), F.col("n").alias("total_registrations")
        )

    return _record_job(
        spark,
        folder,
        REGISTRATIONS.name,
        "registrations_by_date_and_region_stream",
        cells,
        ["datum", "region", "total_registrations"],
    ).orderBy("datum", "region")


def reservations_by_date_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _record_job(
        spark,
        folder,
        RESERVATIONS.name,
        "reservations_by_date_stream",
        lambda c: _sum_by(c, "datum", "date", "total_reservations"),
        ["date", "total_reservations"],
    ).orderBy("date")


def feed_lines_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    lines = table_stream(spark, f"{folder}/feed_lines.parquet", LINES_SCHEMA)
    return ingest_line_stream(
        spark, lines, job_state(spark, "feed_lines_stream_ingest", folder, "feed_lines")
    ).orderBy("file_id")

