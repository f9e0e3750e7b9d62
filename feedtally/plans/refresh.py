"""The morning refresh: read each feed once, run every check, then overwrite its CSV reports.

All checks of a feed run before the first write, so a failing feed writes nothing and keeps
its earlier files. Each report is written whole into its own folder with one part file;
rewriting the same input gives byte-identical files, so a rerun after a stop part-way
leaves the same set of files as an uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import job_dir, materialize
from ..feeds import FIRST_DOSE_DATE
from ..operators.aggregates import category_values, matrix_body, numbered_lines
from ..operators.checks import require_first_date
from ..sources.csv_files import report_lines, write_lines, write_report
from . import doses as dose_reports
from .matrices import write_matrix
from .registrations import load_registrations
from .reservations import load_reservations

RESULT_SCHEMA = "report string, n_rows bigint"


def run_concurrently(tasks: list[tuple[str, Callable[[], int]]]) -> list[tuple[str, int]]:
    """Runs independent Spark actions as concurrent jobs; results keep the task order.

    Each report is a small job over reduced data, so running them side by side keeps the
    cluster's cores busy instead of leaving most idle while one report is written.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [(name, pool.submit(task)) for name, task in tasks]
        return [(name, future.result()) for name, future in futures]


def refresh_doses(spark: SparkSession, folder: str, out: str) -> list[tuple[str, int]]:
    """Checks the dose feed (columns, vaccine names, first date), then writes four reports."""
    doses = dose_reports.load_doses(spark, folder)
    dictionary = dose_reports.load_dictionary(spark, folder)
    cube = dose_reports.dose_cube(doses, dictionary)
    require_first_date(cube.where(F.col("poradi_davky").isNotNull()), "datum", FIRST_DOSE_DATE)
    series = dose_reports.national_series(cube, dictionary, check=False, sort=False)
    manufacturer = dose_reports.by_manufacturer(cube, sort=False)
    regions = dose_reports.by_region(cube, sort=False)
    cells = dose_reports.rows_by_date_and_region(cube)
    return run_concurrently(
        [
            (
                "by_manufacturer.csv",
                lambda: write_report(
                    manufacturer, ["date", "vaccine"], f"{out}/by_manufacturer.csv"
                ),
            ),
            (
                "by_date_and_region.csv",
                lambda: write_matrix(
                    cells, ["datum"], "region", "rows", f"{out}/by_date_and_region.csv", fill=0
                ),
            ),
            ("by_region.csv", lambda: write_report(regions, ["region"], f"{out}/by_region.csv")),
            ("aggregation.csv", lambda: write_report(series, ["date"], f"{out}/aggregation.csv")),
        ]
    )


def refresh_records(feed: DataFrame, name: str, measure: str, out: str) -> list[tuple[str, int]]:
    """Writes the by-date, by-region and date-by-region reports of a record feed.

    The feed is read once: reduced to row counts per (date, region), null keys kept as
    groups, written once as a table, and the three reports are sums over that.
    """
    shared = materialize(
        feed.groupBy("datum", "kraj_nazev").agg(F.count(F.lit(1)).alias("rows")), f"{name}_counts"
    )
    by_date = (
        shared.where(F.col("datum").isNotNull())
        .groupBy(F.col("datum").alias("date"))
        .agg(F.sum("rows").alias(measure))
    )
    by_region = (
        shared.where(F.col("kraj_nazev").isNotNull())
        .groupBy(F.col("kraj_nazev").alias("region"))
        .agg(F.sum("rows").alias(measure))
    )
    cells = shared.where(F.col("datum").isNotNull() & F.col("kraj_nazev").isNotNull()).select(
        "datum", F.col("kraj_nazev").alias("region"), "rows"
    )
    return run_concurrently(
        [
            (
                f"{name}_by_date.csv",
                lambda: write_report(by_date, ["date"], f"{out}/{name}_by_date.csv"),
            ),
            (
                f"{name}_by_region.csv",
                lambda: write_report(by_region, ["region"], f"{out}/{name}_by_region.csv"),
            ),
            (
                f"{name}_by_date_and_region.csv",
                lambda: write_matrix(
                    cells, ["datum"], "region", "rows", f"{out}/{name}_by_date_and_region.csv"
                ),
            ),
        ]
    )


def refresh_registrations(spark: SparkSession, folder: str, out: str) -> list[tuple[str, int]]:
    return refresh_records(
        load_registrations(spark, folder), "registrations", "total_registrations", out
    )


def refresh_reservations(spark: SparkSession, folder: str, out: str) -> list[tuple[str, int]]:
    return refresh_records(
        load_reservations(spark, folder), "reservations", "total_reservations", out
    )


def refresh_all(spark: SparkSession, folder: str, out: str) -> tuple[list, dict[str, Exception]]:
    """Refreshes the three feeds independently and side by side; a failing feed does not
    stop the others and keeps its earlier files.

    Returns the written reports as ``(feed, report, n_rows)`` and the failures by feed.
    """
    jobs = (
        ("doses", refresh_doses),
        ("registrations", refresh_registrations),
        ("reservations", refresh_reservations),
    )
    written, failed = [], {}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [(feed, pool.submit(job, spark, folder, out)) for feed, job in jobs]
        for feed, future in futures:
            try:
                written.extend((feed, report, n) for report, n in future.result())
            except Exception as e:
                failed[feed] = e
    return written, failed


# ---------------------------------------------------------------------------- jobs


def _result(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def dose_reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _result(spark, refresh_doses(spark, folder, job_dir(spark, "reports", folder)))


def registration_reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _result(spark, refresh_registrations(spark, folder, job_dir(spark, "reports", folder)))


def reservation_reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _result(spark, refresh_reservations(spark, folder, job_dir(spark, "reports", folder)))


def daily_refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    written, failed = refresh_all(spark, folder, job_dir(spark, "reports", folder))
    for feed, error in failed.items():
        logging.getLogger(__name__).error("%s: reports not refreshed: %s", feed, error)
    return spark.createDataFrame(written, "feed string, report string, n_rows bigint")


def csv_report_write(spark: SparkSession, folder: str) -> DataFrame:
    """Writes by_region.csv and returns its lines ``(line_no, text)``."""
    cube, _ = dose_reports.checked_cube(spark, folder)
    report = dose_reports.by_region(cube)
    lines = report_lines(report, ["region"])
    write_lines(lines, f"{job_dir(spark, 'csv_write', folder)}/by_region.csv")
    return lines.orderBy("line_no")


def csv_matrix_write(spark: SparkSession, folder: str) -> DataFrame:
    """Writes registrations_by_date_and_region.csv and returns its lines ``(line_no, text)``."""
    feed = load_registrations(spark, folder)
    reduced = (
        feed.where(F.col("datum").isNotNull() & F.col("kraj_nazev").isNotNull())
        .groupBy("datum", F.col("kraj_nazev").alias("region"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    values = category_values(reduced, "region")
    body, header = matrix_body(reduced, ["datum"], "region", "rows", values)
    lines = numbered_lines(body, [F.col("datum").asc()], header)
    write_lines(lines, f"{job_dir(spark, 'csv_write', folder)}/registrations_by_date_and_region.csv")
    return lines.orderBy("line_no")
