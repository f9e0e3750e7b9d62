"""Reports of record feeds (registrations, reservations): one feed row is one record.

Every report counts feed rows, repeats included, after leaving out rows whose grouping key
is null. Text keys are compared exactly as stored. Each report is one ``groupBy`` with
map-side partial aggregation; the date-by-region matrix is built from the reduced counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import running_total
from .matrices import matrix_report


def count_by_date(feed: DataFrame, out: str) -> DataFrame:
    """Rows per day (not cumulative); rows with no date left out."""
    return (
        feed.where(F.col("datum").isNotNull())
        .groupBy(F.col("datum").alias("date"))
        .agg(F.count(F.lit(1)).alias(out))
        .orderBy("date")
    )


def count_by_region(feed: DataFrame, out: str) -> DataFrame:
    """Rows per exact region text; rows with no region left out, null dates counted."""
    return (
        feed.where(F.col("kraj_nazev").isNotNull())
        .groupBy(F.col("kraj_nazev").alias("region"))
        .agg(F.count(F.lit(1)).alias(out))
        .orderBy("region")
    )


def count_cells(
    feed: DataFrame, row_key: str, col_key: str, col_name: str, out: str, path: str, fill=None
) -> DataFrame:
    """The ``row_key`` by ``col_key`` count matrix, written to ``path`` and returned as cells.

    Every row key with a row is paired with every column value present; absent cells get
    ``fill`` (None keeps them null).
    """
    reduced = (
        feed.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
        .groupBy(row_key, F.col(col_key).alias(col_name))
        .agg(F.count(F.lit(1)).alias(out))
    )
    return matrix_report(reduced, [row_key], col_name, out, path, fill)


def date_region_cells(feed: DataFrame, path: str) -> DataFrame:
    """Sparse date-by-region matrix of rows as cells: absent cells are null, never 0."""
    return count_cells(feed, "datum", "kraj_nazev", "region", "rows", path)


def running_count_by_date(feed: DataFrame, out: str) -> DataFrame:
    """Per day with rows: the number of rows dated on or before it."""
    daily = (
        feed.where(F.col("datum").isNotNull())
        .groupBy(F.col("datum").alias("date"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return running_total(daily, "date", {out: "_n"}).select("date", out).orderBy("date")


def running_count_by_region(feed: DataFrame) -> DataFrame:
    """Per region and day with rows: that day's rows and the region's running total."""
    daily = (
        feed.where(F.col("datum").isNotNull() & F.col("kraj_nazev").isNotNull())
        .groupBy(F.col("kraj_nazev").alias("region"), F.col("datum").alias("date"))
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    return running_total(
        daily, "date", {"total_registrations": "registrations"}, ["region"]
    ).orderBy("region", "date")
