"""Reservation feed reports: one feed row is a site's capacity on a day and calendar.

The count reports give the reservation feed the same breakdowns as the registration feed,
with the measure named ``total_reservations``: they count feed rows, not bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import job_dir
from ..feeds import RESERVATIONS
from ..functions.columns import fill_missing
from ..operators.checks import require_columns
from ..sources.tables import read_table
from . import records


def load_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """The reservation feed table, after its column contract check."""
    return require_columns(read_table(spark, folder, "reservations"), RESERVATIONS)


def capacity_by_date_and_region(feed: DataFrame) -> DataFrame:
    """Free and maximum capacity per day and region, with counts of inconsistent rows."""
    free, top = F.col("volna_kapacita"), F.col("maximalni_kapacita")
    return (
        feed.where(F.col("kraj_nazev").isNotNull())
        .groupBy("datum", F.col("kraj_nazev").alias("region"))
        .agg(
            F.sum(fill_missing(free)).alias("free_capacity"),
            F.sum(fill_missing(top)).alias("max_capacity"),
            F.countDistinct("ockovaci_misto_id").alias("n_sites"),
            F.sum(F.when(free < 0, 1).otherwise(0)).cast("long").alias("n_negative"),
            F.sum(F.when(free > top, 1).otherwise(0)).cast("long").alias("n_over"),
        )
        .orderBy("datum", "region")
    )


# ---------------------------------------------------------------------------- jobs


def reservations_checked(spark: SparkSession, folder: str) -> DataFrame:
    return load_reservations(spark, folder)


def reservations_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return records.count_by_date(load_reservations(spark, folder), "total_reservations")


def reservations_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return records.count_by_region(load_reservations(spark, folder), "total_reservations")


def reservations_by_date_and_region(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{job_dir(spark, 'matrices', folder)}/reservations_by_date_and_region.csv"
    return records.date_region_cells(load_reservations(spark, folder), path)


def reservations_by_date_and_calendar(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{job_dir(spark, 'matrices', folder)}/reservations_by_date_and_calendar.csv"
    feed = load_reservations(spark, folder)
    return records.count_cells(
        feed, "datum", "kalendar_ockovani", "kalendar_ockovani", "rows", path
    )


def reservations_capacity_by_date_and_region(spark: SparkSession, folder: str) -> DataFrame:
    return capacity_by_date_and_region(load_reservations(spark, folder))


def utilization_by_date_and_region(feed: DataFrame) -> DataFrame:
    """Booked share of capacity per day and region, over rows with both capacities.

    Booked places are maximum minus free capacity as stored, so inconsistent rows (negative
    free or free above the maximum) move the share as they would in the feed itself.
    """
    free, top = F.col("volna_kapacita"), F.col("maximalni_kapacita")
    both = free.isNotNull() & top.isNotNull()
    return (
        feed.where(F.col("kraj_nazev").isNotNull() & both)
        .groupBy("datum", F.col("kraj_nazev").alias("region"))
        .agg(
            F.sum(top - free).alias("booked"),
            F.sum(top).alias("capacity"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .withColumn(
            "utilization",
            F.when(F.col("capacity") != 0, F.col("booked") / F.col("capacity")),
        )
        .orderBy("datum", "region")
    )


def reservations_utilization_by_date_and_region(spark: SparkSession, folder: str) -> DataFrame:
    return utilization_by_date_and_region(load_reservations(spark, folder))


def capacity_series(feed: DataFrame, days: int = 7) -> DataFrame:
    """National free and maximum capacity per day, with means over the trailing ``days``.

    A day's mean is taken over the days with rows among it and the ``days - 1`` days before.
    Each daily total is sent to the days whose window holds it (an explode of day offsets)
    and averaged there, so the series is computed by grouped aggregation, not by one window
    over the whole calendar.
    """
    daily = (
        feed.where(F.col("datum").isNotNull())
        .groupBy("datum")
        .agg(
            F.sum(fill_missing("volna_kapacita")).alias("free_capacity"),
            F.sum(fill_missing("maximalni_kapacita")).alias("max_capacity"),
        )
    )
    spread = daily.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add(F.col("datum"), k)
            )
        ).alias("day"),
        "free_capacity",
        "max_capacity",
    )
    means = spread.groupBy(F.col("day").alias("datum")).agg(
        F.avg("free_capacity").alias(f"free_mean_{days}d"),
        F.avg("max_capacity").alias(f"max_mean_{days}d"),
    )
    return daily.join(means, "datum", "left").orderBy("datum")


def reservations_capacity_series(spark: SparkSession, folder: str) -> DataFrame:
    return capacity_series(load_reservations(spark, folder))
