"""Registration feed reports: one feed row is one registration, blocked and repeated ones too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import job_dir
from ..feeds import REGISTRATIONS
from ..operators.checks import require_columns
from ..sources.tables import read_table
from . import records


def load_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """The registration feed table, after its column contract check."""
    return require_columns(read_table(spark, folder, "registrations"), REGISTRATIONS)


def parse_reservation_day(text: Column) -> Column:
    """The reservation day of the unparsed text, or null.

    Accepted forms are exactly ``yyyy-mm-dd`` and ``d.m.yyyy`` (day and month of one or two
    digits), naming a real calendar day; anything else, outer spaces included, is null.
    """
    iso = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    dmy_re = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"
    dmy = text.rlike(dmy_re)
    year = F.when(iso, F.substring(text, 1, 4)).when(dmy, F.regexp_extract(text, dmy_re, 3))
    month = F.when(iso, F.substring(text, 6, 2)).when(dmy, F.regexp_extract(text, dmy_re, 2))
    day = F.when(iso, F.substring(text, 9, 2)).when(dmy, F.regexp_extract(text, dmy_re, 1))
    normalized = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    parsed = F.try_to_date(normalized, "yyyy-MM-dd")
    return F.when((iso | dmy) & (year.cast("int") >= 1), parsed)


def reservation_lag(feed: DataFrame) -> DataFrame:
    """Distribution of days from registration to reservation for rows with a reservation."""
    counted = feed.where((F.col("rezervace") == "1") & F.col("datum").isNotNull())
    lag = F.datediff(parse_reservation_day(F.col("datum_rezervace")), F.col("datum"))
    return (
        counted.groupBy(lag.cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("n_registrations"))
        .orderBy(F.col("lag_days").asc_nulls_first())
    )


def reservation_rate(feed: DataFrame) -> DataFrame:
    """Per region and age group: registrations, those with a reservation, and the share."""
    return (
        feed.where(F.col("kraj_nazev").isNotNull() & F.col("vekova_skupina").isNotNull())
        .groupBy(F.col("kraj_nazev").alias("region"), F.col("vekova_skupina").alias("age_group"))
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.sum(F.when(F.col("rezervace") == "1", 1).otherwise(0)).cast("long").alias("reserved"),
        )
        .withColumn("share", F.col("reserved") / F.col("registrations"))
        .orderBy("region", "age_group")
    )


def blocked_by_reason(feed: DataFrame) -> DataFrame:
    """Blocked registrations per region and reason, with their share of the region's rows.

    One aggregation by region, blocked flag and reason; the region totals are a window over
    that reduced result.
    """
    blocked = F.coalesce(F.col("zablokovano") == "1", F.lit(False))
    reduced = (
        feed.where(F.col("kraj_nazev").isNotNull())
        .groupBy(
            F.col("kraj_nazev").alias("region"),
            blocked.alias("_blocked"),
            F.when(blocked, F.col("duvod_blokace")).alias("reason"),
        )
        .agg(F.count(F.lit(1)).alias("n_blocked"))
    )
    region_total = F.sum("n_blocked").over(Window.partitionBy("region"))
    return (
        reduced.withColumn("share", F.col("n_blocked") / region_total)
        .where(F.col("_blocked"))
        .select("region", "reason", "n_blocked", "share")
        .orderBy("region", F.col("reason").asc_nulls_first())
    )


def by_site(feed: DataFrame) -> DataFrame:
    """Rows per site id, with the site's name and region code, most popular first."""
    return (
        feed.groupBy("ockovaci_misto_id")
        .agg(
            F.min("ockovaci_misto_nazev").alias("ockovaci_misto_nazev"),
            F.min("kraj_nuts_kod").alias("kraj_nuts_kod"),
            F.count(F.lit(1)).alias("total_registrations"),
        )
        .orderBy(F.col("total_registrations").desc(), F.col("ockovaci_misto_id").asc())
    )


def sites_per_day_approx(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: a HyperLogLog++ estimate of the distinct sites receiving registrations."""
    return (
        feed.where(F.col("datum").isNotNull())
        .groupBy("datum")
        .agg(F.approx_count_distinct("ockovaci_misto_id", rsd).cast("double").alias("n_sites"))
        .orderBy("datum")
    )


# ---------------------------------------------------------------------------- jobs


def registrations_checked(spark: SparkSession, folder: str) -> DataFrame:
    return load_registrations(spark, folder)


def registrations_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return records.count_by_date(load_registrations(spark, folder), "total_registrations")


def registrations_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return records.count_by_region(load_registrations(spark, folder), "total_registrations")


def registrations_by_date_and_region(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{job_dir(spark, 'matrices', folder)}/registrations_by_date_and_region.csv"
    return records.date_region_cells(load_registrations(spark, folder), path)


def registrations_by_date_and_age_group(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{job_dir(spark, 'matrices', folder)}/registrations_by_date_and_age_group.csv"
    feed = load_registrations(spark, folder)
    return records.count_cells(feed, "datum", "vekova_skupina", "vekova_skupina", "rows", path, 0)


def registrations_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return records.running_count_by_date(load_registrations(spark, folder), "total_registrations")


def registrations_running_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return records.running_count_by_region(load_registrations(spark, folder))


def registrations_blocked_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return blocked_by_reason(load_registrations(spark, folder))


def registrations_reservation_lag(spark: SparkSession, folder: str) -> DataFrame:
    return reservation_lag(load_registrations(spark, folder))


def registrations_reservation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reservation_rate(load_registrations(spark, folder))


def registrations_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return by_site(load_registrations(spark, folder))


def registrations_sites_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sites_per_day_approx(load_registrations(spark, folder))


def by_priority_group(feed: DataFrame) -> DataFrame:
    """Per priority group: registrations, those with a reservation, and blocked ones."""
    return (
        feed.groupBy(F.col("prioritni_skupina").alias("priority_group"))
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.sum(F.when(F.col("rezervace") == "1", 1).otherwise(0)).cast("long").alias("reserved"),
            F.sum(F.when(F.col("zablokovano") == "1", 1).otherwise(0)).cast("long").alias("blocked"),
        )
        .orderBy(F.col("priority_group").asc_nulls_first())
    )


def registrations_by_priority_group(spark: SparkSession, folder: str) -> DataFrame:
    return by_priority_group(load_registrations(spark, folder))


def by_week_and_region(feed: DataFrame) -> DataFrame:
    """Registrations per ISO week (its Monday) and exact region text."""
    week = F.date_trunc("week", F.col("datum")).cast("date")
    return (
        feed.where(F.col("datum").isNotNull() & F.col("kraj_nazev").isNotNull())
        .groupBy(week.alias("week"), F.col("kraj_nazev").alias("region"))
        .agg(F.count(F.lit(1)).alias("total_registrations"))
        .orderBy("week", "region")
    )


def registrations_by_week_and_region(spark: SparkSession, folder: str) -> DataFrame:
    return by_week_and_region(load_registrations(spark, folder))
