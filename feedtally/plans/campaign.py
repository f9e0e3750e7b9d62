"""Sheets that compare the feeds: waiting lists, one campaign overview, coverage and reconciliation.

Feeds meet only after each has been reduced to one row per key. Their measures are then stacked and
summed, so no feed's rows multiply another's and a key that only one feed has is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import job_dir
from ..functions.columns import fill_missing
from ..operators.aggregates import running_total
from ..sources.csv_files import publish_report
from ..sources.tables import read_table
from .doses import dose_cube, load_dictionary, load_doses
from .registrations import load_registrations, parse_reservation_day
from .reservations import load_reservations

DAY_AND_REGION = ["datum", "kraj_nuts_kod"]


def _sum_when(condition: Column, measure: str) -> Column:
    return F.sum(F.when(condition, F.col(measure)).otherwise(0))


# ---------------------------------------------------------------------------- queues


def waiting_by_region(registrations: DataFrame) -> DataFrame:
    """Per region and day on which anyone joins or leaves: both numbers and who still waits.

    A person joins on the day of registration and leaves on the reservation day. Without a
    reservation they stay; with one that is unreadable or not later than the registration they
    are left out. Days after the last registration appear as long as people leave on them.
    """
    reserved = F.coalesce(F.col("rezervace") == "1", F.lit(False))
    leaves = F.when(reserved, parse_reservation_day(F.col("datum_rezervace")))
    people = registrations.where(F.col("datum").isNotNull()).select("datum", "kraj_nuts_kod", reserved.alias("reserved"), leaves.alias("leaves"))
    people = people.where(~F.col("reserved") | (F.col("leaves") > F.col("datum")))
    moves = F.array(
        F.struct(F.col("datum").alias("day"), F.lit(1).alias("joined"), F.lit(0).alias("left")),
        F.struct(F.col("leaves").alias("day"), F.lit(0).alias("joined"), F.lit(1).alias("left")),
    )
    daily = (
        people.select("kraj_nuts_kod", F.explode(moves).alias("move"))
        .where(F.col("move.day").isNotNull())
        .groupBy(F.col("move.day").alias("datum"), "kraj_nuts_kod")
        .agg(F.sum("move.joined").alias("joined"), F.sum("move.left").alias("left"))
        .withColumn("stay", F.col("joined") - F.col("left"))
    )
    return running_total(daily, "datum", {"waiting": "stay"}, ["kraj_nuts_kod"]).drop("stay").orderBy(*DAY_AND_REGION)


def backlog_by_site(registrations: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per site and day: people without a reservation who join its queue, its places, and what is left.

    Places serve the queue first and are lost if nobody waits. The queue's length is therefore the
    running sum of joined minus places, less the lowest value that sum has had so far (or 0).
    """
    site = "ockovaci_misto_id"
    joined = (
        registrations.where(F.col("datum").isNotNull() & ~F.coalesce(F.col("rezervace") == "1", F.lit(False)))
        .groupBy(site, "datum").agg(F.count(F.lit(1)).alias("joined"))
    )
    free = F.greatest(fill_missing("volna_kapacita"), F.lit(0))
    places = reservations.where(F.col("datum").isNotNull()).groupBy(site, "datum").agg(F.sum(free).alias("places"))
    daily = joined.unionByName(places, allowMissingColumns=True).groupBy(site, "datum").agg(
        fill_missing(F.sum("joined")).alias("joined"), fill_missing(F.sum("places")).alias("places"))
    so_far = Window.partitionBy(site).orderBy("datum").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = Window.partitionBy(site).orderBy("datum")
    sheet = daily.withColumn("sum", F.sum(F.col("joined") - F.col("places")).over(so_far))
    sheet = sheet.withColumn("waiting", F.col("sum") - F.least(F.lit(0), F.min("sum").over(so_far)))
    served = F.lag("waiting", 1, 0).over(days) + F.col("joined") - F.col("waiting")
    return (
        sheet.withColumn("served", served)
        .select(site, "datum", "joined", "places", "served", "waiting", (F.col("places") - F.col("served")).alias("unused"))
        .orderBy(site, "datum")
    )


# ---------------------------------------------------------------------------- comparisons


def campaign_overview(cube: DataFrame, registrations: DataFrame, reservations: DataFrame) -> DataFrame:
    """Doses, registrations and capacity side by side per day and region code.

    ``cube`` holds checked doses reduced by day and region code. A feed without rows for a pair counts
    as 0 doses and registrations but leaves the capacities null, as no site reported any.
    """
    doses = cube.groupBy(*DAY_AND_REGION).agg(F.sum("dose_sum").alias("doses"))
    counts = registrations.groupBy(*DAY_AND_REGION).agg(F.count(F.lit(1)).alias("registrations"))
    capacity = reservations.groupBy(*DAY_AND_REGION).agg(
        F.sum(fill_missing("volna_kapacita")).alias("free_capacity"), F.sum(fill_missing("maximalni_kapacita")).alias("max_capacity"))
    stacked = doses.unionByName(counts, allowMissingColumns=True).unionByName(capacity, allowMissingColumns=True)
    return (
        stacked.where(F.col("datum").isNotNull() & F.col("kraj_nuts_kod").isNotNull())
        .groupBy(*DAY_AND_REGION)
        .agg(
            fill_missing(F.sum("doses")).alias("doses"),
            fill_missing(F.sum("registrations")).alias("registrations"),
            F.sum("free_capacity").alias("free_capacity"),
            F.sum("max_capacity").alias("max_capacity"),
        )
    )


def _once_per_row(export: DataFrame, row: str, once: str, repeated: str) -> DataFrame:
    """Doses per day and region with each ``row`` identifier counted once, and what its copies add.

    Copies are equal, so they are counted inside each task before any shuffle.
    """
    rows = export.groupBy(row, *DAY_AND_REGION, "pocet_davek").agg(F.count(F.lit(1)).alias("copies"))
    count = fill_missing("pocet_davek")
    return rows.groupBy(*DAY_AND_REGION).agg(F.sum(count).alias(once), F.sum(count * (F.col("copies") - 1)).alias(repeated))


def reconcile_exports(doses: DataFrame, demographics: DataFrame) -> DataFrame:
    """Both exports' doses per day and region code, their difference, and what repeated rows add.

    Null codes form a group of their own. ``doses`` plus ``repeated_doses`` is the plain sum of the dose feed.
    """
    both = _once_per_row(doses, "id", "doses", "repeated_doses").unionByName(
        _once_per_row(demographics, "row_id", "demographics", "_").drop("_"), allowMissingColumns=True)
    return (
        both.groupBy(*DAY_AND_REGION)
        .agg(*[fill_missing(F.sum(c)).alias(c) for c in ("doses", "demographics", "repeated_doses")])
        .select(*DAY_AND_REGION, "doses", "demographics", (F.col("doses") - F.col("demographics")).alias("difference"), "repeated_doses")
        .orderBy(*DAY_AND_REGION)
    )


# ---------------------------------------------------------------------------- age groups


def _fully(measure: str = "dose_sum") -> Column:
    """Completed vaccinations: second doses, or the only dose of a single-dose product."""
    return _sum_when(F.col("poradi_davky") == F.when(F.col("single"), 1).otherwise(2), measure)


def coverage(cube: DataFrame, population: DataFrame) -> DataFrame:
    """People vaccinated and fully vaccinated per hundred inhabitants of each region and age group.

    Every row of ``population`` is kept, also where nobody was vaccinated; a population of 0 gives
    null rates. Rates are not capped.
    """
    keys = ["kraj_nuts_kod", "vekova_skupina"]
    people = cube.groupBy(*keys).agg(
        _sum_when(F.col("poradi_davky") == 1, "dose_sum").alias("people_vaccinated"), _fully().alias("people_fully_vaccinated"))
    joined = population.select(*keys, F.col("pocet_obyvatel").alias("population")).join(people, keys, "left")
    counts = joined.select(*keys, "population", *[fill_missing(c).alias(c) for c in ("people_vaccinated", "people_fully_vaccinated")])
    inhabited = F.when(F.col("population") != 0, F.col("population"))
    return counts.select(
        "*",
        (F.col("people_vaccinated") * 100 / inhabited).alias("vaccinated_per_hundred"),
        (F.col("people_fully_vaccinated") * 100 / inhabited).alias("fully_vaccinated_per_hundred"),
    ).orderBy(*keys)


def series_by_age(cube: DataFrame) -> DataFrame:
    """Cumulative first, second and booster doses per date and age group."""
    number = F.col("poradi_davky")
    daily = (
        cube.where(number.isNotNull() & F.col("vekova_skupina").isNotNull())
        .groupBy(F.col("datum").alias("date"), F.col("vekova_skupina").alias("age_group"))
        .agg(
            _sum_when(number == 1, "dose_sum").alias("people_vaccinated"),
            _fully().alias("people_fully_vaccinated"),
            _sum_when(number == 3, "dose_sum").alias("people_boosted_1"),
            _sum_when(number == 4, "dose_sum").alias("people_boosted_2"),
        )
    )
    measures = ["people_vaccinated", "people_fully_vaccinated", "people_boosted_1", "people_boosted_2"]
    totals = running_total(daily, "date", {m: m for m in measures}, ["age_group"])
    return totals.withColumn("total_vaccinations", F.col("people_vaccinated") + F.col("people_fully_vaccinated"))


def doses_by_district_and_age(doses: DataFrame, demographics: DataFrame) -> DataFrame:
    """Each district's doses, spread over age groups like those of its region, day, vaccine and dose number.

    Doses without a counterpart in ``demographics``, or one that sums to 0, go to the null age group,
    so a district's doses stay whole. Both exports are reduced before they meet.
    """
    keys = ["datum", "vakcina", "poradi_davky", "kraj_nuts_kod"]
    given = doses.groupBy(*keys, "orp_bydliste_kod").agg(F.sum(fill_missing("pocet_davek")).alias("given"))
    ages = demographics.groupBy(*keys, "vekova_skupina").agg(F.sum(fill_missing("pocet_davek")).alias("part"))
    ages = ages.withColumn("whole", F.sum("part").over(Window.partitionBy(*keys))).where(F.col("whole") != 0)
    share = F.when(F.col("whole").isNull(), F.col("given").cast("double")).otherwise(F.col("given") * F.col("part") / F.col("whole"))
    return (
        given.join(ages, keys, "left")
        .groupBy("orp_bydliste_kod", "poradi_davky", "vekova_skupina")
        .agg(F.sum(share).alias("doses"))
        .orderBy("orp_bydliste_kod", "poradi_davky", "vekova_skupina")
    )


# ---------------------------------------------------------------------------- jobs


def registrations_waiting_by_date_and_region(spark: SparkSession, folder: str) -> DataFrame:
    return waiting_by_region(load_registrations(spark, folder))


def registrations_backlog_by_date_and_site(spark: SparkSession, folder: str) -> DataFrame:
    return backlog_by_site(load_registrations(spark, folder), load_reservations(spark, folder))


def campaign_overview_by_date_and_region(spark: SparkSession, folder: str) -> DataFrame:
    """Writes campaign_overview.csv and returns its rows; an unknown vaccine name fails before that."""
    cube = dose_cube(load_doses(spark, folder), load_dictionary(spark, folder), tuple(DAY_AND_REGION))
    sheet = campaign_overview(cube, load_registrations(spark, folder), load_reservations(spark, folder))
    return publish_report(sheet, DAY_AND_REGION, job_dir(spark, "campaign", folder), "campaign_overview.csv")


def vaccination_coverage_by_region_and_age(spark: SparkSession, folder: str) -> DataFrame:
    keys = ("poradi_davky", "kraj_nuts_kod", "vekova_skupina")
    cube = dose_cube(read_table(spark, folder, "dose_demographics"), load_dictionary(spark, folder), keys)
    return coverage(cube, read_table(spark, folder, "population"))


def dose_exports_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_exports(load_doses(spark, folder), read_table(spark, folder, "dose_demographics"))


def dose_age_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrites by_age_group.csv and returns its rows; an unknown vaccine name fails before that."""
    demographics = read_table(spark, folder, "dose_demographics")
    cube = dose_cube(demographics, load_dictionary(spark, folder), ("datum", "poradi_davky", "vekova_skupina"))
    return publish_report(series_by_age(cube), ["date", "age_group"], job_dir(spark, "campaign", folder), "by_age_group.csv")


def doses_by_district_and_age_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return doses_by_district_and_age(load_doses(spark, folder), read_table(spark, folder, "dose_demographics"))
