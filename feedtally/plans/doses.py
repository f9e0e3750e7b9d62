"""Dose feed reports.

The dose feed is reduced once into a *dose cube*: one row per raw vaccine name and the
report keys (date, dose number, region by default), carrying the dose sum and the row
count. The cube is written once as a table in the shared folder, the vaccine-name check runs on it,
and every report is a small ``groupBy``/window over it. Its size depends on the calendar,
the dictionary and the regions, not on the number of feed rows, so the one big shuffle is
a map-side-combined aggregation.

Semantics kept on purpose:

* rows with no vaccine are dropped before everything else; an unknown vaccine name fails
  the job, naming every unknown value;
* repeated rows count each time, and a missing dose count adds 0 (an all-missing sum is 0);
* a null region or dose number drops the row only from reports grouped by it;
* in the national series, a single-dose product's second doses are replaced by its first
  doses, so its shots count twice in ``total_vaccinations``; ``total="administered"``
  counts each shot once instead; doses 5 and up add to no measure but still supply dates
  and labels.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import job_dir, materialize
from ..feeds import DOSES, FIRST_DOSE_DATE
from ..functions.columns import fill_missing, format_date
from ..operators.aggregates import (
    distinct_label_list,
    running_total,
)
from ..operators.checks import (
    first_date,
    require_columns,
    require_first_date,
    require_known,
)
from ..operators.dictionary import (
    KNOWN,
    Dictionary,
    known_flag,
    recode_all_strings,
)
from ..sources.tables import read_table
from .matrices import matrix_report

CUBE_KEYS = ("datum", "poradi_davky", "kraj_nazev")


# ---------------------------------------------------------------------------- loading


def load_doses(spark: SparkSession, folder: str) -> DataFrame:
    """The dose feed table, after its column contract check."""
    return require_columns(read_table(spark, folder, "doses"), DOSES)


def load_dictionary(spark: SparkSession, folder: str) -> Dictionary:
    """The vaccine dictionary stored with the feed."""
    return Dictionary(read_table(spark, folder, "vaccine_names"))


# ---------------------------------------------------------------------------- cube


def dose_cube(
    doses: DataFrame, dictionary: Dictionary, keys: tuple[str, ...] = CUBE_KEYS
) -> DataFrame:
    """Clean dose rows reduced by raw name and ``keys``, checked, with labels attached.

    Columns: ``vakcina`` (raw), ``*keys``, ``dose_sum``, ``n_rows``, ``vaccine`` (label) and
    ``single`` (single-dose raw name). Null keys are group values of their own.
    """
    raw = materialize(
        doses.where(F.col("vakcina").isNotNull())
        .groupBy("vakcina", *keys)
        .agg(
            F.sum(fill_missing("pocet_davek")).alias("dose_sum"),
            F.count(F.lit(1)).alias("n_rows"),
        ),
        "dose_cube",
    )
    labelled = dictionary.attach(raw)
    require_known(labelled, "vakcina", known_flag, weight="n_rows")
    return labelled.drop(KNOWN)


def shared_aggregate(cube: DataFrame) -> DataFrame:
    """The cube by label: one row per date, label, dose number and exact region."""
    return cube.groupBy("datum", "vaccine", "poradi_davky", "kraj_nazev").agg(
        F.sum("dose_sum").alias("dose_sum"), F.sum("n_rows").alias("n_rows")
    )


# ---------------------------------------------------------------------------- reports


def by_manufacturer(cube: DataFrame, sort: bool = True) -> DataFrame:
    """Per date and label: that day's doses and the label's running total.

    ``sort=False`` leaves the order to a writer that sorts anyway.
    """
    daily = cube.groupBy(F.col("datum").alias("date"), "vaccine").agg(
        F.sum("dose_sum").alias("pocet_davek")
    )
    out = running_total(daily, "date", {"total_vaccinations": "pocet_davek"}, ["vaccine"]).select(
        "date", "vaccine", "pocet_davek", "total_vaccinations"
    )
    return out.orderBy("date", "vaccine") if sort else out


def rows_by_date_and_region(cube: DataFrame, measure: str = "n_rows", out: str = "rows"):
    """Reduced (date, region) cells of rows with a region, summing ``measure``."""
    return (
        cube.where(F.col("kraj_nazev").isNotNull())
        .groupBy("datum", F.col("kraj_nazev").alias("region"))
        .agg(F.sum(measure).alias(out))
    )


def date_region_cells(cube: DataFrame, path: str, measure: str = "n_rows", out: str = "rows"):
    """Zero-filled date-by-region matrix, written to ``path`` and returned as cells."""
    reduced = rows_by_date_and_region(cube, measure, out)
    return matrix_report(reduced, ["datum"], "region", out, path, fill=0)


def by_region(cube: DataFrame, sort: bool = True) -> DataFrame:
    """Per region: total doses, and total_vaccinations equal to it."""
    out = (
        cube.where(F.col("kraj_nazev").isNotNull())
        .groupBy(F.col("kraj_nazev").alias("region"))
        .agg(F.sum("dose_sum").alias("pocet_davek"))
        .withColumn("total_vaccinations", F.col("pocet_davek"))
    )
    return out.orderBy("region") if sort else out


def per_label_doses(cube: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Per date and label (rows with a dose number): dose 1-4 sums and the single flag."""
    n = F.col("poradi_davky")
    return (
        cube.where(n.isNotNull())
        .groupBy("datum", "vaccine")
        .agg(
            *[
                F.sum(F.when(n == k, F.col("dose_sum")).otherwise(F.lit(0))).alias(f"s{k}")
                for k in (1, 2, 3, 4)
            ]
        )
    ).transform(lambda per_label: dictionary.with_label_single(per_label, "vaccine", "single"))


def daily_measures(cube: DataFrame, dictionary: Dictionary, total: str = "recorded"):
    """Per date: labels used, first, second and booster doses and their total (not cumulative).

    Second doses of single-dose labels are replaced by their first doses. ``total`` is
    ``"recorded"`` (first plus replaced second doses) or ``"administered"`` (each shot once).
    """
    if total not in ("recorded", "administered"):
        raise ValueError("total must be 'recorded' or 'administered'")
    labels = per_label_doses(cube, dictionary)
    single = F.col("single")
    fully = F.when(single, F.col("s1")).otherwise(F.col("s2"))
    administered = F.when(single, F.col("s1")).otherwise(F.col("s1") + F.col("s2"))
    daily = labels.groupBy("datum").agg(
        distinct_label_list("vaccine").alias("vaccine"),
        F.sum("s1").alias("people_vaccinated"),
        F.sum(fully).alias("people_fully_vaccinated"),
        F.sum("s3").alias("people_boosted_1"),
        F.sum("s4").alias("people_boosted_2"),
        F.sum(administered).alias("_administered"),
    )
    if total == "recorded":
        daily = daily.withColumn(
            "total_vaccinations", F.col("people_vaccinated") + F.col("people_fully_vaccinated")
        )
    else:
        daily = daily.withColumn("total_vaccinations", F.col("_administered"))
    return daily.select(F.col("datum").alias("date"), *MEASURE_COLUMNS_WITH_LABELS)


MEASURES = (
    "people_vaccinated",
    "people_fully_vaccinated",
    "people_boosted_1",
    "people_boosted_2",
    "total_vaccinations",
)
MEASURE_COLUMNS_WITH_LABELS = ("vaccine",) + MEASURES


def national_series(
    cube: DataFrame,
    dictionary: Dictionary,
    total: str = "recorded",
    check: bool = True,
    sort: bool = True,
) -> DataFrame:
    """The national cumulative series: one row per date, date as ``yyyy-MM-dd`` text.

    Fails unless the first date with a dose number is the campaign's first day.
    """
    if check:
        require_first_date(
            cube.where(F.col("poradi_davky").isNotNull()), "datum", FIRST_DOSE_DATE
        )
    daily = daily_measures(cube, dictionary, total)
    cumulative = running_total(daily, "date", {m: m for m in MEASURES})
    out = cumulative.select(
        format_date("date").alias("date"),
        "vaccine",
        *[F.col(m).cast("long").alias(m) for m in MEASURES],
    )
    return out.orderBy("date") if sort else out


def running_rows_by_region(cube: DataFrame) -> DataFrame:
    """Per region and date with rows: the running count of its rows (not doses)."""
    reduced = rows_by_date_and_region(cube, "n_rows", "n")
    return (
        running_total(reduced, "datum", {"total_vaccinations": "n"}, ["region"])
        .select(F.col("datum").alias("date"), "region", "total_vaccinations")
        .orderBy("date", "region")
    )


def date_vaccine_dose_cells(cube: DataFrame, path: str) -> DataFrame:
    """The (date, label) by dose-number matrix, written to ``path`` and returned as cells."""
    reduced = (
        cube.where(F.col("poradi_davky").isNotNull())
        .groupBy("datum", F.col("vaccine").alias("vakcina"), "poradi_davky")
        .agg(F.sum("dose_sum").alias("doses"))
    )
    return matrix_report(reduced, ["datum", "vakcina"], "poradi_davky", "doses", path)


def region_dose_cells(cube: DataFrame, path: str) -> DataFrame:
    """The region by dose-number matrix, written to ``path`` and returned as cells."""
    reduced = (
        cube.where(F.col("kraj_nazev").isNotNull() & F.col("poradi_davky").isNotNull())
        .groupBy(F.col("kraj_nazev").alias("region"), "poradi_davky")
        .agg(F.sum("dose_sum").alias("doses"))
    )
    return matrix_report(reduced, ["region"], "poradi_davky", "doses", path)


def by_regime(cube: DataFrame) -> DataFrame:
    """Per date, single-dose flag and dose number: rows and doses."""
    return (
        cube.where(F.col("poradi_davky").isNotNull())
        .groupBy("datum", F.col("single").alias("single_dose"), "poradi_davky")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("dose_sum").alias("doses"))
        .orderBy("datum", "single_dose", "poradi_davky")
    )


def labels_by_region(cube: DataFrame) -> DataFrame:
    """Per region: the labels it ever reported, sorted and joined, and their number."""
    return (
        cube.where(F.col("kraj_nazev").isNotNull())
        .groupBy(F.col("kraj_nazev").alias("region"))
        .agg(
            distinct_label_list("vaccine").alias("vaccines"),
            F.size(F.collect_set("vaccine")).cast("long").alias("n_labels"),
        )
        .orderBy("region")
    )


def single_dose_completion(cube: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Per date and label: dose 1 and 2 sums, completed and administered vaccinations."""
    labels = per_label_doses(cube, dictionary)
    single = F.col("single")
    return labels.select(
        "datum",
        F.col("vaccine").alias("vakcina"),
        F.col("s1").alias("dose_1"),
        F.col("s2").alias("dose_2"),
        "single",
        F.when(single, F.col("s1")).otherwise(F.col("s2")).alias("fully"),
        F.when(single, F.col("s1")).otherwise(F.col("s1") + F.col("s2")).alias("administered"),
    ).orderBy("datum", "vakcina")


def daily_quantiles(cube: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: number of days and approximate median and 90th percentile of daily doses.

    ``percentile_approx`` keeps a bounded sketch per region, so a large region costs no more
    memory than a small one; its rank error is at most ``1/accuracy`` of the days.
    """
    daily = (
        cube.where(F.col("kraj_nazev").isNotNull())
        .groupBy(F.col("kraj_nazev").alias("region"), "datum")
        .agg(F.sum("dose_sum").alias("d"))
    )
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return (
        daily.groupBy("region")
        .agg(F.count(F.lit(1)).alias("n_days"), q.alias("q"))
        .select(
            "region",
            "n_days",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
        )
        .orderBy("region")
    )


@F.pandas_udf(T.StringType())
def _nfc_stripped(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip())


def region_key(c) -> F.Column:
    """Unicode NFC form with outer white space removed (case kept).

    Python's normalizer runs as an Arrow-batched pandas UDF; callers apply it to reduced,
    per-region data only, never per feed row.
    """
    return _nfc_stripped(c)


def by_normalized_region(cube: DataFrame) -> DataFrame:
    """Doses per region with region texts made comparable, and the stored variants per key."""
    per_text = (
        cube.where(F.col("kraj_nazev").isNotNull())
        .groupBy("kraj_nazev")
        .agg(F.sum("dose_sum").alias("pocet_davek"))
    )
    keyed = per_text.withColumn("region", region_key(F.col("kraj_nazev")))
    return (
        keyed.where(F.col("region").isNotNull() & (F.col("region") != ""))
        .groupBy("region")
        .agg(
            F.sum("pocet_davek").alias("pocet_davek"),
            F.count(F.lit(1)).alias("n_variants"),
        )
        .orderBy("region")
    )


def first_date_report(cube: DataFrame) -> DataFrame:
    """One row: the first date with a dose number, the expected first date, and ok."""
    found = first_date(cube.where(F.col("poradi_davky").isNotNull()), "datum")
    spark = cube.sparkSession
    return spark.createDataFrame(
        [(found, FIRST_DOSE_DATE, found == FIRST_DOSE_DATE)],
        "first_date date, expected date, ok boolean",
    )


# ---------------------------------------------------------------------------- row-level


def name_counts(doses: DataFrame) -> DataFrame:
    """Rows per vaccine name (``vakcina, n_rows``), combined inside each task first.

    Name checks look names up in this reduced table, so a dictionary lookup (a join for a
    large dictionary) sees each name once instead of every feed row.
    """
    return doses.groupBy("vakcina").agg(F.count(F.lit(1)).alias("n_rows"))


def clean_doses(doses: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Rows with a vaccine, checked, with every string cell that is a raw name recoded."""
    require_known(dictionary.attach(name_counts(doses)), "vakcina", known_flag, weight="n_rows")
    return recode_all_strings(doses.where(F.col("vakcina").isNotNull()), dictionary)


def recode_vaccine_column(doses: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Every row, with only ``vakcina`` replaced by its label where it is a raw name."""
    return dictionary.recode_columns(doses, ["vakcina"])


def unknown_names(doses: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Distinct non-null vaccine names the dictionary lacks, with their row counts."""
    named = dictionary.attach(name_counts(doses))
    return (
        named.where(F.col("vakcina").isNotNull() & ~F.col(KNOWN))
        .select("vakcina", "n_rows")
        .orderBy("vakcina")
    )


def rows_without_vaccine(doses: DataFrame) -> DataFrame:
    """Per date with such rows: rows naming no vaccine, their doses and share of the date."""
    missing = F.col("vakcina").isNull()
    return (
        doses.groupBy("datum")
        .agg(
            F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias("n_rows"),
            F.sum(F.when(missing, fill_missing("pocet_davek")).otherwise(0)).alias("doses"),
            F.count(F.lit(1)).alias("_all"),
        )
        .where(F.col("n_rows") > 0)
        .select("datum", "n_rows", "doses", (F.col("n_rows") / F.col("_all")).alias("share"))
        .orderBy("datum")
    )


MOST_IDS_SENT = 2_000_000


def repeated_ids(doses: DataFrame) -> DataFrame:
    """Ids on two or more rows: their count, whether all copies are equal, and extra doses.

    A first pass over the ids alone finds the repeated ones; only their rows are compared. Equal rows
    are counted first, within each task and then across tasks, so an id on many rows is never
    gathered; the counts are then summed by id. Up to ``MOST_IDS_SENT`` repeated ids are sent to
    every task, more are joined by a shuffle.
    """
    repeated = materialize(
        doses.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id"), "repeated-ids")
    if repeated.count() <= MOST_IDS_SENT:
        repeated = F.broadcast(repeated)
    rows = doses.join(repeated, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    copies = rows.groupBy(*doses.columns).agg(F.count(F.lit(1)).alias("_n"))
    grouped = copies.groupBy("id").agg(
        F.sum("_n").alias("n_rows"),
        (F.count(F.lit(1)) == 1).alias("identical"),
        F.max(fill_missing("pocet_davek")).alias("_doses"),
    )
    extra = F.when(F.col("identical"), F.col("_doses") * (F.col("n_rows") - 1))
    return (
        grouped.where(F.col("n_rows") > 1)
        .select("id", "n_rows", "identical", extra.alias("extra_doses"))
        .orderBy("id")
    )


# ---------------------------------------------------------------------------- jobs


def checked_cube(spark: SparkSession, folder: str, keys: tuple[str, ...] = CUBE_KEYS):
    """The dose cube of the feed under ``folder``, and the dictionary it was checked with."""
    dictionary = load_dictionary(spark, folder)
    return dose_cube(load_doses(spark, folder), dictionary, keys), dictionary


def doses_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_doses(load_doses(spark, folder), load_dictionary(spark, folder))


def vaccine_name_recode(spark: SparkSession, folder: str) -> DataFrame:
    return recode_vaccine_column(load_doses(spark, folder), load_dictionary(spark, folder))


def unknown_vaccine_names(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_names(load_doses(spark, folder), load_dictionary(spark, folder))


def doses_by_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    return by_manufacturer(checked_cube(spark, folder)[0])


def doses_by_date_and_region(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{job_dir(spark, 'matrices', folder)}/doses_by_date_and_region.csv"
    return date_region_cells(checked_cube(spark, folder)[0], path)


def doses_sum_by_date_and_region(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{job_dir(spark, 'matrices', folder)}/doses_sum_by_date_and_region.csv"
    return date_region_cells(checked_cube(spark, folder)[0], path, "dose_sum", "doses")


def doses_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return by_region(checked_cube(spark, folder)[0])


def doses_national_series(spark: SparkSession, folder: str) -> DataFrame:
    cube, dictionary = checked_cube(spark, folder)
    return national_series(cube, dictionary)


def doses_national_series_administered(spark: SparkSession, folder: str) -> DataFrame:
    cube, dictionary = checked_cube(spark, folder)
    return national_series(cube, dictionary, total="administered")


def doses_daily_measures(spark: SparkSession, folder: str) -> DataFrame:
    cube, dictionary = checked_cube(spark, folder)
    return daily_measures(cube, dictionary).orderBy("date")


def doses_running_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return running_rows_by_region(checked_cube(spark, folder)[0])


def doses_by_date_vaccine_dose(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{job_dir(spark, 'matrices', folder)}/doses_by_date_vaccine_dose.csv"
    return date_vaccine_dose_cells(checked_cube(spark, folder)[0], path)


def doses_by_region_and_dose(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{job_dir(spark, 'matrices', folder)}/doses_by_region_and_dose.csv"
    return region_dose_cells(checked_cube(spark, folder)[0], path)


def doses_by_regime(spark: SparkSession, folder: str) -> DataFrame:
    return by_regime(checked_cube(spark, folder)[0])


def vaccine_labels_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return labels_by_region(checked_cube(spark, folder)[0])


def doses_single_dose_completion(spark: SparkSession, folder: str) -> DataFrame:
    cube, dictionary = checked_cube(spark, folder)
    return single_dose_completion(cube, dictionary)


def doses_daily_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return daily_quantiles(checked_cube(spark, folder)[0])


def doses_by_region_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return by_normalized_region(checked_cube(spark, folder)[0])


def first_date_check(spark: SparkSession, folder: str) -> DataFrame:
    return first_date_report(checked_cube(spark, folder)[0])


def doses_by_district_and_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Doses and rows per district code and dose number; null codes or numbers left out."""
    cube = checked_cube(spark, folder, ("orp_bydliste_kod", "poradi_davky"))[0]
    return (
        cube.where(F.col("orp_bydliste_kod").isNotNull() & F.col("poradi_davky").isNotNull())
        .groupBy("orp_bydliste_kod", "poradi_davky")
        .agg(F.sum("dose_sum").alias("pocet_davek"), F.sum("n_rows").alias("n_rows"))
        .orderBy("orp_bydliste_kod", "poradi_davky")
    )


def doses_running_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Daily doses per district code with the district's running total."""
    cube = checked_cube(spark, folder, ("orp_bydliste_kod", "datum"))[0]
    daily = (
        cube.where(F.col("orp_bydliste_kod").isNotNull())
        .groupBy("orp_bydliste_kod", F.col("datum").alias("date"))
        .agg(F.sum("dose_sum").alias("pocet_davek"))
    )
    return running_total(
        daily, "date", {"total_vaccinations": "pocet_davek"}, ["orp_bydliste_kod"]
    ).orderBy("orp_bydliste_kod", "date")


def doses_without_vaccine(spark: SparkSession, folder: str) -> DataFrame:
    return rows_without_vaccine(load_doses(spark, folder))


def dose_repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_ids(load_doses(spark, folder))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every check of the three feed tables as ``(feed, check, ok)``, failing none.

    The dose feed's name and first-date checks share one pass over the table; without the
    columns that they need, both are reported as failed.
    """
    from ..feeds import REGISTRATIONS, RESERVATIONS
    from ..operators.checks import columns_match

    tables = {
        spec.name: read_table(spark, folder, spec.name) for spec in (DOSES, REGISTRATIONS, RESERVATIONS)
    }
    rows = [
        (name, "columns", columns_match(df.columns, spec))
        for (name, df), spec in zip(tables.items(), (DOSES, REGISTRATIONS, RESERVATIONS))
    ]
    if not {"vakcina", "poradi_davky", "datum"} <= set(tables["doses"].columns):
        rows += [("doses", "vaccine_names", False), ("doses", "first_date", False)]
        return spark.createDataFrame(rows, "feed string, check string, ok boolean")
    dictionary = load_dictionary(spark, folder)
    per_name = tables["doses"].groupBy("vakcina").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.when(F.col("poradi_davky").isNotNull(), F.col("datum"))).alias("first"),
    )
    named = dictionary.attach(per_name)
    name = F.col("vakcina")
    known = F.col(KNOWN)
    found = named.agg(
        F.sum(F.when(name.isNotNull() & ~known, F.col("n_rows")).otherwise(0)).alias("unknown"),
        F.min(F.when(known, F.col("first"))).alias("first"),
    ).collect()[0]
    rows.append(("doses", "vaccine_names", (found["unknown"] or 0) == 0))
    rows.append(("doses", "first_date", found["first"] == FIRST_DOSE_DATE))
    return spark.createDataFrame(rows, "feed string, check string, ok boolean")


def feed_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return validation_report(spark, folder)


def doses_by_vaccine_code(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and doses per vaccine code and label, so codes and raw names can be compared."""
    cube = checked_cube(spark, folder, ("vakcina_kod",))[0]
    return (
        cube.groupBy("vakcina_kod", "vaccine")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("dose_sum").alias("pocet_davek"))
        .orderBy(F.col("vakcina_kod").asc_nulls_first(), "vaccine")
    )


def weekly_by_region(cube: DataFrame) -> DataFrame:
    """Doses and rows per ISO week (its Monday) and exact region text.

    Rows without a date or a region are left out. The weekly view smooths the daily
    date-by-region matrix; it reads the shared cube, so it adds no scan of the feed.
    """
    week = F.date_trunc("week", F.col("datum")).cast("date")
    return (
        cube.where(F.col("datum").isNotNull() & F.col("kraj_nazev").isNotNull())
        .groupBy(week.alias("week"), F.col("kraj_nazev").alias("region"))
        .agg(F.sum("dose_sum").alias("pocet_davek"), F.sum("n_rows").alias("n_rows"))
        .orderBy("week", "region")
    )


def doses_weekly_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_by_region(checked_cube(spark, folder)[0])


def doses_by_region_code(spark: SparkSession, folder: str) -> DataFrame:
    """Doses per region code, with the distinct region texts stored under it."""
    cube = checked_cube(spark, folder, ("kraj_nuts_kod", "kraj_nazev"))[0]
    per_text = cube.groupBy("kraj_nuts_kod", "kraj_nazev").agg(
        F.sum("dose_sum").alias("pocet_davek")
    )
    return (
        per_text.where(F.col("kraj_nuts_kod").isNotNull())
        .groupBy("kraj_nuts_kod")
        .agg(
            F.sum("pocet_davek").alias("pocet_davek"),
            F.count("kraj_nazev").alias("n_names"),
            F.array_join(F.sort_array(F.collect_list("kraj_nazev")), " | ").alias("names"),
        )
        .orderBy("kraj_nuts_kod")
    )
