"""The stored per-vaccine report, brought up to a new snapshot from the first changed month on.

Beside the report lie, for every month, each vaccine's total up to its end. A late or corrected row so
asks for a new running total from its month on only, and earlier months are neither read nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize
from ..operators.aggregates import running_total

KEYS = ["date", "vaccine"]
REPORT = "date date, vaccine string, pocet_davek long, total_vaccinations long, month date"
ENDS = "date date, vaccine string, total long, month date"
FIGURES = {"doses": "pocet_davek", "total": "total_vaccinations"}


def _month() -> Column:
    return F.trunc("date", "month")


def _replace(rows: DataFrame, path: str, whole: bool) -> None:
    """Replaces the months that ``rows`` has, or the whole table."""
    mode = "static" if whole else "dynamic"
    rows.withColumn("month", _month()).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("month").parquet(path)


def _ends(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENDS).parquet(f"{path}/ends")


def store_report(daily: DataFrame, path: str, start: dt.date | None = None, whole: bool = True) -> None:
    """Stores the report of ``daily`` (``date, vaccine, pocet_davek``), whole or from the month ``start`` on.

    Totals go on from those stored for the month before ``start``.
    """
    spark = daily.sparkSession
    report = running_total(daily, "date", {"total_vaccinations": "pocet_davek"}, ["vaccine"])
    if start:
        before = _ends(spark, path).where(F.col("month") == F.add_months(F.lit(start), -1))
        before = before.groupBy("vaccine").agg(F.max("total").alias("_before"))
        report = report.join(before, "vaccine", "left").withColumn(
            "total_vaccinations", F.col("total_vaccinations") + F.coalesce("_before", F.lit(0))).drop("_before")
    report = materialize(report.select(*KEYS, *FIGURES.values()), "revised-report")
    first, last = report.agg(F.min(_month()), F.max(_month())).first()
    if first is None:
        _replace(report, f"{path}/report", whole)
        return _replace(spark.createDataFrame([], ENDS).drop("month"), f"{path}/ends", whole)
    months = spark.range(1).select(F.explode(F.sequence(F.lit(start or first), F.lit(last), F.expr("interval 1 month"))).alias("date"))
    ends = report.groupBy(_month().alias("date"), "vaccine").agg(F.max_by("total_vaccinations", "date").alias("total"))
    if start:
        ends = ends.unionByName(before.select(F.add_months(F.lit(start), -1).alias("date"), "vaccine", F.col("_before").alias("total")))
    # Every vaccine's last total up to each month, also in months without its doses.
    known = ends.select(F.col("date").alias("_at"), "vaccine", "total")
    held = months.join(known, F.col("_at") <= F.col("date")).groupBy("date", "vaccine").agg(F.max_by("total", "_at").alias("total"))
    _replace(report, f"{path}/report", whole)
    _replace(held, f"{path}/ends", whole)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``date, vaccine, pocet_davek, total_vaccinations`` as stored, and the ``month`` that holds them."""
    return spark.read.schema(REPORT).parquet(f"{path}/report")


def revise_report(daily: DataFrame, path: str) -> DataFrame:
    """Makes the stored report equal to that of ``daily`` and returns every published figure that changed.

    ``daily`` holds the new snapshot's doses per date and vaccine. The result has ``date, vaccine,
    old_doses, old_total, new_doses, new_total``, null where a report lacks the row; rows that agree are
    not listed, so a second run on the same snapshot changes and lists nothing.
    """
    spark = daily.sparkSession
    daily = materialize(daily.select(*KEYS, "pocet_davek"), "daily-doses")
    old = read_report(spark, path)
    both = daily.alias("n").join(old.alias("o"), KEYS, "full_outer")
    start = both.where("not n.pocet_davek <=> o.pocet_davek").agg(F.min(_month())).first()[0]
    if start is None:
        return _changes(old.limit(0), old.limit(0))
    old = materialize(old.where(F.col("month") >= F.lit(start)).drop("month"), "older-figures")
    new_daily = daily.where(_month() >= F.lit(start))
    # Months that have lost all their rows can only be removed by writing the table anew.
    lost = old.select(_month().alias("m")).distinct().join(new_daily.select(_month().alias("m")).distinct(), "m", "left_anti")
    first = _ends(spark, path).agg(F.min("month")).first()[0]
    if first is None or start <= first or lost.limit(1).count():
        store_report(daily, path)
    else:
        store_report(new_daily, path, start, whole=False)
    return _changes(old, read_report(spark, path).where(F.col("month") >= F.lit(start)))


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    sides = [df.select(*KEYS, *[F.col(c).alias(f"{side}_{name}") for name, c in FIGURES.items()]) for side, df in (("old", old), ("new", new))]
    same = F.col("old_doses").eqNullSafe(F.col("new_doses")) & F.col("old_total").eqNullSafe(F.col("new_total"))
    return sides[0].join(sides[1], KEYS, "full_outer").where(~same).orderBy(*KEYS)
