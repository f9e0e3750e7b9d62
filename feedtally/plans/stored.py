"""Stored tables: the shared dose aggregate, its incremental merge, and the id-keyed feed.

Tables live under the shared checkpoint folder as parquet. Writes only ever take data
derived from the new input, never a plan that reads the path being replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import job_dir, materialize
from ..feeds import FIRST_DOSE_DATE
from ..functions.columns import fill_missing
from ..operators.checks import require_first_date, require_known
from ..operators.dictionary import Dictionary, known_flag
from . import doses as dose_reports

AGGREGATE_KEYS = ("datum", "vaccine", "poradi_davky", "kraj_nazev")
AGGREGATE_COLUMNS = AGGREGATE_KEYS + ("dose_sum", "n_rows")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


# ---------------------------------------------------------------------------- aggregate


def store_aggregate(aggregate: DataFrame, path: str) -> None:
    """Writes the shared aggregate partitioned by calendar month of ``datum``."""
    (
        aggregate.select(*AGGREGATE_COLUMNS)
        .withColumn("month", F.trunc("datum", "month"))
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )


def read_aggregate(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*AGGREGATE_COLUMNS)


def merge_aggregate(spark: SparkSession, new: DataFrame, path: str) -> list:
    """Makes the stored aggregate equal to ``new``, rewriting only months that changed.

    A full outer join on the null-safe key finds groups that changed, appeared or vanished;
    the months holding them (one small list per calendar month) are rewritten from ``new``
    with dynamic partition overwrite. A month that vanished entirely forces a full rewrite.
    Returns the rewritten months; an unchanged input rewrites nothing.
    """
    if not _exists(spark, path):
        store_aggregate(new, path)
        return ["all"]
    stored = read_aggregate(spark, path).alias("o")
    fresh = new.select(*AGGREGATE_COLUMNS).alias("n")
    on = [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in AGGREGATE_KEYS]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    same = F.col("n.dose_sum").eqNullSafe(F.col("o.dose_sum")) & F.col("n.n_rows").eqNullSafe(
        F.col("o.n_rows")
    )
    changed = (
        fresh.join(stored, cond, "full_outer")
        .where(~same)
        .select(F.trunc(F.coalesce(F.col("n.datum"), F.col("o.datum")), "month").alias("month"))
        .distinct()
    )
    months = [r.month for r in changed.collect()]
    if not months:
        return []
    present = {
        r.month
        for r in fresh.select(F.trunc("datum", "month").alias("month"))
        .where(F.col("month").isin(months))
        .distinct()
        .collect()
    }
    if set(months) - present:
        store_aggregate(new, path)
        return months
    (
        new.select(*AGGREGATE_COLUMNS)
        .withColumn("month", F.trunc("datum", "month"))
        .where(F.col("month").isin(months))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    return months


def merge_difference(
    spark: SparkSession, old: DataFrame, new: DataFrame, dictionary: Dictionary, path: str
) -> list:
    """Applies what ``new`` dose rows add and ``old`` ones take away to the stored aggregate.

    The two are compared as multisets: new rows count once, old ones minus once, and what is equal in
    both cancels out inside each task before the only shuffle. They may be two whole snapshots, or only
    the rows of files that were replaced, so the aggregate needn't be rebuilt from the feed. An unknown
    vaccine name among the differences fails before any write. Returns the rewritten months.
    """
    columns = ["vakcina", *dose_reports.CUBE_KEYS, "pocet_davek"]
    signed = new.select(*columns, F.lit(1).alias("sign")).unionAll(old.select(*columns, F.lit(-1).alias("sign")))
    changes = materialize(
        signed.where(F.col("vakcina").isNotNull())
        .groupBy("vakcina", *dose_reports.CUBE_KEYS)
        .agg(F.sum(F.col("sign") * fill_missing("pocet_davek")).alias("dose_sum"), F.sum("sign").alias("n_rows"))
        .where((F.col("dose_sum") != 0) | (F.col("n_rows") != 0)),
        "dose_changes",
    )
    labelled = dictionary.attach(changes)
    require_known(labelled, "vakcina", known_flag, weight="n_rows")
    month = F.trunc("datum", "month")
    months = [r.month for r in changes.select(month.alias("month")).distinct().collect()]
    if not months:
        return []
    stored = spark.read.parquet(path)
    touched = stored.where(F.col("month").isin(months)).select(*AGGREGATE_COLUMNS)
    merged = touched.unionByName(dose_reports.shared_aggregate(labelled)).groupBy(*AGGREGATE_KEYS).agg(
        F.sum("dose_sum").alias("dose_sum"), F.sum("n_rows").alias("n_rows"))
    merged = materialize(merged.where(F.col("n_rows") != 0), "merged_months")
    if merged.select(month).distinct().count() < len(months):
        # A month without rows can only be removed by writing the table anew.
        rest = materialize(stored.where(~F.col("month").isin(months)).select(*AGGREGATE_COLUMNS), "other_months")
        store_aggregate(rest.unionByName(merged), path)
    else:
        (
            merged.withColumn("month", month)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(path)
        )
    return months


# ---------------------------------------------------------------------------- id-keyed feed


ROWS_IN_A_TASK = 1_000_000


def merge_new_ids(spark: SparkSession, feed: DataFrame, path: str) -> None:
    """Adds to the id-keyed table one row for each id it does not hold yet.

    Rows sharing an id are copies, so any one of them is kept. The new rows are found by an
    anti join with the stored ids and appended in one job, whose files appear only when it
    commits; rerunning with the same or an overlapping feed adds nothing. The number of tasks
    grows with the feed, so that what each of them has to sort does not.
    """
    tasks = max(spark.sparkContext.defaultParallelism, feed.count() // ROWS_IN_A_TASK)
    unique = feed.repartition(tasks, "id").dropDuplicates(["id"])
    if _exists(spark, path):
        stored_ids = spark.read.parquet(path).select("id")
        unique = unique.join(stored_ids, "id", "left_anti").select(*feed.columns)
    # Both steps above already hash-partition by id; sorting inside each partition gives
    # files whose row groups cover narrow id ranges, so lookups by id skip the rest.
    unique.sortWithinPartitions("id").write.mode("append").parquet(path)


# ---------------------------------------------------------------------------- jobs


def dose_shared_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the shared aggregate from the feed and stores it as a table."""
    cube, _ = dose_reports.checked_cube(spark, folder)
    path = f"{job_dir(spark, 'shared_aggregate', folder)}/aggregate"
    store_aggregate(dose_reports.shared_aggregate(cube), path)
    return read_aggregate(spark, path)


def reports_from_shared_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """The four dose reports derived from one stored aggregate; the feed is read once."""
    doses = dose_reports.load_doses(spark, folder)
    dictionary = dose_reports.load_dictionary(spark, folder)
    cube = dose_reports.dose_cube(doses, dictionary)
    require_first_date(cube.where(F.col("poradi_davky").isNotNull()), "datum", FIRST_DOSE_DATE)
    out = job_dir(spark, "shared_aggregate", folder)
    store_aggregate(dose_reports.shared_aggregate(cube), f"{out}/aggregate")
    aggregate = read_aggregate(spark, f"{out}/aggregate")
    reports = {
        "doses_by_manufacturer": dose_reports.by_manufacturer(aggregate),
        "doses_by_date_and_region": dose_reports.date_region_cells(
            aggregate, f"{out}/by_date_and_region.csv"
        ),
        "doses_by_region": dose_reports.by_region(aggregate),
        "doses_national_series": dose_reports.national_series(aggregate, dictionary, check=False),
    }
    rows = [(name, df.count()) for name, df in reports.items()]
    return spark.createDataFrame(rows, "report string, n_rows bigint")


def doses_dedup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the feed into the id-keyed table and returns the table."""
    path = f"{job_dir(spark, 'doses_by_id', folder)}/table"
    merge_new_ids(spark, dose_reports.load_doses(spark, folder), path)
    return spark.read.parquet(path)
