"""Registration exports of all ages as one table, though the feed has gained columns over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FIRST_REGISTRATIONS, REGISTRATIONS
from ..sources.csv_files import files_by_contract, scan_feed_csv


def load_history(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all registration exports in ``path``, and the files that were left out.

    Each file is read by the contract that its header equals in names, order and case. ``n_columns``
    tells which one that was; columns that it lacks are null. Files with any other header are rejected
    whole and listed as ``file, header``, while the rest still load.
    """
    matched, rejected = files_by_contract(spark, path, (REGISTRATIONS, FIRST_REGISTRATIONS), multi_line=True)
    empty = spark.createDataFrame([], REGISTRATIONS.schema).select(F.lit(0).alias("n_columns"), "*")
    parts = [scan_feed_csv(spark, files, spec).select(F.lit(len(spec.columns)).alias("n_columns"), "*") for spec, files in matched]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty)
    return rows, spark.createDataFrame(rejected, "file string, header array<string>")
