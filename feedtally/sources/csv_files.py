"""CSV files: a typed scan of headed feed files, and the report writers.

Reports are small, so each is written as one text part inside a folder named like the file
(``by_region.csv/part-...``), replacing what was there. Lines are formatted with Spark's
own string functions, so the quoting rule is exact: text with a comma, double quote, CR, LF
or outer white space is quoted, everything else is written as is.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..config import materialize
from ..feeds import FeedSpec
from ..functions.columns import csv_field, csv_text
from ..operators.aggregates import numbered_lines
from ..operators.checks import ColumnContractError, columns_match
from .published import publish_files
from .tracked_files import known_name

# A line that starts a record and ends within a quoted field: whole fields, then a quote that is not closed.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
OPEN_AT_THE_END = rf'^(?:(?:{QUOTED}"[^,]*+|[^",][^,]*+)?,)*+{QUOTED}\z'


def report_lines(df: DataFrame, order: list[str], descending: tuple[str, ...] = ()) -> DataFrame:
    """``(line_no, text)``: a header of the column names, then one line per row.

    Rows follow the columns named in ``order`` (ascending, nulls first, unless listed in
    ``descending``).
    """
    header = ",".join(csv_text(c) for c in df.columns)
    alias = {c: f"_o{i}" for i, c in enumerate(df.columns)}
    body = df.select(
        *[F.col(c).alias(alias[c]) for c in df.columns],
        F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in df.schema.fields]).alias(
            "text"
        ),
    )
    keys: list[Column] = [
        F.col(alias[c]).desc() if c in descending else F.col(alias[c]).asc() for c in order
    ]
    return numbered_lines(body, keys, header)


def write_lines(lines: DataFrame, path: str) -> None:
    """Writes numbered lines in ``line_no`` order as one LF-terminated UTF-8 text file.

    ``path`` is a folder holding one part file; an earlier folder there is replaced.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select("text")
        .write.mode("overwrite")
        .text(path)
    )


def write_sorted(body: DataFrame, keys: list[str], header: str, path: str) -> int:
    """Writes ``header`` then ``body.text`` ordered by ``keys`` as one file; returns data lines.

    One exchange moves the (reduced) report into a single partition, which is sorted there;
    no global numbering is needed. The reduced body is cached for the write and the count,
    so the report is computed once.
    """
    spark = body.sparkSession
    ordered = body.select(F.lit(1).alias("_part"), *keys, "text").persist()
    try:
        head = spark.createDataFrame([(0, header)], "_part int, text string").select(
            "_part", *[F.lit(None).cast(body.schema[k].dataType).alias(k) for k in keys], "text"
        )
        (
            head.unionByName(ordered)
            .repartition(1)
            .sortWithinPartitions("_part", *keys)
            .select("text")
            .write.mode("overwrite")
            .text(path)
        )
        return ordered.count()
    finally:
        ordered.unpersist()


def write_report(df: DataFrame, order: list[str], path: str) -> int:
    """Writes a report as a headed CSV file in ascending ``order``; returns its data rows."""
    header = ",".join(csv_text(c) for c in df.columns)
    alias = {c: f"_o{i}" for i, c in enumerate(df.columns)}
    body = df.select(
        *[F.col(c).alias(alias[c]) for c in order],
        F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in df.schema.fields]).alias(
            "text"
        ),
    )
    return write_sorted(body, [alias[c] for c in order], header, path)


def publish_report(df: DataFrame, order: list[str], out: str, name: str) -> DataFrame:
    """Writes a report as the plain file ``out/name`` in ascending ``order``; returns its rows so ordered."""
    report = materialize(df, "report")
    publish_files(report_lines(report, order).withColumn("report", F.lit(name)), [name], out)
    return report.orderBy(*order)


def file_headers(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """``file, header, broken`` for every text file under ``path`` that has a line; ``header`` is its first one.

    With ``multi_line``, ``broken`` tells whether a quoted field goes on over the end of its line. As long as no
    line that starts a record leaves a quote open, every line is a record. So lines can be looked at one by
    one, wherever a file is split.

    One Spark job reads all files once. Within a file's first block Spark's row numbers follow the lines.
    """
    value = F.col("value")
    lines = spark.read.text(path).select(
        value, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        (value.contains('"') & value.rlike(OPEN_AT_THE_END) if multi_line else F.lit(False)).alias("broken"))
    found = lines.where("start = 0 or broken").groupBy("file").agg(
        F.min_by("value", F.when(F.col("start") == 0, F.col("at"))).alias("header"),
        # Spark groups by hashing where it collects a set; else it would sort whole blocks of lines first.
        F.array_contains(F.collect_set("broken"), True).alias("broken"))
    return found.select("file", F.regexp_replace("header", "^\ufeff", "").alias("header"), "broken")


def files_by_contract(
    spark: SparkSession, path: str | list[str], specs: tuple[FeedSpec, ...], multi_line: bool = False
) -> tuple[list[tuple[FeedSpec, list[Row]]], list[tuple[str, list[str]]]]:
    """The files under ``path`` by the contract that their header equals, and the rest with their columns.

    Those that match come as rows of ``file_headers``.
    """
    matched: dict[int, list[Row]] = {}
    rejected = []
    for found in file_headers(spark, path, multi_line).orderBy("file").collect():
        columns = next(csv.reader([found.header]), [])
        version = next((k for k, spec in enumerate(specs) if columns_match(columns, spec)), None)
        if version is None:
            rejected.append((found.file, columns))
        else:
            matched.setdefault(version, []).append(found)
    return [(specs[k], matched[k]) for k in sorted(matched)], rejected


def read_feed_csv(
    spark: SparkSession, path: str | list[str], spec: FeedSpec, multi_line: bool = False, named: bool = False
) -> DataFrame:
    """Typed scan of headed feed files, after checking every file's header against the contract.

    ``path`` is one file, a folder of them, or a list. With an explicit schema Spark binds columns by
    position, so the headers are checked separately first, and the error names every file that
    differs. Only empty fields are null; a field that does not fit its type fails the read.
    ``multi_line`` admits line breaks within quoted fields. ``named`` adds the ``file`` that a row came from.
    """
    matched, rejected = files_by_contract(spark, path, (spec,), multi_line)
    if rejected or not matched:
        found = "; ".join(f"{file}: {columns}" for file, columns in rejected) or f"{path}: no header"
        raise ColumnContractError(f"headers differ from the {spec.name} contract; expected {spec.columns}, found {found}")
    return scan_feed_csv(spark, matched[0][1], spec, named)


def files_with_broken_records(found: list[Row]) -> set[str]:
    """The files in which a quoted field goes on over the end of its line."""
    return {row.file for row in found if row.broken}


def scan_feed_csv(spark: SparkSession, found: list[Row], spec: FeedSpec, named: bool = False) -> DataFrame:
    """The rows of files whose headers are known to equal the contract, given as rows of ``file_headers``.

    Large files are shared out among tasks. Only a file with line breaks within fields is read by one task.
    """
    broken = files_with_broken_records(found)
    scans = []
    for whole in (False, True):
        if chosen := [row.file for row in found if (row.file in broken) == whole]:
            rows = (
                spark.read.schema(spec.schema)
                .option("header", True)
                .option("escape", '"')
                .option("mode", "FAILFAST")
                .option("multiLine", whole)
                .option("dateFormat", "yyyy-MM-dd")
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(chosen)
            )
            scans.append(rows.select("*", known_name().alias("file")) if named else rows)
    return reduce(DataFrame.unionByName, scans)
