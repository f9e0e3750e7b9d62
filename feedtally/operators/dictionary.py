"""The vaccine dictionary: raw feed names to reporting labels, and the single-dose flag.

Lookups are joins with one row per raw name, at every size of the dictionary. Spark ships a
small dictionary to every task and shuffles a large one, splitting names that fill a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column added by ``attach``: true when the raw name is in the dictionary.
KNOWN = "_known"


def known_flag(_: Column) -> Column:
    """The flag added by ``attach``, in the form the name checks take."""
    return F.col(KNOWN)


class Dictionary:
    """Raw name to label and single-dose flag, and label to single-dose flag.

    Names are compared exactly: case, spaces, dots and Unicode form count.
    """

    def __init__(self, table: DataFrame):
        single = F.coalesce(F.col("single_dose"), F.lit(False))
        # One row per raw name, so that a lookup never multiplies the looked-up rows.
        self.names = (
            table.where(F.col("raw_name").isNotNull())
            .groupBy(F.col("raw_name").alias("_raw"))
            .agg(F.max("label").alias("_label"), F.bool_or(single).alias("_single"))
        )
        self.label_flags = table.groupBy(F.col("label").alias("_flag_label")).agg(
            F.bool_or(single).alias("_flag_single")
        )

    def attach(self, df: DataFrame, column: str = "vakcina") -> DataFrame:
        """Adds ``_known``, ``vaccine`` (label) and ``single`` for the raw names in ``column``."""
        joined = df.join(self.names, F.col(column) == F.col("_raw"), "left")
        return joined.withColumns(
            {
                KNOWN: F.col("_raw").isNotNull(),
                "vaccine": F.col("_label"),
                "single": F.coalesce(F.col("_single"), F.lit(False)),
            }
        ).drop("_raw", "_label", "_single")

    def with_label_single(self, df: DataFrame, label_column: str, out: str) -> DataFrame:
        """Adds ``out``: the single-dose flag of the labels in ``label_column``."""
        joined = df.join(self.label_flags, F.col(label_column) == F.col("_flag_label"), "left")
        return joined.withColumn(out, F.coalesce(F.col("_flag_single"), F.lit(False))).drop(
            "_flag_label", "_flag_single"
        )

    def recode_columns(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Replaces raw names by labels, whole cell and not chained, in the given columns."""
        out = df
        for i, c in enumerate(columns):
            raw, label = f"_raw{i}", f"_label{i}"
            names = self.names.select(F.col("_raw").alias(raw), F.col("_label").alias(label))
            out = (
                out.join(names, F.col(c) == F.col(raw), "left")
                .withColumn(c, F.when(F.col(raw).isNotNull(), F.col(label)).otherwise(F.col(c)))
                .drop(raw, label)
            )
        return out.select(*df.columns)


def recode_all_strings(df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Whole-cell replacement of raw names by labels in every string column."""
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return dictionary.recode_columns(df, columns)
