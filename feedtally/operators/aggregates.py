"""Grouped measures, running totals and date-by-category matrices.

All of these expect already-reduced input (one row per key), so every heavy step is a
``groupBy`` with map-side partial aggregation, and windows and matrix reshaping only ever
see the small result.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import csv_field, csv_text

def distinct_label_list(c: Column | str, sep: str = ", ") -> Column:
    """Distinct labels of a group in code-point order, joined by ``sep`` (an aggregate)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_join(F.sort_array(F.collect_set(c)), sep)


def running_total(
    df: DataFrame,
    order_col: str,
    measures: dict[str, str],
    partition_cols: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Adds ``out = sum(measure)`` over rows up to and including each row's ``order_col``.

    ``df`` must have one row per (partition, order) value. With partition columns the window
    is partitioned by them. Without, a single global window would run in one task, so the
    sum is taken in two levels: within calendar months, plus the total of all earlier
    months. The month offsets have one row per month of the span.
    """
    frame = (Window.unboundedPreceding, Window.currentRow)
    if partition_cols:
        w = Window.partitionBy(*partition_cols).orderBy(order_col).rowsBetween(*frame)
        return df.withColumns({out: F.sum(m).over(w) for out, m in measures.items()})

    bucket = "_month"
    staged = df.withColumn(bucket, F.trunc(F.col(order_col), "month"))
    w_in = Window.partitionBy(bucket).orderBy(order_col).rowsBetween(*frame)
    within = staged.withColumns({f"_in_{out}": F.sum(m).over(w_in) for out, m in measures.items()})
    totals = staged.groupBy(bucket).agg(
        *[F.sum(m).alias(f"_tot_{out}") for out, m in measures.items()]
    )
    w_months = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        bucket,
        *[
            F.coalesce(F.sum(f"_tot_{out}").over(w_months), F.lit(0)).alias(f"_off_{out}")
            for out in measures
        ],
    )
    joined = within.join(offsets, bucket, "left")
    return joined.withColumns(
        {out: F.col(f"_in_{out}") + F.col(f"_off_{out}") for out in measures}
    ).drop(bucket, *[f"_in_{o}" for o in measures], *[f"_off_{o}" for o in measures])


def category_values(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of a matrix's column key: the names in its header line."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()
    return [r[0] for r in rows]


def cells_long(
    reduced: DataFrame, row_keys: list[str], col_key: str, value: str, fill=None
) -> DataFrame:
    """Every row key paired with every column value: the matrix's cells in long form.

    ``reduced`` holds one row per (row key, column value) present. Absent cells get ``fill``
    (None keeps them null).
    """
    names = F.lit(json.dumps(category_values(reduced, col_key)))
    every = F.explode(F.from_json(names, T.ArrayType(reduced.schema[col_key].dataType)))
    grid = reduced.select(*row_keys).distinct().select(*row_keys, every.alias(col_key))
    keys = [*row_keys, col_key]
    held = reduced.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(value).alias("_held"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    cell = F.col("_held") if fill is None else F.coalesce("_held", F.lit(fill))
    return grid.join(held, same, "left").select(*keys, cell.alias(value))


def matrix_body(
    reduced: DataFrame, row_keys: list[str], col_key: str, value: str, values: list, fill=None
) -> tuple[DataFrame, str]:
    """The wide matrix as CSV: ``(*row keys, text)`` per row key, and the header line.

    Each present cell knows its column's place. A line is the row's cells in that order with
    the absent ones between them filled in, so it takes time in proportion to its length.
    """
    header = ",".join(csv_text(str(v)) for v in [*row_keys, *values])
    schema = T.StructType(
        [
            T.StructField("_at", T.IntegerType()),
            T.StructField("_name", reduced.schema[col_key].dataType),
        ]
    )
    places = reduced.sparkSession.createDataFrame(list(enumerate(values)), schema)
    text = csv_field(F.col(value), reduced.schema[value].dataType)
    cell = F.struct("_at", F.concat(F.lit(","), text).alias("text"))
    rows = (
        reduced.join(places, F.col(col_key) == F.col("_name"))
        .groupBy(*row_keys)
        .agg(F.sort_array(F.collect_list(cell)).alias("_cells"))
    )
    absent = F.lit("," if fill is None else f",{fill}")

    def after_gap(x: Column, k: Column) -> Column:
        before = F.coalesce(F.get("_cells", k - 1)["_at"], F.lit(-1))
        return F.concat(F.repeat(absent, x["_at"] - before - 1), x["text"])

    last = F.element_at("_cells", -1)["_at"]
    line = F.concat(
        F.concat_ws(",", *[csv_field(F.col(k), reduced.schema[k].dataType) for k in row_keys]),
        F.array_join(F.transform("_cells", after_gap), ""),
        F.repeat(absent, F.lit(len(values) - 1) - last),
    )
    return rows.select(*row_keys, line.alias("text")), header


def numbered_lines(body: DataFrame, order: list[Column], header: str | None) -> DataFrame:
    """Lines numbered from 1 in ``order``, after an optional header line.

    The numbering is a global order over a reduced report, written as one file.
    """
    w = Window.orderBy(*order)
    first = 2 if header is not None else 1
    lines = body.select(
        (F.row_number().over(w) + F.lit(first - 1)).cast("int").alias("line_no"), "text"
    )
    if header is not None:
        spark = body.sparkSession
        lines = spark.createDataFrame([(1, header)], "line_no int, text string").unionByName(lines)
    return lines
