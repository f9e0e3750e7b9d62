"""Validation of feeds: column contracts, known categories and the first date.

Each check has two forms. The ``*_violations`` form returns the violations as a small
DataFrame (or list) without failing; the ``require_*`` form is an explicit Spark action that
raises when there is any violation. Checks are actions on purpose: a lazy assertion column
that no output uses would be optimized away.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import FeedSpec


class ColumnContractError(ValueError):
    """The columns differ from the feed contract in names, order or case."""


class UnknownValuesError(ValueError):
    """Values outside the known set were found."""


class FirstDateError(ValueError):
    """The series does not start on the expected day, or has no rows."""


def columns_match(found: list[str], spec: FeedSpec) -> bool:
    """Exact, case-sensitive, positional equality of column names."""
    return list(found) == spec.columns


def require_columns(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Returns ``df`` when its columns are exactly the contract; raises naming both lists."""
    if not columns_match(df.columns, spec):
        raise ColumnContractError(
            f"{spec.name}: columns differ from the contract; "
            f"expected {spec.columns}, found {list(df.columns)}"
        )
    return df


def require_known(df: DataFrame, column: str, is_known, weight: str | None = None) -> None:
    """Raises naming every unknown value.

    ``weight`` names a row-count column when ``df`` is already aggregated.
    """
    c = F.col(column)
    found = (
        df.where(c.isNotNull() & ~is_known(c))
        .groupBy(column)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n_rows"))
        .orderBy(column)
        .collect()
    )
    if found:
        raise UnknownValuesError(f"unknown values in {column}: {[r[column] for r in found]}")


def first_date(df: DataFrame, column: str) -> dt.date | None:
    """The earliest non-null date, or None for no rows (one global partial aggregate)."""
    return df.agg(F.min(column).alias("d")).collect()[0]["d"]


def require_first_date(df: DataFrame, column: str, expected: dt.date) -> None:
    """Raises unless the earliest date equals ``expected``; earlier, later or none fail."""
    found = first_date(df, column)
    if found != expected:
        raise FirstDateError(f"first {column} is {found}, expected {expected}")
