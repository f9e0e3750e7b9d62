"""Scalar column expressions, all built from Spark's own functions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fill_missing(c: Column | str, value: int = 0) -> Column:
    """Missing to a value (default 0), so that sums and additions are null-safe."""
    return F.coalesce(_col(c), F.lit(value))


def format_date(c: Column | str) -> Column:
    """A date as ISO ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def csv_field(c: Column | str, data_type: T.DataType) -> Column:
    """One CSV field: null is empty, integers plain decimal, dates ``yyyy-MM-dd``.

    Text holding a comma, double quote, CR, LF or outer white space is enclosed in double
    quotes with inner quotes doubled; other text is written as is, untrimmed.
    """
    c = _col(c)
    if isinstance(data_type, T.DateType):
        text = format_date(c)
    elif isinstance(data_type, T.StringType):
        needs_quotes = c.rlike(r'[,"\r\n]') | c.rlike(r"(?U)^\s|\s$")
        text = F.when(
            needs_quotes, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        ).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_text(value: str) -> str:
    """The same quoting rule as :func:`csv_field`, for a header name known on the driver."""
    if any(ch in value for ch in ',"\r\n') or (value and (value[0].isspace() or value[-1].isspace())):
        return '"' + value.replace('"', '""') + '"'
    return value


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
