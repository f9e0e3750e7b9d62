"""Matrices of a report: a wide CSV file, and the same cells as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..config import materialize
from ..operators.aggregates import category_values, cells_long, matrix_body
from ..sources.csv_files import write_sorted


def write_matrix(
    reduced: DataFrame, row_keys: list[str], col_key: str, value: str, path: str, fill=None
) -> int:
    """Writes a matrix (one line per row key, one column per ``col_key`` value, code-point
    order) from reduced cells; returns its data-row count."""
    values = category_values(reduced, col_key)
    body, header = matrix_body(reduced, row_keys, col_key, value, values, fill)
    return write_sorted(body, row_keys, header, path)


def matrix_report(
    reduced: DataFrame, row_keys: list[str], col_key: str, value: str, path: str, fill=None
) -> DataFrame:
    """Writes the wide matrix to ``path`` and returns its cells, absent ones as ``fill``.

    The reduced cells are stored first, so the feed behind them is read once.
    """
    reduced = materialize(reduced, "matrix-cells")
    write_matrix(reduced, row_keys, col_key, value, path, fill)
    return cells_long(reduced, row_keys, col_key, value, fill).orderBy(*row_keys, col_key)
