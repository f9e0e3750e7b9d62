"""Marked passages of a text: ``kind, start, end`` in code points, ``end`` exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind string, start int, end int, base boolean>>"


def in_order(spans: list[tuple], kinds: list[str]) -> list[dict]:
    """Spans ``(kind, start, end, base)`` by start, then by the place of their kind in ``kinds``."""
    return [dict(zip(("kind", "start", "end", "base"), span, strict=True)) for span in sorted(spans, key=lambda x: (x[1], kinds.index(x[0]), x[2]))]


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def digest(spans: Column, kinds: list[str]) -> dict[str, Column]:
    """Counts of the base spans of each kind, a hash of all base spans, and all spans as text."""
    base = F.filter(spans, lambda x: x["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long")

    return {f"n_{kind}": count(kind) for kind in kinds} | {"base_sha256": F.sha2(as_text(base), 256), "spans": as_text(spans)}
