"""Groups of near-duplicate embeddings: spherical k-means cells, compared block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from .arrow import lists
from .components import connected_components, spread_join

SAMPLE = 20_000
# Numbers in the sample, whatever the length of the vectors.
ENTRIES = 1 << 22
FITTED = 4_000
CELL = 512
BLOCK = 2_048
# Centres in one set; a table with more cells combines several sets.
CENTRES = 128
TABLES = 32
# Tables drawn for each one taken: the one in which most of the partners that have not met yet do.
DRAWN = 3
# Dealing a vector to a further table takes as long as so many comparisons.
DEALING = 128


def near_duplicates(vectors: DataFrame, least: float = 0.9, sample: int = SAMPLE) -> DataFrame:
    """For each row of ``vectors`` (``vec_id, embedding``): ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if their cosine, in double precision, is at least ``least``. ``n_links``
    counts the other rows linked with a row, ``component_id`` is the smallest vec_id that links
    reach and ``kept`` tells whether it is the row's own. Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing. Shorter vectors count as if zeros
    followed. Repeated rows are copies of each other.

    Spherical k-means, fitted on at most about ``sample`` vectors, deals every vector to one cell in
    each of several tables, and the vectors of a cell are compared with each other. How many tables
    and cells there are is measured on the sample: those with the fewest comparisons in which 999 of
    1,000 made-up partners at a cosine of ``least`` meet their vector, whether they lie in any
    direction or in those in which the sampled vectors differ. Cells get no larger as the table grows.
    Links are only reported for pairs whose cosine has been computed, in the first table in which they
    meet. Equal vectors are compared once, and cells of more than ``BLOCK`` vectors part by part.
    """
    usable = F.expr("size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
                    "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    named = materialize(vectors.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("node"), "embedding"), "vectors")
    nodes = materialize(named.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "nodes")
    count, longest = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = min(sample, ENTRIES // longest)
    part = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, sample / count)) + 1)
    units = _units(part.orderBy("node").select("embedding").toArrow().column(0).combine_chunks(), longest)
    found = materialize(_compared(nodes, choose_tables(units, count, least), longest, least), "vector-links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.select("a", "b").where("a <> b"))
    joined = nodes.select("node", "least", "copies").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    joined = spread_join(joined, smallest, "component", "node").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = spread_join(named.select("vec_id", "node"), joined, "node", "vec_id", "left")
    rows = rows.withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), "component_id", F.expr("vec_id <=> component_id").alias("kept"))


def _units(column: pa.Array, longest: int) -> np.ndarray:
    """Rows of length one in double precision, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.zeros((len(column), longest))
    values[np.arange(longest) < sizes[:, None]] = column.flatten().to_numpy().astype(float)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def spherical_means(units: np.ndarray, cells: int, passes: int = 8) -> np.ndarray:
    """Centres of length one; starts from rows spread over the sample, so reruns agree."""
    if not len(units):
        return np.eye(1, units.shape[1])
    centres = units[np.unique(np.linspace(0, len(units) - 1, cells).astype(int))]
    for _ in range(passes):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def cells_of(units: np.ndarray, table: list[np.ndarray]) -> np.ndarray:
    """Each row's cell: its nearest centre in each of the table's sets, as one number."""
    found = np.zeros(len(units), np.int64)
    for centres in table:
        found = found * len(centres) + (units @ centres.T).argmax(axis=1)
    return found


def _partners(units: np.ndarray, least: float, rng: np.random.Generator) -> list[np.ndarray]:
    """Vectors at a cosine of ``least``: in any direction, in those in which the sample spreads, and towards a similar vector."""
    some = units[rng.permutation(len(units))[:1_000]]
    alike = units @ some.T
    alike[alike > least] = -1
    found = []
    for moved in (rng.standard_normal(units.shape), rng.standard_normal((len(units), len(some))) @ some, some[alike.argmax(axis=1)] - units):
        moved = moved - (moved * units).sum(axis=1, keepdims=True) * units
        moved /= np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-9)
        found.append(least * units + (1 - least**2) ** 0.5 * moved)
    return found


def choose_tables(units: np.ndarray, count: int, least: float) -> list[list[np.ndarray]]:
    """Sets of centres for each table, so that partners meet in one of them with the fewest comparisons.

    One table with one cell compares all pairs; more cells are tried as long as they pay.
    """
    best, cost, idle, cells = [[units[:1]]], 1.0, 0, 1
    if len(units) < 2:
        return best
    rng = np.random.default_rng(9)
    tested = units[rng.permutation(len(units))[:FITTED]]
    partners = _partners(tested, least, rng)
    while 4 * cells * CELL <= count and idle < 3:
        cells *= 4
        sets = int(np.ceil(np.log(cells) / np.log(CENTRES)))
        tables, met, work = [], np.zeros((len(partners), len(tested)), bool), 0.0
        while met.mean(axis=1).min() < 0.999 and work < cost and len(tables) < TABLES:
            drawn = []
            for _ in range(DRAWN):
                table = [spherical_means(units[rng.permutation(len(units))[:FITTED]], round(cells ** (1 / sets))) for _ in range(sets)]
                home = cells_of(tested, table)
                drawn.append((table, home, met | [cells_of(x, table) == home for x in partners]))
            table, home, met = max(drawn, key=lambda x: x[2].mean(axis=1).min())
            tables.append(table)
            sizes = np.unique(home, return_counts=True)[1].astype(float)
            work += (sizes * (sizes - 1)).sum() / (len(tested) * (len(tested) - 1)) + DEALING / count
        better = work < cost and met.mean(axis=1).min() >= 0.999
        best, cost, idle = (tables, work, 0) if better else (best, cost, idle + 1)
    return best


def _compared(nodes: DataFrame, tables: list[list[np.ndarray]], longest: int, least: float) -> DataFrame:
    """``a, b, links``: linked nodes, a node that each reaches in its block, and how many rows it links there."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column(2), longest)
                cells = np.column_stack([cells_of(units, table) for table in tables])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists(cells.ravel(), np.full(len(cells), len(tables)), pa.int64())], ["node", "copies", "embedding", "cells"])

    kind = nodes.schema["embedding"].dataType.simpleString()
    dealt = nodes.select("node", "copies", "embedding").mapInArrow(deal, f"node long, copies long, embedding {kind}, cells array<long>")
    dealt = materialize(dealt, "cells")
    placed = dealt.select("*", F.posexplode("cells").alias("table", "cell")).withColumn("place", F.struct("table", "cell"))
    full = placed.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1")
    rows = spread_join(placed, full, "place", "node", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.hash("node"), "parts")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    rows = rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(block: pa.Table) -> pa.Table:
        node, copies, part = (block.column(k).to_numpy() for k in ("node", "copies", "part"))
        table, low, high = (block.column(k)[0].as_py() for k in ("table", "low", "high"))
        units = _units(block.column("embedding").combine_chunks(), longest)
        cells = block.column("cells").combine_chunks().flatten().to_numpy().reshape(len(node), -1)[:, :table]
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        pairs = [(left[:0], left[:0])]
        for first in range(0, len(left), 512):
            one, two = np.nonzero(units[left[first : first + 512]] @ units[right].T >= least)
            one, two = left[one + first], right[two]
            new = (one != two) & ~(cells[one] == cells[two]).any(axis=1)
            pairs.append((one[new], two[new]))
            if low != high:
                pairs.append((two[new], one[new]))
        one, two = (np.concatenate(x) for x in zip(*pairs, strict=True))
        reached = np.arange(len(node))
        while True:
            lower = reached.copy()
            np.minimum.at(lower, one, reached[two])
            lower = lower[lower]
            if (lower == reached).all():
                break
            reached = lower
        links = np.bincount(one, copies[two], len(node)).astype(np.int64)
        return pa.table({"a": node[links > 0], "b": node[reached[links > 0]], "links": links[links > 0]})

    return rows.select("node", "copies", "embedding", "cells", "table", "cell", "part", "low", "high").groupBy(
        "table", "cell", "low", "high").applyInArrow(compare, "a long, b long, links long")
