"""Groups of near-duplicate texts: MinHash with tensored banding, confirmed on whole shingle sets.

Two small collections of bands are hashed for each text, and a table key is a pair of bands, one
from each collection. ``m`` + ``m`` bands so serve ``m * m`` tables. As two texts share a key only
if they share a band of each collection, keys are formed from shared bands only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from .arrow import lists, of_texts
from .components import connected_components, spread_join
from .shingles import mix, shingle_sets

ROWS = 3
CHUNK = 256
SPOTS = 1 << 26


def _bands(percent: int) -> int:
    """Bands in each collection, so that a pair at ``percent`` shares one with a probability of 0.9998."""
    return math.ceil(math.log(2e-4) / math.log(1 - min(0.99, max(0.3, percent / 100)) ** ROWS))


def _sure(percent: int) -> float:
    """The share of equal MinHash values that a pair at ``percent`` misses less than once in 5,000 times."""
    alike = percent / 100
    return alike - 4.2 * (alike * (1 - alike) / (2 * _bands(percent) * ROWS)) ** 0.5


@lru_cache(maxsize=4)
def _factors(bands: int) -> np.ndarray:
    return np.random.default_rng(54).integers(0, 2**63, 2 * bands * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """For each row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Texts are linked if the distinct ``width``-word shingles that they share are at least
    ``percent`` of those that either has. ``component_id`` is the smallest doc_id that links reach
    and ``kept`` tells whether it is the row's own. Null and empty texts link with nothing.

    A pair at ``percent`` shares a table key with a probability of 0.9996, and a more similar pair
    with a higher one; below 30 percent that falls. Copies are one node of the link graph. In each table bucket the node with
    most company is compared with the others; buckets that still hold several components are then
    compared block by block, so neither pairs nor groups grow into one task.
    Repeated rows are copies of each other. A null doc_id is never a ``component_id`` unless all of
    the group have none.
    """
    signed = materialize(_signed(of_texts(docs), width, _bands(percent)), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    buckets = materialize(_led(materialize(_buckets(nodes, _bands(percent)), "keyed")), "buckets")
    sets = materialize(_sets(docs, buckets, nodes, width), "sets")
    links = materialize(_confirmed(_with_leaders(buckets), sets, percent), "confirmed")
    joined = materialize(connected_components(links), "components")
    rest = _across(buckets, joined, sets, percent)
    joined = connected_components(links.unionByName(rest))
    least = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = least.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = spread_join(named, smallest, "component", "node").select("node", "component_id")
    found = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    found = spread_join(found, named, "node", "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def _node(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name of each row's shingle set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix((total[ends] - total[ends - sizes]) ^ (sizes.astype(np.uint64) << np.uint64(40))).view(np.int64)


def _minimums(hashes: np.ndarray, sizes: np.ndarray, bands: int) -> np.ndarray:
    """MinHash values, one column per hash function; rows without shingles get the largest."""
    factors = _factors(bands)
    values = np.full((len(sizes), len(factors)), np.iinfo(np.uint64).max, np.uint64)
    filled = sizes > 0
    begins = (np.cumsum(sizes) - sizes)[filled]
    if len(begins):
        for k, factor in enumerate(factors):
            values[filled, k] = np.minimum.reduceat(hashes * factor, begins)
    return values


def _signed(docs: DataFrame, width: int, count: int) -> DataFrame:
    """``doc_id, n_shingles, node, bands``: the set's name and its hashed bands."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, sizes in shingle_sets(batch.column(1), width):
                least = _minimums(hashes, sizes, count).reshape(len(sizes), 2 * count, ROWS)
                bands = np.broadcast_to(np.arange(1, 2 * count + 1, dtype=np.uint64), least.shape[:2]).copy()
                for k in range(ROWS):
                    bands = mix(bands ^ least[:, :, k])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(_node(hashes, sizes)),
                    lists(bands.view(np.int64).ravel(), np.full(len(sizes), 2 * count), pa.int64())],
                    ["doc_id", "n_shingles", "node", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, node long, bands array<long>")


def _buckets(nodes: DataFrame, count: int) -> DataFrame:
    """``key, node, company`` for table keys that several nodes share."""
    bands = nodes.select("node", F.posexplode("bands").alias("at", "band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    halves = bands.join(shared, "band").groupBy("node").agg(
        F.collect_list(F.when(F.col("at") < count, F.col("band"))).alias("one"),
        F.collect_list(F.when(F.col("at") >= count, F.col("band"))).alias("two"))
    keys = halves.select("node", "two", F.explode("one").alias("one")).select("node", "one", F.explode("two").alias("two"))
    keys = materialize(keys.select("node", F.xxhash64("one", "two").alias("key")), "keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("company")).where("company > 1")
    return keys.join(sizes, "key")


def _led(buckets: DataFrame) -> DataFrame:
    """``key, node, leader``: each bucket's node that has most company in all tables, after its ``weight``."""
    weights = buckets.groupBy("node").agg(F.sum("company").alias("weight"))
    leaders = buckets.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("leader"))
    return buckets.join(leaders, "key").select("key", "node", "leader")


def _with_leaders(buckets: DataFrame) -> DataFrame:
    """Nodes paired with the leaders of their buckets, each pair once."""
    return buckets.select(F.col("leader.node").alias("a"), F.col("node").alias("b")).where("a <> b").distinct()


def _sets(docs: DataFrame, buckets: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node, shingles`` of the nodes in buckets.

    A bitmap of fixed size tells which texts to shingle again. It may let others through, which
    later joins drop.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(SPOTS))
    wanted = nodes.select("node", "doc_id").join(buckets.select("node").distinct(), "node").select(spot.alias("spot"))
    words = wanted.groupBy(F.shiftright("spot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(spot & 63 as int)))").alias("bits")).toPandas()
    bitmap = np.zeros(SPOTS // 64, np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value.view(np.uint64)
        for batch in batches:
            spots = batch.column(0).to_numpy(zero_copy_only=False)
            hit = (bits[spots >> 6] >> (spots & 63).astype(np.uint64)) & np.uint64(1)
            for _, hashes, sizes in shingle_sets(batch.column(1).filter(pa.array(hit.astype(bool))), width):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_node(hashes, sizes)), lists(hashes.view(np.int64), sizes, pa.int64())], ["node", "shingles"])

    return docs.select(spot.alias("spot"), "text").mapInArrow(shingled, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b")
    shared, total = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return both.where(100 * shared >= percent * (total - shared)).select("a", "b")


def _across(buckets: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a bucket but are not yet in one component.

    Nodes are dealt to families, by the leader with most company among those of their buckets and
    that leader's own, and these to chunks of about ``CHUNK`` nodes. Two chunks that meet in a bucket
    are compared as one block.
    """
    labelled = buckets.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    left = materialize(labelled.join(mixed.select("key"), "key").select("key", "node", "component", "leader"), "left")
    member = left.groupBy("node", "component").agg(F.max("leader").alias("of")).select("node", "component", F.col("of.node").alias("family"))
    for _ in range(2):
        above = member.select(F.col("node").alias("family"), F.col("family").alias("above"))
        member = member.join(above, "family", "left").select("node", "component", F.coalesce("above", "family").alias("family"))
    member = materialize(member, "families")
    sizes = member.groupBy("family").agg(F.ceil(F.count("*") / CHUNK).alias("parts"))
    member = materialize(member.join(sizes, "family").select(
        "node", "component", F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts")).alias("chunk")), "chunks")
    met = left.select("key", "node").join(member.select("node", "chunk"), "node").select("key", "chunk").distinct()
    blocks = met.join(met.select("key", F.col("chunk").alias("other")), "key").where("chunk <= other").select("chunk", "other").distinct()
    sides = blocks.select("chunk", F.struct("chunk", "other").alias("block")).unionByName(
        blocks.where("chunk <> other").select(F.col("other").alias("chunk"), F.struct("chunk", "other").alias("block")))
    rows = sides.join(member, "chunk").join(sets, "node").select(F.xxhash64("block").alias("block"), "node", "component", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        nodes, groups = (table.column(k).to_numpy().copy() for k in ("node", "component"))
        shingles = table.column("shingles").combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        values = shingles.flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(sizes)
        signs = _minimums(values, sizes, _bands(percent))
        found = []
        for k in range(len(nodes) - 1):
            rest = np.arange(k + 1, len(nodes))
            low, high = np.minimum(sizes[k], sizes[rest]), np.maximum(sizes[k], sizes[rest])
            rest = rest[(groups[rest] != groups[k]) & (100 * low >= percent * high)]
            for j in rest[(signs[rest] == signs[k]).mean(axis=1) >= _sure(percent)]:
                if groups[j] != groups[k]:
                    one, two = (values[ends[x] - sizes[x] : ends[x]] for x in (k, j))
                    at = np.minimum(np.searchsorted(one, two), len(one) - 1)
                    shared = int((one[at] == two).sum())
                    if 100 * shared >= percent * (len(one) + len(two) - shared):
                        found.append((nodes[k], nodes[j]))
                        groups[groups == groups[j]] = groups[k]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return materialize(rows.groupBy("block").applyInArrow(compare, "a long, b long"), "across")
