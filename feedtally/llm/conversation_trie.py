"""Trie of conversation prefixes: vertical bitmaps within blocks of conversations, merged by prefix."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import materialize

CONVERSATIONS = 4_096
TURNS = 50_000
NODE = ("block long, at int, last int, parent int, depth long, prefix binary, conv_id long, "
        "n_convs long, n_ends long, ends string, bytes long")
PART = ("prefix binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, most: int = CONVERSATIONS) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns`` (``conv_id, turn, role, text``).

    Turns follow ``turn``, null first; those with the same number follow a digest of their contents.
    A null role or text counts as empty, and repeated rows are turns of their own. Rows without a
    conv_id are left out. ``ids`` (``conv_id``) may name further conversations, which have no turns
    unless ``turns`` holds some. Without any conversation there are no rows.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its number of turns; the root
    has depth 0. ``parent_conv_id`` is its parent's smallest member. ``n_convs`` counts the
    conversations that start with it, ``n_children`` its children and ``n_leaves`` the childless nodes
    in its subtree, itself included. ``saved_tokens`` sums over that subtree the UTF-8 bytes of each
    node's last text that all conversations but one repeat. ``ends_sha256`` is the digest of the
    members that end there, as ascending decimal numbers with commas between.

    Conversations are sorted by conv_id and cut into blocks of ``most`` conversations, or fewer with
    many turns. In a block each (position, turn) has a bitmap of the conversations that hold it, and a
    node's bitmap, intersected with those, gives its children. Blocks meet by prefix only as counts: a
    node that several blocks share is summed in the one that holds its smallest member, so neither a
    popular first turn nor a deep trie gathers conversations in one task. A conversation is never cut.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    named = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", named.alias("said"), F.octet_length(text).cast("long").alias("bytes"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = materialize(rows.where("conv_id is not null"), "turn-digests")
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "said", "bytes")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, most):
            yield _nodes(block)

    nodes = materialize(ordered.select("conv_id", "said", "bytes").mapInArrow(grow, NODE), "trie-blocks")
    alike = Window.partitionBy("prefix")
    known = nodes.select(
        "block", "at", "last", "parent", "depth", "prefix", "bytes", F.min("conv_id").over(alike).alias("first"),
        (F.min("conv_id").over(alike) == F.col("conv_id")).alias("owned"), F.sum("n_convs").over(alike).alias("n_convs"),
        (F.sum(F.col("n_convs") - F.col("n_ends")).over(alike) == 0).alias("leaf"))
    parts = known.groupBy("block").applyInArrow(_summed, PART)
    merged = parts.groupBy("prefix").agg(
        *(F.max(x).alias(x) for x in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.sum(x).alias(x) for x in ("n_children", "n_leaves", "saved_tokens")))
    ends = nodes.where("n_ends > 0").select("prefix", "block", "ends").repartition("prefix").sortWithinPartitions("prefix", "block")
    ends = ends.mapInArrow(_hashed, "prefix binary, ends_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return merged.join(ends, "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[tuple[int, list]]]:
    """Runs of whole conversations, each with its turns as (digest, bytes)."""
    block, turns = [], 0
    for batch in batches:
        for conversation, said, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not block or block[-1][0] != conversation:
                if len(block) >= most or turns >= TURNS:
                    yield block
                    block, turns = [], 0
                block.append((conversation, []))
            if said is not None:
                block[-1][1].append((said, size))
                turns += 1
    if block:
        yield block


def _nodes(block: list[tuple[int, list]]) -> pa.RecordBatch:
    """The block's trie, depth first; ``last`` is the place of the last node in a node's subtree."""
    holding, ending = defaultdict(int), defaultdict(int)
    for place, (_, turns) in enumerate(block):
        for position, (said, _) in enumerate(turns):
            holding[position, said] |= 1 << place
        ending[len(turns)] |= 1 << place
    rows = []
    waiting = [((1 << len(block)) - 1, 0, b"", 0, -1)]
    while waiting:
        members, depth, prefix, size, parent = waiting.pop()
        at, ends = len(rows), members & ending[depth]
        first = block[_lowest(members)][0]
        rows.append([block[0][0], at, at, parent, depth, prefix, first, members.bit_count(), ends.bit_count(), _listed(ends, block), size])
        rest = members ^ ends
        while rest:
            said, size = block[_lowest(rest)][1][depth]
            child = members & holding[depth, said]
            rest ^= child
            waiting.append((child, depth + 1, hashlib.blake2b(prefix + said, digest_size=16).digest(), size, at))
    for row in reversed(rows[1:]):
        above = rows[row[3]]
        above[2] = max(above[2], row[2])
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in NODE.split(", ")])


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _listed(bits: int, block: list[tuple[int, list]]) -> str | None:
    found = []
    while bits:
        found.append(str(block[_lowest(bits)][0]))
        bits &= bits - 1
    return ",".join(found) or None


def _summed(block: pa.Table) -> pa.Table:
    """What a block adds to its nodes: each node counts in the block that holds its smallest member."""
    block = block.sort_by("at")
    column = {x: block.column(x).to_numpy() for x in ("last", "parent", "first", "owned", "leaf", "n_convs", "bytes")}
    owned, parent, end = column["owned"].astype(np.int64), column["parent"], column["last"] + 1

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[:-1]

    above = pa.array(column["first"][parent], mask=parent < 0)
    return pa.table({
        "prefix": block.column("prefix"), "depth": block.column("depth"), "conv_id": block.column("first"), "parent_conv_id": above,
        "n_convs": block.column("n_convs"), "n_children": np.bincount(parent[1:], owned[1:], len(parent)).astype(np.int64),
        "n_leaves": below(owned * column["leaf"]), "saved_tokens": below(owned * (column["n_convs"] - 1) * column["bytes"])})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal prefixes, over the runs' lists end to end."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for prefix, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if prefix == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = prefix, hashlib.sha256()
            digest.update(ends.encode())
        yield _digests(done)
    if current is not None:
        yield _digests([(current, digest.hexdigest())])


def _digests(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x for x, _ in done], pa.binary()), pa.array([x for _, x in done], pa.string())], ["prefix", "ends_sha256"])
