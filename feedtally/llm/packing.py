"""Packing tokenized documents into training sequences of nearly equal length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .arrow import of_texts
from .differencing import balanced_sets
from .tokens import encode

WINDOW = 2_048
GROUP = 256
GRAIN = 512
# Differencing holds a number for each piece and window of a group.
NUMBERS = 1 << 21


def pack(docs: DataFrame, window: int = WINDOW, end_id: int = 1, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of the texts' token ids and their places in sequences of at most ``window`` ids.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``; ``ids`` holds the
    piece's ids as little-endian 32-bit numbers. Each document ends with ``end_id``, so an empty or
    null text is that id alone. Whole windows of a long document are sequences of their own. What
    is left is cut into pieces of at most ``GRAIN`` ids, and Karmarkar-Karp differencing deals those
    of about ``GROUP`` windows, or fewer if they are many and short, to as many sequences as hold
    them; while the fullest is beyond the window, their number rises. Each task packs its own rows and holds one such group at a time.
    Repeated rows are packed each time. ``sequence_id`` is unique, but has gaps.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        whole, rest, waiting = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or "", tokenizer_folder), end_id], "<u4")
                full = len(ids) // window * window
                for start in range(0, full, window):
                    whole.append((doc_id, start, ids[start : start + window], len(ids), sequence, 0))
                    sequence += 1
                rest += [(doc_id, start, ids[start : start + GRAIN], len(ids)) for start in range(full, len(ids), GRAIN)]
                waiting += len(ids) - full
                if waiting >= GROUP * window or len(rest) * (waiting // window + 1) >= NUMBERS:
                    placed, sequence = _placed(rest, window, sequence)
                    yield _batch(placed, batch.schema.field(0).type)
                    rest, waiting = [], 0
                if len(whole) >= GROUP:
                    yield _batch(whole, batch.schema.field(0).type)
                    whole = []
            kind_of_id = batch.schema.field(0).type
        if whole or rest:
            yield _batch(whole + _placed(rest, window, sequence)[0], kind_of_id)

    return of_texts(docs).select("doc_id", "text").mapInArrow(
        packed, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _placed(pieces: list[tuple], window: int, sequence: int) -> tuple[list[tuple], int]:
    """The pieces with their sequence and offset, and the next free sequence."""
    sizes = np.array([len(p[2]) for p in pieces], np.int64)
    windows = -(-int(sizes.sum()) // window)
    while windows:
        sets = balanced_sets(sizes, windows)
        beyond = int(np.bincount(sets, sizes).max()) - window
        if beyond <= 0:
            break
        windows += max(1, windows * beyond // (2 * window))
    placed, filled = [], [0] * windows
    for piece, k in zip(pieces, sets.tolist() if windows else [], strict=True):
        placed.append((*piece, sequence + k, filled[k]))
        filled[k] += len(piece[2])
    return placed, sequence + windows


def _batch(placed: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    doc_ids, starts, ids, totals, sequences, offsets = zip(*placed, strict=True)
    numbers = [pa.array(x, pa.int64()) for x in (starts, [len(x) for x in ids], totals, sequences, offsets)]
    return pa.RecordBatch.from_arrays(
        [pa.array([x.as_py() for x in doc_ids], kind), *numbers[:2], pa.array([x.tobytes() for x in ids], pa.binary()), *numbers[2:]],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
