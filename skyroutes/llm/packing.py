"""Packing token sequences of many lengths into fixed windows with little padding.

Best-fit decreasing: the longest piece first, each into the open window whose
free space fits it most tightly. Documents longer than a window are first cut
into full windows, so only their last pieces need a partner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroutes.llm.buffers import text_slices
from skyroutes.llm.tokens import vocabulary_encoder

#: Bytes of text whose pieces one task packs together, some thousand windows of 2048 tokens.
TEXT_PER_TASK = 16 << 20


def cut_documents(docs: DataFrame, vocabulary: str, size: int, end_id: int | None = None, key: str = "doc_id",
                  text: str = "text", summary: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """Texts as pieces of at most ``size`` token ids: full windows and one shorter rest per document.

    ``vocabulary`` is as for ``tokens.encode``; ``end_id`` is put after each
    document's ids. Returns the key, ``start`` (ids of the document before the
    piece), ``length``, ``doc_tokens`` and the piece's ``ids``. With
    ``summary``, the whole number that it makes of a piece's ids comes back
    instead of the ids. A document without any id gives no piece.
    """
    make_encoder = vocabulary_encoder(vocabulary)
    inputs = docs.select(F.col(key).alias(key), F.col(text).alias("_text"))
    schema = T.StructType([inputs.schema[0], *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens")),
                           T.StructField("ids", T.LongType() if summary else T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        for batch in batches:
            for part in text_slices(batch, "_text"):
                ids, starts = encoder.encode(part.column("_text"))
                if end_id is not None:
                    ids = np.insert(ids, starts[1:], end_id)
                    starts = starts + np.arange(len(starts))
                tokens = np.diff(starts)
                pieces = -(-tokens // size)
                row = np.repeat(np.arange(len(part)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                at = np.append(starts[row] + start, len(ids))
                if summary:
                    told = pa.array([summary(ids[a:b]) for a, b in zip(at.tolist(), at[1:].tolist())], pa.int64())
                else:
                    told = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(row)), pa.array(start), pa.array(np.diff(at)), pa.array(tokens[row]), told],
                    names=[key, "start", "length", "doc_tokens", "ids"])

    return inputs.mapInArrow(run, schema)


class OpenWindows:
    """Windows with room left, in a segment tree over their free space.

    Each node knows whether any window below it is open, so the tightest fit
    is found in as many steps as the tree is high.
    """

    def __init__(self, size: int) -> None:
        self._leaves = 1 << size.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, free: int, window: int) -> None:
        """Open ``window`` with ``free`` places."""
        self._windows[free].append(window)
        self._count(free, 1)

    def _count(self, free: int, change: int) -> None:
        node = free + self._leaves
        while node:
            self._open[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (free, window) with the least free space of at least ``length``."""
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._count(free, -1)
        return free, self._windows[free].pop()


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of every piece; windows hold at most ``size``."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    still_open, used = OpenWindows(size), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        free, window = still_open.take(length) or (size, used)
        used += window == used
        windows[piece], offsets[piece] = window, size - free
        if free > length:
            still_open.add(free - length, window)
    return windows, offsets


def pack(pieces: DataFrame, size: int, tasks: int, spread_by: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``size`` tokens.

    Pieces are dealt to ``tasks`` by the hash of ``spread_by`` and each task
    packs its share, so only the last windows of a task stay loose. In a
    sequence the pieces follow each other without gaps from offset 0.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*kept).repartition(tasks, *spread_by)
    schema = T.StructType([*dealt.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = [batch for batch in batches if len(batch)]
        if not share:
            return
        lengths = np.concatenate([batch.column(length).to_numpy() for batch in share])
        windows, offsets = best_fit_decreasing(lengths, size)
        windows += TaskContext.get().partitionId() << 40
        at = 0
        for batch in share:
            placed = [pa.array(x[at:at + len(batch)]) for x in (windows, offsets)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *placed], names=[*kept, "sequence_id", "offset"])
            at += len(batch)

    return dealt.mapInArrow(run, schema)


def packing_tasks(docs: DataFrame, text: str = "text") -> int:
    """Number of tasks that pack ``docs``, from the size of their texts."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return -(-total // TEXT_PER_TASK) or 1
