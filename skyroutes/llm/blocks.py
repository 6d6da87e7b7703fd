"""Comparing all members of a bucket with each other, however many there are.

A bucket is cut into blocks of bounded size, and every two blocks meet in a
task of their own. Tasks return one link per member instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(entries: DataFrame, bucket: list[str], member: str, blocks: Column) -> tuple[DataFrame, list[str]]:
    """``entries`` copied to every pair of blocks that they belong to, and the columns that name a pair.

    ``blocks`` is an aggregate: the number of blocks of a bucket. Buckets with
    one entry are left out. The new columns are ``own`` (an entry's block),
    ``low`` and ``high`` (the pair). Rows of a pair lie together in a partition.
    """
    sizes = (entries.groupBy(*bucket).agg(F.count("*").alias("_members"), blocks.cast("long").alias("_blocks"))
             .where("_members > 1").drop("_members"))
    met = (entries.join(sizes, bucket).withColumn("own", F.pmod(F.xxhash64(member), "_blocks"))
           .withColumn("_other", F.explode(F.expr("sequence(0L, _blocks - 1)")))
           .withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other"))
           .drop("_blocks", "_other"))
    pair = [*bucket, "low", "high"]
    return met.repartition(*pair).sortWithinPartitions(*pair), pair


def block_pairs(batches: Iterator[pa.RecordBatch], pair: list[str]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The members of each pair of blocks, with the places of either block's; only one pair is held at a time."""
    def sides(rows: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(rows).combine_chunks()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left = np.flatnonzero(table["own"].to_numpy() == low)
        return table, left, left if low == high else np.flatnonzero(table["own"].to_numpy() == high)

    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in pair], 1)
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), len(batch)]
        for start, stop in zip(starts, starts[1:]):
            if waiting and last != values[start].tolist():
                yield sides(waiting)
                waiting = []
            waiting.append(batch.slice(start, stop - start))
            last = values[start].tolist()
    if waiting:
        yield sides(waiting)


def smallest_reached(linked: np.ndarray, left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each member reaches over the links of a ``left`` by ``right`` matrix."""
    order = np.argsort(ids, kind="stable")
    reached = np.empty(len(ids), np.int64)
    reached[order] = np.arange(len(ids))
    rows, columns = np.nonzero(linked)
    a, b = left[rows], right[columns]
    while True:
        before = reached.copy()
        np.minimum.at(reached, a, before[b])
        np.minimum.at(reached, b, before[a])
        if (before == reached).all():
            return ids[order][reached]
