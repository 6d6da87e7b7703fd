"""Exact search for the highest inner products between integer vectors.

Vectors are summarised by the mean and deviation of their segments, from one
segment to many. The summaries bound each score from above (equivalently, the
distance from below); only pairs whose bounds reach the scores already known
are computed in full, so no result can be missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8_192, 2_048


def usable(vector: str) -> F.Column:
    """Whether a vector is there, has components, and all are finite numbers."""
    value = F.col(vector)
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(value) > 0) & ~bad, F.lit(False))


def scaled_integers(vector: str, scale: int) -> F.Column:
    """Each component times ``scale``, rounded down, as whole numbers."""
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))


def _segments(vectors: np.ndarray, count: int) -> np.ndarray:
    """Means and deviations of ``count`` segments, scaled so that products of two rows bound inner products."""
    parts = np.array_split(vectors, min(count, vectors.shape[1]), axis=1)
    return np.concatenate([np.stack([p.mean(1), p.std(1)], 1) * np.sqrt(p.shape[1]) for p in parts], 1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, score) of the ``k`` best rows for every query, ties to smaller ids."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    real, real_queries = rows.astype(np.float64), queries.astype(np.float64)
    exact_in_real = rows.shape[1] * np.abs(real).max() * np.abs(real_queries).max() < 2**52
    levels = [(_segments(real_queries, n), _segments(real, n)) for n in (1, 4, 16)]
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i in range(len(queries)):
        others = np.flatnonzero(row_ids != query_ids[i])
        bound = levels[-1][1][others] @ levels[-1][0][i]
        first = others[np.argpartition(-bound, k)[:k]] if len(others) > k else others
        known = np.sort(rows[first] @ queries[i])
        least = known[-k] if len(known) >= k else None
        left = others
        for level_queries, level_rows in levels if least is not None else ():
            most = level_rows[left] @ level_queries[i]
            left = left[most * (1 + 1e-9) + 1e-6 * (1 + np.abs(most)) >= least]
        scores = (real[left] @ real_queries[i]).astype(np.int64) if exact_in_real else rows[left] @ queries[i]
        best = np.argsort(-scores, kind="stable")[:k]
        out.append((np.full(len(best), query_ids[i]), row_ids[left[best]], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*out))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query, all rows searched.

    Both sides have ``vec_id`` and ``vector`` (array of long, no nulls). A
    query never finds the row with its own id; vectors of different lengths
    never meet. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query has fewer results only
    if there are fewer rows. Blocks of queries meet blocks of rows, so a task
    holds one block of each whatever the size of the tables.
    """
    row_blocks = -(-rows.count() // ROWS_PER_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def placed(side: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return side.select("vec_id", "vector", F.size("vector").alias("length"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                           F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias(other))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not len(asked) or not len(given):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        found = best_in_block(_matrix(asked["vector"]), asked["vec_id"].to_numpy(),
                              _matrix(given["vector"]), given["vec_id"].to_numpy(), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["length", "query_block", "row_block"]
    in_blocks = (placed(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
                 .cogroup(placed(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys))
                 .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (in_blocks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
