"""Whitening: vectors as uncorrelated components of unit variance.

Spark adds up sums and then centred products over all vectors; only the sums
and the covariance, whose size is set by the vectors' length, come together.
Its leading eigenvectors (``eigen``) project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.eigen import leading_eigenvectors

#: Vectors that a task handles at a time.
ROWS_AT_A_TIME = 2_048


@dataclass(frozen=True)
class Centre:
    """Number of vectors and the exact sum of each dimension."""

    count: int
    sums: tuple[int, ...]

    def centred(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values less the whole part of their mean, the remainders of the means, and the values less the mean."""
        whole, rest = (np.array(part, np.int64) for part in zip(*(divmod(total, self.count) for total in self.sums)))
        near = values - whole
        return near, rest, near - rest / self.count

    def deviations(self, values: np.ndarray) -> list[int | None]:
        """Per vector, the sum over dimensions of (count * value - sum) squared; None where it exceeds 64 bits."""
        near, rest, _ = self.centred(values)
        largest = self.count * (int(np.abs(near).max(initial=0)) + 1)
        if largest * largest * len(rest) >= 2**63:
            near, rest = near.astype(object), rest.astype(object)
        scaled = near * self.count - rest
        return [total if total < 2**63 else None for total in (scaled * scaled).sum(1).tolist()]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_A_TIME):
            part = batch.slice(start, ROWS_AT_A_TIME)
            yield part, part.column("vector").flatten().to_numpy().reshape(len(part), -1)


def vector_sums(vectors: DataFrame) -> Centre | None:
    """Count and sums of the vectors of the commonest length; of equally common ones the longest counts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.column("vector").filter(pa.array(lengths == length))
                count, sums = totals.get(length, (0, np.zeros(length, np.int64)))
                totals[length] = count + len(rows), sums + rows.flatten().to_numpy().reshape(-1, length).sum(0)
        for length, (count, sums) in totals.items():
            yield pa.record_batch({"length": [length] * length, "place": range(length), "count": [count] * length,
                                   "total": pa.array(sums)})

    totals = vectors.select("vector").mapInArrow(add, "length long, place long, count long, total long")
    added = totals.groupBy("length", "place").agg(F.sum("count").alias("count"),
                                                  F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    common = added.orderBy(F.desc("count"), F.desc("length")).select("length").limit(1)
    rows = added.join(F.broadcast(common), "length").orderBy("place").collect()
    return Centre(rows[0]["count"], tuple(int(row["total"]) for row in rows)) if rows else None


def covariance(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """Covariance of ``vectors`` (divisor: their number), centred before multiplying.

    Every task gives one matrix; the matrices are added row by row in as many
    tasks as there are rows.
    """
    size = len(centre.sums)
    cells = "place long, cells array<double>"

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for _, values in _matrices(batches):
            _, _, centred = centre.centred(values)
            products += centred.T @ centred
        yield pa.record_batch({"place": range(size), "cells": list(products)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch.column("cells").flatten().to_numpy().reshape(-1, size)
            for place, row in zip(batch.column("place").to_pylist(), rows):
                totals[place] = totals[place] + row if place in totals else row
        yield pa.record_batch({"place": pa.array(list(totals), pa.int64()),
                               "cells": pa.array(list(totals.values()), pa.list_(pa.float64()))})

    added = vectors.select("vector").mapInArrow(multiply, cells).repartition("place").mapInArrow(add, cells)
    rows = sorted(added.collect())
    return np.array([row.cells for row in rows]) / centre.count


def whiten(vectors: DataFrame, most: int) -> DataFrame:
    """Every vector in up to ``most`` whitened components, numbered from 1 by falling variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers
    without nulls. Returns one row per input row and component: ``vec_id``,
    ``component``, ``n`` (vectors), ``deviation`` (sum over dimensions of
    (n * value - sum of all values) squared; null if it exceeds 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest entry by which the covariance of the
    whitened components differs from the identity.

    Repeated rows count each. Null and empty vectors take no part, nor do
    those of another length than the commonest. Directions without variance
    give no component, so equal vectors alone, like an empty table, give no rows.
    """
    vectors = vectors.select("vec_id", "vector").where(F.size("vector") > 0)
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    centre = vector_sums(vectors)
    if centre is None:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("vector") == len(centre.sums))
    spread = covariance(vectors, centre)
    values, axes = leading_eigenvectors(spread, most)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ spread @ scaled - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(spread) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _matrices(batches):
            _, _, centred = centre.centred(rows)
            of_row = pa.array(np.repeat(np.arange(len(part)), len(values)))
            total = len(of_row)
            yield pa.record_batch({
                "vec_id": part.column("vec_id").take(of_row),
                "component": pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(part))),
                "n": pa.array(np.full(total, centre.count)),
                "deviation": pa.array(centre.deviations(rows), pa.int64()).take(of_row),
                "whitened": pa.array((centred @ scaled).ravel()),
                "explained": pa.array(np.tile(explained, len(part))),
                "identity_error": pa.array(np.full(total, error))})

    return vectors.mapInArrow(project, schema)
