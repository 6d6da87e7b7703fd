"""Near-duplicate vectors by binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's
components make a balanced code that keeps angles. Codes are cut into several
substrings, each the key of one table: vectors whose codes differ in fewer
bits than there are tables agree in at least one. Where similar vectors differ
in more bits, because all vectors share a direction, more tables are added
until pairs made for the purpose meet. Vectors that meet in a table are
compared in full; equal vectors are one entry with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.blocks import block_pairs, in_blocks, smallest_reached
from skyroutes.llm.components import connected_components
from skyroutes.llm.search import usable
from skyroutes.operators.lineage import materialize

#: Vectors that the rotation is learnt from, taken by the hash of their ids.
SAMPLE = 20_000
#: Fewest tables, and the members of one bucket that are compared at a time.
TABLES, BLOCK = 6, 2_048
#: Share of just similar pairs, made from the sample, that must meet in a table.
RECALL = 0.97


def learn_rotation(sample: np.ndarray, bits: int = 64, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (components x bits) whose signs are the code of a unit vector."""
    bits = min(bits, sample.shape[1])
    mean = sample.mean(0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :bits]
    projected = centred @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return mean, axes @ rotation


def learn_tables(sample: np.ndarray, mean: np.ndarray, projection: np.ndarray, least: float) -> list[np.ndarray]:
    """The bits of each table's key: first all bits in turn, then further random choices of as many.

    Tables are added until RECALL of the pairs meet that consist of a unit
    vector of the sample and one at cosine ``least`` in a random direction.
    """
    random = np.random.default_rng(1)
    ones = sample[:2_000]
    aside = random.normal(size=ones.shape)
    aside -= (aside * ones).sum(1, keepdims=True) * ones
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    differ = ((ones - mean) @ projection >= 0) != ((least * ones + np.sqrt(1 - least**2) * aside - mean) @ projection >= 0)
    bits = np.arange(projection.shape[1])
    tables = np.array_split(bits, TABLES)
    size = max(map(len, tables))
    apart = np.all([differ[:, table].any(1) for table in tables], 0)
    while apart.mean() > 1 - RECALL:
        tables.append(np.sort(random.choice(bits, size, replace=False)))
        apart &= differ[:, tables[-1]].any(1)
    return tables


def _substrings(units: np.ndarray, mean: np.ndarray, projection: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Key of each unit vector in each table (rows x tables)."""
    signs = (units - mean) @ projection >= 0
    return np.stack([signs[:, table] @ (1 << np.arange(len(table), dtype=np.int64)) for table in tables], 1)


def _units(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _new_links(units: np.ndarray, keys: np.ndarray, ids: np.ndarray, table: int, left: np.ndarray,
               right: np.ndarray, least: float) -> np.ndarray:
    """Which ``left`` and ``right`` members are linked, without pairs that an earlier table holds as well."""
    linked = (units[left] @ units[right].T >= least) & (ids[left][:, None] != ids[right][None])
    for earlier in range(table):
        linked &= keys[left, earlier][:, None] != keys[right, earlier][None]
    return linked


def similar_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``least``, in double precision.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of float or
    double) and ``label`` (a whole number). Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (smallest id reachable by links, itself included). A
    vector links with nothing if its label is null, or if it is null, empty or
    zero, or holds a null or non-finite component; vectors of different
    lengths never link. Buckets with many members are compared block by block
    in different tasks, and tasks return counts and one link per vector, not
    pairs.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    kinds = dict(vectors.dtypes)
    linkable = usable("embedding") & F.col("label").isNotNull() & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = vectors.where(linkable)
    same = ["label", "length", "digest", "other_digest"]
    valid = valid.select("vec_id", "embedding", "label", F.size("embedding").alias("length"), F.xxhash64("embedding").alias("digest"),
                         F.xxhash64(F.lit("other"), "embedding").alias("other_digest"))
    # Equal vectors are linked anyway, so the one with the smallest id stands for all.
    distinct = materialize(valid.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"),
                                                    F.count_distinct("vec_id").alias("copies")))
    codes = {}
    for (length,) in distinct.select("length").distinct().collect():
        sample = (distinct.where(F.col("length") == length).orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
                  .select("embedding").toArrow()["embedding"].combine_chunks())
        units = _units(sample)
        mean, projection = learn_rotation(units)
        codes[length] = mean, projection, learn_tables(units, mean, projection, least)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                keys = _substrings(_units(part.column("embedding")), *codes[length])
                starts = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "keys"])

    coded = materialize(distinct.select("vec_id", "embedding", "copies", "label", "length").mapInArrow(
        keyed, f"vec_id long, embedding {kinds['embedding']}, copies long, label {kinds['label']}, length int, keys array<long>"))
    entries = coded.select("*", F.posexplode("keys").alias("table", "key"))
    dealt, pair = in_blocks(entries, ["length", "label", "table", "key"], "vec_id", F.ceil(F.count("*") / BLOCK))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, left, right in block_pairs(batches, pair):
            ids, copies = members["vec_id"].to_numpy(), members["copies"].to_numpy()
            keys = members["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            linked = _new_links(_units(members["embedding"].combine_chunks()), keys, ids, members["table"][0].as_py(),
                                left, right, least)
            if linked.any():
                counts = np.zeros(len(ids), np.int64)
                counts[left] += linked @ copies[right]
                if left is not right:
                    counts[right] += copies[left] @ linked
                some = counts > 0
                ends = smallest_reached(linked, left, right, ids)
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, counts, ends)],
                                                 names=["vec_id", "links", "reached"])

    links = materialize(dealt.mapInArrow(compare, "vec_id long, links long, reached long")
                        .groupBy("vec_id", "reached").agg(F.sum("links").alias("links")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    ends = connected_components(links, "vec_id", "reached").withColumnRenamed("id", "vec_id")
    groups = (distinct.join(counts, "vec_id", "left").join(ends, "vec_id", "left")
              .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    placed = valid.select("vec_id", *same).join(groups, same).select("vec_id", "n_links", "component_id")
    others = vectors.where(~linkable)
    return placed.unionByName(others.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
