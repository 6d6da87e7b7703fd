"""How conversations share their first turns: a tree of all prefixes.

A turn is known by a short key. Whole conversations are sorted by their keys,
so those with the same first turns stand together, and each task packs runs of
them into double-array tries (``tries``). Nodes on the edge of a run may go on
in the next one; their parts are added up over all runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroutes.llm.tries import DoubleArrayTrie
from skyroutes.operators.lineage import materialize

#: Bytes of a turn's key: a digest of role and text, and the length of the text.
DIGEST, LENGTH = 16, 4
#: Turns that one trie holds, unless a single conversation has more.
TURNS_PER_TRIE = 100_000
#: Conversation ids are listed in strings of ids from one range of this size.
ID_RANGE = 4_096

NOTHING_ENDS = hashlib.sha256().hexdigest()

_PART = ("run long, edge int, chain int, upper boolean, node binary, above binary, size long, conv_id long, depth long, "
         "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary")


def turn_key(role: str, text: str) -> Column:
    """A key that turns share only if role and text are equal; null counts as empty."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role, text))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))
    return F.concat(digest, F.unhex(F.lpad(F.hex(F.length(text)), 2 * LENGTH, "0")))


def conversations_of(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the keys of its turns in order, of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null turn
    number comes first; turns with equal numbers follow in the order of their
    keys, repeated rows included. Rows without a conversation id are left out.
    Only keys are shuffled, never texts.
    """
    keyed = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", turn_key("role", "text").alias("key")).alias("turn"))
    return keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["key"].alias("turns"))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, bytes]]:
    """Each distinct conversation with the number, least id and digest of the ids that have it."""
    last, count, least, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        for path, n, first, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "first", "ids"))):
            if path == last:
                digest.update(b",")
                count += n
            else:
                if last is not None:
                    yield last, count, least, digest.digest()
                last, count, least, digest = path, n, first, hashlib.sha256()
            digest.update(ids.encode())
    if last is not None:
        yield last, count, least, digest.digest()


def _runs(sequences: Iterator[tuple[bytes, int, int, bytes]], turns: int) -> Iterator[list[tuple[bytes, int, int, bytes]]]:
    run, size = [], 0
    for sequence in sequences:
        run.append(sequence)
        size += len(sequence[0])
        if size >= turns * (DIGEST + LENGTH):
            yield run
            run, size = [], 0
    if run:
        yield run


def _prefix_digests(path: bytes) -> list[bytes]:
    """A digest of every prefix of a path, from the root to all of it."""
    digest, out = hashlib.md5(), [hashlib.md5().digest()]
    for at in range(0, len(path), DIGEST + LENGTH):
        digest.update(path[at:at + DIGEST + LENGTH])
        out.append(digest.digest())
    return out


def _trie_nodes(run: list[tuple[bytes, int, int, bytes]], number: int) -> pa.RecordBatch:
    """All nodes of one run's trie; those on its first and last path are marked ``upper`` and hold partial sums.

    An upper node's leaves and saved tokens are those of the other nodes below
    it. Another node whose parent is an upper node names it by ``edge``.
    """
    paths, counts, least, digests = zip(*run)
    trie = DoubleArrayTrie(list(paths), DIGEST + LENGTH)
    nodes, places = np.concatenate(trie.levels), len(trie.check)
    parents = trie.check[nodes]
    depths = np.repeat(np.arange(len(trie.levels)), list(map(len, trie.levels)))
    sizes = np.concatenate(trie.records).view(np.uint8).reshape(len(nodes), -1)[:, DIGEST:].copy().view(">u4").ravel()

    own_count, own_least = np.zeros(places, np.int64), np.full(places, np.iinfo(np.int64).max)
    own_count[trie.ends], own_least[trie.ends] = counts, least
    n_convs, conv_id = trie.add_up(own_count), trie.add_up(own_least, np.minimum)

    first, last = trie.walk(0), trie.walk(len(run) - 1)
    last = last[~np.isin(last, first)]
    upper = np.concatenate([first, last])
    edge = np.full(places, -1)
    edge[upper] = np.arange(len(upper))
    inner = edge[nodes] < 0

    n_children = np.bincount(parents[inner], minlength=places)
    leaves, saved = np.zeros(places, np.int64), np.zeros(places, np.int64)
    leaves[nodes[inner]] = n_children[nodes[inner]] == 0
    saved[nodes[inner]] = (n_convs[nodes[inner]] - 1) * sizes[inner]
    leaves, saved = trie.add_up(leaves), trie.add_up(saved)

    names, above = np.full(places, None, object), np.full(places, None, object)
    for path, on_path in ((paths[0], first), (paths[-1], trie.walk(len(run) - 1))):
        prefixes = _prefix_digests(path)
        names[on_path] = prefixes
        above[on_path[1:]] = prefixes[:-1]
    ending = np.full(places, None, object)
    ending[trie.ends] = digests

    chain = np.zeros(places, np.int32)
    chain[last] = 1
    number_of_edge = np.where(inner, edge[parents], edge[nodes]).astype(np.int32)
    total = len(nodes)
    return pa.record_batch({
        "run": pa.array(np.full(total, number)), "edge": pa.array(number_of_edge), "chain": pa.array(chain[nodes]),
        "upper": pa.array(~inner), "node": pa.array(names[nodes], pa.binary()), "above": pa.array(above[nodes], pa.binary()),
        "size": pa.array(sizes.astype(np.int64)), "conv_id": pa.array(conv_id[nodes]), "depth": pa.array(depths),
        "parent_conv_id": pa.array(conv_id[parents]), "n_convs": pa.array(n_convs[nodes]),
        "n_children": pa.array(n_children[nodes]), "n_leaves": pa.array(leaves[nodes]),
        "saved_tokens": pa.array(saved[nodes]), "ends": pa.array(ending[nodes], pa.binary())})


def _merged(parts: DataFrame) -> DataFrame:
    """Upper nodes with their values over all runs.

    What an upper node itself adds is counted in one run, the first that has
    it, and summed there along the two paths of that run's upper nodes.
    """
    nodes = parts.groupBy("node").agg(
        F.min("run").alias("owner"), F.min("above").alias("above"), F.min("depth").alias("depth"), F.max("size").alias("size"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inner_children"),
        F.max("ends").alias("ends"))
    upper_children = nodes.where("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("upper_children"))
    nodes = materialize(nodes.join(upper_children, "node", "left")
                        .withColumn("n_children", F.col("inner_children") + F.coalesce("upper_children", F.lit(0))))
    own = F.col("run") == F.col("owner")
    here = (parts.select("node", "run", "chain", "depth", "n_leaves", "saved_tokens")
            .join(nodes.select("node", "owner", "size", "n_convs", "n_children"), "node")
            .withColumn("leaf", F.when(own & (F.col("n_children") == 0), 1).otherwise(0))
            .withColumn("saved", F.when(own, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)))
    downwards = Window.partitionBy("run", "chain").orderBy(F.desc("depth"))
    run = Window.partitionBy("run")
    fork = F.min(F.when(F.col("chain") == 1, F.col("depth"))).over(run)

    def below(value: str) -> Column:
        other = F.sum(F.when(F.col("chain") == 1, F.col(value))).over(run)
        shared = F.when((F.col("chain") == 0) & (F.col("depth") < fork), other).otherwise(0)
        return F.sum(value).over(downwards) + shared

    sums = (here.withColumn("leaf", below("leaf")).withColumn("saved", below("saved")).groupBy("node")
            .agg(F.sum(F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
                 F.sum(F.col("saved_tokens") + F.col("saved")).alias("saved_tokens")))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(parents, "above", "left")


def prefix_tree(conversations: DataFrame, turns_per_trie: int = TURNS_PER_TRIE) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``conversations`` has ``conv_id`` (whole numbers, no nulls, each once) and
    ``turns``, an array of turn keys (null: none), as ``conversations_of``
    gives them. Returns ``conv_id``
    (smallest id of the conversations that start so), ``depth`` (turns),
    ``parent_conv_id`` (null for the empty sequence), ``n_convs``,
    ``n_children``, ``n_leaves`` (sequences below it, or itself, that none
    continues), ``saved_tokens`` (characters that need not be stored or read
    again below it and in its own last turn, because all but one of the
    conversations share them) and ``ends_sha256`` (digest of the ids that end
    there, ascending and joined by commas). An empty table gives no rows.
    """
    path = F.array_join(F.coalesce("turns", F.array()).cast("array<string>"), "").cast("binary")
    ids = F.sort_array(F.collect_list("conv_id"))
    alike = (conversations.select(path.alias("path"), "conv_id", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
             .groupBy("path", "range").agg(ids.alias("ids"))
             .select("path", "range", F.size("ids").alias("n"), F.get("ids", F.lit(0)).alias("first"),
                     F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    ordered = alike.repartitionByRange("path").sortWithinPartitions("path", "range")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, run in enumerate(_runs(_sequences(batches), turns_per_trie)):
            yield _trie_nodes(run, (TaskContext.get().partitionId() << 32) + number)

    parts = materialize(ordered.mapInArrow(build, _PART))
    upper = materialize(_merged(parts.where("upper")))
    values = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    inner = parts.where("NOT upper")
    parents = (parts.where("upper").select("run", "edge", "node").join(upper.select("node", F.col("conv_id").alias("upper_id")), "node")
               .drop("node"))
    joined = (inner.where("edge >= 0").join(parents, ["run", "edge"])
              .withColumn("parent_conv_id", F.col("upper_id")).select(*values))
    nodes = inner.where("edge < 0").select(*values).unionByName(joined).unionByName(upper.select(*values))
    return nodes.select(*values[:-1], F.coalesce(F.lower(F.hex("ends")), F.lit(NOTHING_ENDS)).alias("ends_sha256"))
