"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document is the multiset of its word shingles. Every shingle sends arrivals
at a rate equal to its count, each to a random register; a register keeps the
shingle that arrived first. Two documents agree in a register with the
probability Jaccard similarity of their shingles, which for distinct shingles
is the plain Jaccard similarity. Arrivals later than all registers of a
document cannot matter, so each shingle stops early. Bands of registers
propose pairs, and every proposed pair is verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.blocks import block_pairs, in_blocks
from skyroutes.llm.buffers import mix, shingle_hashes, text_slices
from skyroutes.llm.components import connected_components
from skyroutes.operators.lineage import materialize

#: Bands and registers per band: at a similarity of 0.8 a pair misses every band once in 30,000 times.
BANDS, ROWS = 26, 5
#: Members of a bucket that are compared at a time, and the bytes of their texts.
BLOCK, BLOCK_BYTES = 2_048, 8 << 20


def weighted_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 48-bit hashes, with their row and count, in order of row."""
    hashes, rows = shingle_hashes(texts, words)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    return keys[first] & np.uint64(2**48 - 1), (keys[first] >> np.uint64(48)).astype(np.int64), counts


def prob_min_hash(shingles: np.ndarray, rows: np.ndarray, weights: np.ndarray, count: int,
                  registers: int) -> np.ndarray:
    """First-arriving shingle of every register for each of ``count`` rows; 0 where a row has none."""
    first = np.full(count * registers, np.inf)
    holder = np.zeros(count * registers, np.uint64)
    last = np.where(np.bincount(rows, minlength=count) > 0, np.inf, 0.0)
    time, arrivals = np.zeros(len(rows)), 0
    while len(rows):
        at_once = 1 if len(rows) > 4096 else 32
        draws = mix(shingles[:, None] + mix(np.arange(arrivals, arrivals + at_once, dtype=np.uint64))[None])
        arrivals += at_once
        gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / weights[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        slots = rows[:, None] * registers + (mix(draws) % np.uint64(registers)).astype(np.int64)
        early = times < last[rows][:, None]
        at, when = slots[early], times[early]
        np.minimum.at(first, at, when)
        won = when == first[at]
        holder[at[won]] = np.broadcast_to(shingles[:, None], early.shape)[early][won]
        present = rows[np.concatenate([[True], rows[1:] != rows[:-1]])]
        last[present] = first.reshape(count, registers)[present].max(axis=1)
        going = times[:, -1] < last[rows]
        shingles, rows, weights, time = shingles[going], rows[going], weights[going], times[going, -1]
    return holder.reshape(count, registers)


def probability_jaccard(a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two weighted sets given by distinct elements and counts."""
    elements, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[:len(a)], a_counts, len(elements)), np.bincount(at[len(a):], b_counts, len(elements))
    pairs, many = np.unique(np.stack([x, y], 1), axis=0, return_counts=True)
    return sum(n / (many * np.maximum(pairs[:, 0] / p, pairs[:, 1] / q)).sum()
               for (p, q), n in zip(pairs.tolist(), many.tolist()) if p and q)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document with words: two digests of its shingles and one key per band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles, rows, counts = weighted_shingles(part.column("text"), words)
                present, starts = np.unique(rows, return_index=True)
                if not len(present):
                    continue
                values = mix(shingles + mix(counts.astype(np.uint64)))
                digests = [np.add.reduceat(v, starts).view(np.int64) for v in (values, mix(values))]
                held = prob_min_hash(shingles, rows, counts, len(part), BANDS * ROWS)[present]
                keys = np.zeros((len(present), BANDS), np.uint64)
                for k in range(ROWS):
                    keys = mix(keys + held[:, k::ROWS])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(present) + 1, dtype=np.int32) * BANDS),
                                                 pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(present)),
                                                  *map(pa.array, digests), lists],
                                                 names=["doc_id", "digest", "digest2", "keys"])

    return docs.mapInArrow(run, "doc_id long, digest long, digest2 long, keys array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``least`` similar."""
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "b_text"):
                sides = []
                for side in ("a_text", "b_text"):
                    shingles, rows, counts = weighted_shingles(part.column(side), words)
                    sides.append((shingles, counts, np.searchsorted(rows, np.arange(len(part) + 1))))
                (a, a_counts, i), (b, b_counts, j) = sides
                similar = [probability_jaccard(a[i[r]:i[r + 1]], a_counts[i[r]:i[r + 1]],
                                               b[j[r]:j[r + 1]], b_counts[j[r]:j[r + 1]]) >= least - 1e-9
                           for r in range(len(part))]
                yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _merged(parts: tuple[np.ndarray, np.ndarray, np.ndarray], groups: np.ndarray, least: float) -> np.ndarray:
    """Groups of the texts in ``parts`` after joining all groups with texts at least ``least`` similar.

    One text at a time is compared with all texts of other groups, until the
    texts not compared yet are one group. Shares of shingles that overlap by
    less than ``least`` rule a text out. The others get their exact similarity
    from running sums: with a text's shingles in order of the ratio of both
    counts, those above a shingle weigh by the one count, those below by the other.
    """
    shingles, rows, counts = parts
    groups, count = groups.copy(), len(groups)
    _, at = np.unique(shingles, return_inverse=True)
    first = np.searchsorted(rows, np.arange(count + 1))
    totals = np.bincount(rows, counts, count)
    shares, own = counts / totals[rows], np.zeros(len(shingles))
    waiting = totals > 0
    while True:
        names, sizes = np.unique(groups[waiting], return_counts=True)
        if len(names) < 2:
            return groups
        one = np.flatnonzero(waiting & (groups == names[np.argmin(sizes)]))[0]
        waiting[one] = False
        text = slice(first[one], first[one + 1])
        own[at[text]] = shares[text]
        x = own[at]
        near = (np.bincount(rows, np.minimum(x, shares), count) >= least - 1e-9) & (groups != groups[one])
        shared = np.flatnonzero(near[rows] & (x > 0))
        own[at[text]] = 0
        if not len(shared):
            continue
        shared = shared[np.argsort(rows[shared] + x[shared] / (x[shared] + shares[shared]) / 2, kind="stable")]
        row, x, y = rows[shared], x[shared], shares[shared]
        start = np.searchsorted(row, row)
        x_sum, y_sum = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(y)])
        place = np.arange(len(row))
        above = 1 - (x_sum[place] - x_sum[start])
        below = 1 - (y_sum[np.searchsorted(row, row, "right")] - y_sum[place])
        similar = np.bincount(row, 1 / (above / x + below / y), count) >= least - 1e-9
        joined = np.append(np.unique(groups[similar]), groups[one])
        groups[np.isin(groups, joined)] = joined.min()


def _links_in_buckets(entries: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """Links (a, b) between the groups of ``entries`` (band, key, doc_id, component) that are similar in a bucket."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("text")) / BLOCK_BYTES))
    dealt, pair = in_blocks(entries.join(texts, "doc_id"), ["band", "key"], "doc_id", blocks)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, _, _ in block_pairs(batches, pair):
            groups = members["component"].to_numpy()
            ends = _merged(weighted_shingles(members["text"].combine_chunks(), words), groups, least)
            links = np.unique(np.stack([ends, groups], 1)[ends != groups], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return dealt.select(*pair, "own", "component", "text").mapInArrow(compare, "a long, b long").distinct()


def near_copies(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``least`` over shingles of ``words`` words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    lower-cased runs without white space; a text with fewer words than a
    shingle is one shingle, and a null text or one without words links with
    nothing. Rows that share an id are one document. Returns one row per
    document: ``doc_id`` and ``component_id`` (smallest id of its group).

    Documents with equal shingles are one class from the start. In each bucket
    all classes are compared with two of its members first, which joins large
    groups without listing their pairs. Buckets that still hold several groups
    are then compared until no proposed link between groups can be left.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = materialize(_signatures(docs, words))
    classes = materialize(signed.groupBy("digest", "digest2")
                          .agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")))
    entries = classes.select(F.col("first_id").alias("id"), F.posexplode("keys").alias("band", "key"))
    hubs = (entries.groupBy("band", "key")
            .agg(F.count("*").alias("members"), F.min("id").alias("smallest"),
                 F.min(F.struct(F.xxhash64("id", "band").alias("order"), "id"))["id"].alias("any_member"))
            .where("members > 1").drop("members"))
    pairs = materialize(entries.join(hubs, ["band", "key"])
                        .select(F.explode(F.array("smallest", "any_member")).alias("a"), F.col("id").alias("b"))
                        .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    # Whoever shares a bucket is in a pair, so these are all texts that are ever compared.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(docs.join(paired, "doc_id", "left_semi"))
    groups = connected_components(_verified(pairs, texts, words, least))
    placed = (entries.join(groups, "id", "left")
              .select("band", "key", F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("component")))
    split = (placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band", "key"))
    apart = materialize(placed.join(split, ["band", "key"]))
    if not apart.isEmpty():
        further = connected_components(_links_in_buckets(apart, texts, words, least))
        grouped = classes.select(F.col("first_id").alias("id")).join(groups, "id", "left")
        groups = (grouped.select(F.col("id").alias("member"), F.coalesce("component", "id").alias("id"))
                  .join(further, "id", "left").select(F.col("member").alias("id"), F.coalesce("component", "id").alias("component")))

    members = signed.join(classes.drop("keys"), ["digest", "digest2"]).select("doc_id", F.col("first_id").alias("id"))
    found = (members.join(groups, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component_id"))
             .groupBy("doc_id").agg(F.min("component_id").alias("component_id")))
    return (docs.select("doc_id").distinct().join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id")))
