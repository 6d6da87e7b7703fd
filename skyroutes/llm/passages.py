"""Removal of passages that an earlier document already holds, byte for byte.

A collection of strings is indexed column by column: every round puts one more
symbol in front of each string and inserts the new suffix into the sorted
order, updating the Burrows-Wheeler transform and the common prefixes of
neighbours. Neighbours with a long enough common prefix are repeats. Where all
strings are the same, nothing is left to sort.

To spread the collection over tasks, each window of ``length`` bytes is named
after its anchor, the substring of ANCHOR bytes with the smallest hash. Equal
windows have equal anchors, so strings made of the windows around one anchor
can be indexed apart from all others, and take few rounds. Anchors that occur
in one document only are left out. Where one phrase stands in very many
different surroundings, its anchor would gather too many strings; their windows
then go each to a place of its own, by its hash.

Documents are kept on shelves, groups of bounded size chosen by the hash of
their id. Shelves exchange distinct anchors and strings, so a passage in many
documents is sent once per shelf.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroutes.llm.buffers import SubstringHashes, slices_of, text_bytes, text_slices

#: Bytes of an anchor, of the texts on a shelf, and strings that are indexed together.
ANCHOR, SHELF_BYTES, STRINGS_AT_ONCE = 20, 8 << 20, 32_768

#: About how many different strings one anchor may gather, and the fewest on a shelf that are counted as more than one.
BUSY_STRINGS, COUNTED_STRINGS = 8_192, 4

#: Id of a document without one, which counts as later than all others.
_LAST = 2**63 - 1


class AnchoredRuns(NamedTuple):
    """Runs of successive windows with one anchor, over the texts of one slice."""

    data: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    hashes: SubstringHashes


def anchored_runs(texts: pa.Array, length: int) -> AnchoredRuns:
    """Runs of windows of ``length`` bytes that share an anchor; windows never leave their text."""
    data, ends = text_bytes(texts)
    none = np.zeros(0, np.int64)
    substrings = SubstringHashes(data)
    if len(data) < length:
        return AnchoredRuns(data, ends, none, none, none, none.view(np.uint64), substrings)
    hashes = substrings.all_of_length(ANCHOR)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - ANCHOR + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(anchors)]
    inside = np.arange(len(anchors)) + length <= ends[rows + 1]
    first = inside.copy()
    first[1:] &= (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    start = np.flatnonzero(first)
    before = np.concatenate([[0], np.cumsum(inside)])
    windows = np.diff(np.append(before[start], before[-1]))
    return AnchoredRuns(data, ends, rows[start], start, windows, hashes[anchors[start]], substrings)


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest of ``values[low:high]`` for every pair with ``low < high``."""
    level = np.frexp(high - low)[1] - 1
    out = np.zeros(len(low), values.dtype)
    table, width = values, 1
    for k in range(int(level.max(initial=-1)) + 1):
        here = level == k
        out[here] = np.minimum(table[low[here]], table[high[here] - width])
        table = np.minimum(table[:-width], table[width:])
        width *= 2
    return out


def sorted_suffixes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String and length of every suffix in sorted order, and its common prefix with the one before.

    The strings lie end to end in ``data``, hold no zero byte and are at most
    255 bytes long. Round k inserts the suffix of length k of every string
    that has one, below the suffixes that its rank in the transform says are
    smaller.
    """
    count = len(ends) - 1
    lengths = np.diff(ends)
    transform, common = np.zeros(count, np.uint8), np.zeros(count, np.uint8)
    owner = np.arange(count) << 8
    active, place = np.arange(count), np.arange(count)
    for size in range(1, int(lengths.max(initial=0)) + 1):
        going = lengths[active] >= size
        active, place = active[going], place[going]
        symbols = data[ends[active + 1] - size]
        grouped = np.argsort(transform, kind="stable")
        grouped = grouped[np.searchsorted(transform[grouped], 1):]
        known = (transform[grouped].astype(np.int64) << 40) | grouped
        new = (symbols.astype(np.int64) << 40) | place
        order = np.argsort(new)
        active, new, place = active[order], new[order], place[order]
        transform[place] = symbols[order]
        smaller = np.searchsorted(known, new)

        follows_new = np.concatenate([[False], smaller[1:] == smaller[:-1]])
        before = np.where(follows_new, np.roll(new, 1), np.concatenate([[-1], known])[smaller])
        leads_known = np.append(~follows_new[1:], True) & (smaller < len(known))
        after = known[smaller[leads_known]]
        first = np.concatenate([before, new[leads_known]])
        second = np.concatenate([new, after])
        prefix = np.zeros(len(first), np.uint8)
        same = np.flatnonzero((first >> 40) == (second >> 40))
        mask = (1 << 40) - 1
        prefix[same] = 1 + _range_minima(common, (first[same] & mask) + 1, (second[same] & mask) + 1)

        common[count + smaller[leads_known]] = prefix[len(new):]
        at = count + smaller
        transform = np.insert(transform, at, 0)
        common = np.insert(common, at, prefix[:len(new)])
        owner = np.insert(owner, at, (active << 8) | size)
        place = at + np.arange(len(at))
    return owner >> 8, owner & 255, common


def first_holders(data: np.ndarray, ends: np.ndarray, holders: np.ndarray, length: int) -> np.ndarray:
    """Smallest holder of each window of ``length`` bytes, window by window and string by string.

    ``holders`` gives one number per string; a window's is the smallest over
    all strings that contain it.
    """
    strings, sizes, common = sorted_suffixes(data, ends)
    groups = np.cumsum(common < length) - 1
    least = np.full(groups[-1] + 1, _LAST)
    np.minimum.at(least, groups, holders[strings])
    whole = sizes >= length
    windows = np.diff(ends) - length + 1
    out = np.zeros(windows.sum(), np.int64)
    first = np.cumsum(windows) - windows
    at = strings[whole]
    out[first[at] + (ends[at + 1] - ends[at]) - sizes[whole]] = least[groups[whole]]
    return out


def _no_zero_bytes(data: np.ndarray) -> np.ndarray:
    """``data`` with zero bytes as 0xFF, which UTF-8 never uses, because zero ends a string in the index."""
    return np.where(data == 0, np.uint8(255), data)


def _repeated(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Distinct ``values`` that belong to more than one owner."""
    order = np.lexsort((owners, values))
    values, owners = values[order], owners[order]
    return np.unique(values[1:][(values[1:] == values[:-1]) & (owners[1:] != owners[:-1])])


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values if len(ordered) else np.zeros(len(values), bool)


def _shelf_parts(shelf: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in shelf.to_batches():
        yield from text_slices(batch, "text")


def _window_starts(start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The start of every window of runs of windows."""
    return np.repeat(start - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())


def _known_windows(runs: AnchoredRuns, names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window whose hash is among the ordered ``names``, and the place of its name."""
    hashes = runs.hashes.all_of_length(length)
    mask = np.uint64((1 << 20) - 1)
    possible = np.zeros(1 << 20, bool)
    possible[names & mask] = True
    starts = np.flatnonzero(possible[hashes & mask])
    starts = starts[_is_in(hashes[starts], names)]
    starts = starts[starts + length <= runs.ends[np.searchsorted(runs.ends, starts, "right")]]
    return starts, np.searchsorted(names, hashes[starts])


def _lists(values: np.ndarray, owners: np.ndarray, count: int) -> pa.ListArray:
    """Lists of the ``values`` of each of ``count`` owners; owners are in order."""
    starts = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(values))


def without_repeats(docs: DataFrame, length: int = 50, carried: Sequence[str] = (),
                    busy_strings: int = BUSY_STRINGS) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in an earlier document.

    ``docs`` has ``doc_id`` and ``text``; earlier means a smaller id, and
    overlapping repeats all count. Repeats are judged on the given texts, not
    on what is left of them, and never cross documents. A null text is empty;
    rows with equal ids don't remove each other's text, and a row with a null
    id is later than all others. Returns per row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the other
    bytes, end to end; a cut can fall inside a character) and the ``carried``
    columns of the given row, in that order.
    """
    extra = {f"carried_{k}": name for k, name in enumerate(carried)}
    docs = docs.select("doc_id", "text", *(F.col(f"`{name}`").alias(alias) for alias, name in extra.items()))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shelves = -(-total // SHELF_BYTES) or 1
    shelved = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(shelves)).cast("int").alias("shelf"), "*")
    buckets = -(-total // (32 << 20)) or 1

    def split(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of an anchor, and what tells it from others there."""
        return ((anchors >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32), anchors.astype(np.uint32).view(np.int32)

    def offer_anchors(shelf: pa.Table) -> pa.Table:
        parts = [anchored_runs(part.column("text"), length) for part in _shelf_parts(shelf)]
        anchors = np.concatenate([runs.anchor for runs in parts])
        names = np.concatenate([_names(runs, np.arange(len(runs.start)), length) for runs in parts])
        anchors, strings = np.unique(anchors[np.unique(names, return_index=True)[1]], return_counts=True)
        bucket, mark = split(anchors)
        order = np.argsort(bucket, kind="stable")
        present, owners = np.unique(bucket[order], return_inverse=True)
        mark, strings = mark[order], strings[order].astype(np.int32)
        many = strings >= COUNTED_STRINGS
        return pa.table({"shelf": pa.array(np.full(len(present), shelf["shelf"][0].as_py(), np.int32)),
                         "bucket": pa.array(present), "marks": _lists(mark, owners, len(present)),
                         "varied": _lists(mark[many], owners[many], len(present)),
                         "strings": _lists(strings[many], owners[many], len(present))})

    def shared_anchors(bucket: pa.Table) -> pa.Table:
        def flat(column: str) -> tuple[np.ndarray, np.ndarray]:
            lists = bucket[column].combine_chunks()
            return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())

        (marks, owners), (varied, _), (strings, _) = flat("marks"), flat("varied"), flat("strings")
        known, shelves = np.unique(marks, return_counts=True)
        np.add.at(shelves, np.searchsorted(known, varied), strings - 1)
        shared = _is_in(marks, _repeated(marks, owners))
        busy = shared & _is_in(marks, known[shelves > busy_strings])
        return pa.table({"shelf": bucket["shelf"], "bucket": bucket["bucket"],
                         "marks": _lists(marks[shared], owners[shared], len(bucket)),
                         "busy": _lists(marks[busy], owners[busy], len(bucket))})

    def repeated_strings(shelf: pa.Table, shared: pa.Table) -> pa.Table:
        parts = [(part, anchored_runs(part.column("text"), length)) for part in _shelf_parts(shelf)]
        schema = pa.schema({"anchor": pa.int64(), "shelf": pa.int32(), "string": pa.binary(), "first": pa.int64(),
                            "last": pa.int64()})
        if not parts:
            return schema.empty_table()
        before = np.cumsum([0, *(len(part) for part, _ in parts)])
        within = _repeated(np.concatenate([runs.anchor for _, runs in parts]),
                           np.concatenate([runs.row + at for (_, runs), at in zip(parts, before)]))
        across, busy = (np.sort(np.concatenate([np.zeros(0, np.int64), *(
            (np.int64(b) << 32) | m.values.to_numpy().view(np.uint32).astype(np.int64)
            for b, m in zip(shared["bucket"].to_pylist(), shared[column]) if len(m))])) for column in ("marks", "busy"))
        number = shelf["shelf"][0].as_py()
        tables = []

        def offer(anchors: np.ndarray, strings: pa.Array, which: np.ndarray, ids: np.ndarray) -> None:
            """Strings with their earliest and latest document; ``which`` tells the string of each id."""
            first, last = np.full(len(anchors), _LAST), np.full(len(anchors), -2**63)
            np.minimum.at(first, which, ids)
            np.maximum.at(last, which, ids)
            tables.append(pa.table([anchors.view(np.int64), np.full(len(anchors), number, np.int32), strings, first, last],
                                   schema=schema))

        for part, runs in parts:
            bucket, mark = split(runs.anchor)
            named = (bucket.astype(np.int64) << 32) | mark.view(np.uint32).astype(np.int64)
            crowded = _is_in(named, busy)
            wanted = np.flatnonzero((_is_in(runs.anchor, within) | _is_in(named, across)) & ~crowded)
            ids = part.column("doc_id").fill_null(_LAST).to_numpy()
            _, one, which = np.unique(_names(runs, wanted, length), return_index=True, return_inverse=True)
            offer(runs.anchor[wanted[one]], _strings(runs, wanted[one], length).cast(pa.binary()), which, ids[runs.row[wanted]])
            if crowded.any():
                starts = _window_starts(runs.start[crowded], runs.windows[crowded])
                hashes, which = np.unique(runs.hashes.of(starts, starts + length), return_inverse=True)
                # A window without its text stands for itself alone.
                offer(hashes, pa.array([b""]).take(pa.array(np.zeros(len(hashes), np.int64))), which,
                      np.repeat(ids[runs.row[crowded]], runs.windows[crowded]))
        return pa.concat_tables(tables)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _whole_anchors(batches):
            strings = run["string"].combine_chunks()
            data, ends = text_bytes(strings)
            window = np.diff(ends) == 0
            names = np.where(window, run["anchor"].to_numpy().view(np.uint64), SubstringHashes(data).of(ends[:-1], ends[1:]))
            first = run["first"].to_numpy()
            anchors = np.unique(run["anchor"].to_numpy(), return_inverse=True)[1]
            _, one, which = np.unique(names, return_index=True, return_inverse=True)
            earliest = np.full(len(one), _LAST)
            np.minimum.at(earliest, which, first)
            variants = np.bincount(anchors[one])
            sizes = np.where(variants[anchors[one]] > 1, np.diff(ends)[one] - length + 1, 1)
            starts = np.cumsum(sizes) - sizes
            holders = np.zeros(sizes.sum(), np.int64)
            alone = variants[anchors[one]] == 1
            holders[starts[alone]] = earliest[alone]
            if not alone.all():
                data, ends = text_bytes(strings.take(pa.array(one[~alone])))
                holders[np.repeat(~alone, sizes)] = first_holders(_no_zero_bytes(data), ends, earliest[~alone], length)
            useful = np.flatnonzero(np.minimum.reduceat(holders, starts)[which] < run["last"].to_numpy())
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(holders)).astype(np.int32)), pa.array(holders))
            yield pa.RecordBatch.from_arrays([run["shelf"].combine_chunks().take(pa.array(useful)),
                                              pa.array(names[useful].view(np.int64)), lists.take(pa.array(which[useful])),
                                              pa.array(window[useful])], names=["shelf", "name", "holders", "window"])

    def remove(shelf: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        alone = answers.filter(answers["window"])
        window_names, order = np.unique(alone["name"].to_numpy().view(np.uint64), return_index=True)
        window_holders = alone["holders"].combine_chunks().flatten().to_numpy()[order]
        answers = answers.filter(pc.invert(answers["window"]))
        names, order = np.unique(answers["name"].to_numpy().view(np.uint64), return_index=True)
        lists = answers["holders"].combine_chunks().take(pa.array(order))
        holders, first = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        for part in _shelf_parts(shelf):
            runs = anchored_runs(part.column("text"), length)
            own = _names(runs, np.arange(len(runs.start)), length)
            hit = np.flatnonzero(_is_in(own, names))
            answer = np.searchsorted(names, own[hit])
            windows = runs.windows[hit]
            step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            ids = part.column("doc_id").fill_null(_LAST).to_numpy()
            varied = np.repeat(np.diff(first)[answer] > 1, windows)
            earlier = (holders[np.repeat(first[answer], windows) + np.where(varied, step, 0)]
                       < np.repeat(ids[runs.row[hit]], windows)) if len(hit) else np.zeros(0, bool)
            starts = (np.repeat(runs.start[hit], windows) + step)[earlier]
            if len(window_names):
                known, answer = _known_windows(runs, window_names, length)
                row = np.searchsorted(runs.ends, known, "right") - 1
                starts = np.concatenate([starts, known[window_holders[answer] < ids[row]]])
            change = np.zeros(len(runs.data) + 1, np.int32)
            change[starts] += 1
            change[starts + length] -= 1
            gone = np.cumsum(change)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[runs.ends[:-1][runs.ends[:-1] < len(gone)]] |= gone[runs.ends[:-1][runs.ends[:-1] < len(gone)]]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[runs.ends] for x in (gone, opens))
            left = slices_of(runs.data[~gone], runs.ends - removed)
            out.append(pa.table({"doc_id": part.column("doc_id"), "n_bytes": np.diff(runs.ends),
                                 "n_removed": np.diff(removed), "n_spans": np.diff(spans),
                                 "kept": left.cast(pa.binary())} | {alias: part.column(alias) for alias in extra}))
        return pa.concat_tables(out) if out else pa.schema(
            {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
             "kept": pa.binary()} | {alias: shelf.schema.field(alias).type for alias in extra}).empty_table()

    offered = "shelf int, bucket int, marks array<int>, varied array<int>, strings array<int>"
    shared = (shelved.groupBy("shelf").applyInArrow(offer_anchors, offered).groupBy("bucket")
              .applyInArrow(shared_anchors, "shelf int, bucket int, marks array<int>, busy array<int>").where(F.size("marks") > 0))
    strings = shelved.groupBy("shelf").cogroup(shared.groupBy("shelf")).applyInArrow(
        repeated_strings, "anchor long, shelf int, string binary, first long, last long")
    answers = (strings.repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(index, "shelf int, name long, holders array<long>, window boolean"))
    counts = [T.StructField(name, T.LongType()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([*counts, T.StructField("kept", T.BinaryType()), *docs.schema.fields[2:]])
    left = shelved.groupBy("shelf").cogroup(answers.groupBy("shelf")).applyInArrow(remove, schema)
    return left.toDF(*left.columns[:5], *extra.values())


def _names(runs: AnchoredRuns, wanted: np.ndarray, length: int) -> np.ndarray:
    """Hashes of what ``_strings`` gives."""
    starts = runs.start[wanted]
    return runs.hashes.of(starts, starts + runs.windows[wanted] + length - 1)


def _strings(runs: AnchoredRuns, wanted: np.ndarray, length: int) -> pa.Array:
    """The text under each wanted run, from its first window's start to its last window's end."""
    starts, sizes = runs.start[wanted], runs.windows[wanted] + length - 1
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])
    return slices_of(runs.data[at], ends)


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of anchor, in tables of about STRINGS_AT_ONCE that never split an anchor."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        while sum(map(len, waiting)) >= STRINGS_AT_ONCE:
            table = pa.Table.from_batches(waiting)
            anchors = table["anchor"].to_numpy()
            changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            late = changes[changes >= STRINGS_AT_ONCE]
            if not len(late):
                break
            yield table.slice(0, late[0])
            waiting = table.slice(late[0]).to_batches()
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)
