"""Language identification by rank-order profiles.

A language's profile lists its most frequent n-grams in order. A text's own
most frequent n-grams are compared with each profile by the out-of-place
distance: how far each stands from its rank there, or the profile's length if
it is missing. N-grams are one to three bytes of lower-cased words, with one
space on either side of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroutes.llm.buffers import text_bytes, text_slices

#: N-grams in a profile.
PROFILE_LENGTH = 400

#: What a text without letters is.
UNDETERMINED = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _parts(column: pa.Array, most_bytes: int = 512 << 10) -> Iterator[pa.Array]:
    """The texts of ``column`` end to end in strings of about ``most_bytes``, cut where words end."""
    data, _ = text_bytes(column)
    breaks = np.append(np.flatnonzero(_LETTERS[data | 32] == 32), len(data))
    start = 0
    while start < len(data):
        stop = int(breaks[min(np.searchsorted(breaks, start + most_bytes), len(breaks) - 1)])
        yield pa.array([data[start:stop].tobytes().decode()])
        start = stop


def _gram_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``_short_gram_counts``, in memory of bounded size for a single text of any length."""
    if len(column) > 1 or column.nbytes < 1 << 20:
        return _short_gram_counts(column)
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in _parts(column):
        _, more, added = _short_gram_counts(part)
        grams, at = np.unique(np.concatenate([grams, more]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, added]), len(grams)).astype(np.int64)
    return np.zeros(len(grams), np.int64), grams, counts


def _short_gram_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram and count of every distinct n-gram of every row, in order of row and n-gram."""
    data, ends = text_bytes(pc.utf8_lower(column))
    spaced = np.full(len(data) + len(ends), 32, np.uint8)
    rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    spaced[np.arange(len(data)) + rows + 1] = _LETTERS[data]
    ends = ends + np.arange(len(ends))
    wanted = np.ones(len(spaced), bool)
    wanted[1:] = (spaced[1:] != 32) | (spaced[:-1] != 32)
    text = spaced[wanted].astype(np.uint64)
    rows = np.repeat(np.arange(len(ends)), np.diff(np.append(ends, len(spaced))))[wanted].astype(np.uint64) << np.uint64(32)
    inner = text != 32
    one = (rows | text)[inner]
    two = text[:-1] << np.uint64(8) | text[1:]
    three = two[:-1] << np.uint64(8) | text[2:]
    grams = np.concatenate([one, rows[:-1] | two, (rows[:-2] | three)[inner[1:-1]]])
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(grams)))
    grams = grams[first]
    return (grams >> np.uint64(32)).astype(np.int64), (grams & np.uint64(0xFFFFFFFF)).astype(np.int64), counts


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language in ``labelled``, most frequent first.

    All rows with a text and a language count. Only the profiles, a few
    hundred n-grams per language, come to the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, grams, counts = _gram_counts(part.column("text"))
                names = part.column("lang").dictionary_encode()
                of_row = names.indices.to_numpy()[np.minimum(rows, len(part) - 1)]
                for k, name in enumerate(names.dictionary.to_pylist()):
                    old = totals.get(name, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    here = of_row == k
                    distinct, at = np.unique(np.concatenate([old[0], grams[here]]), return_inverse=True)
                    added = np.bincount(at, np.concatenate([old[1], counts[here]]), len(distinct))
                    totals[name] = distinct, added.astype(np.int64)
        for name, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts)], names=["lang", "gram", "n"])

    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranks = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("rank", ranks).where(F.col("rank") <= PROFILE_LENGTH).orderBy("lang", "rank").toPandas()
    return {name: grams.to_numpy() for name, grams in top.groupby("lang")["gram"]}


def _distances(rows: np.ndarray, grams: np.ndarray, counts: np.ndarray, total: int,
               profiles: list[np.ndarray]) -> np.ndarray:
    """Mean out-of-place distance of every row to each profile, from 0 to 1."""
    order = np.argsort((rows << 32) - counts, kind="stable")
    rows, grams = rows[order], grams[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    frequent = ranks < PROFILE_LENGTH
    rows, grams, ranks = rows[frequent], grams[frequent], ranks[frequent]
    many = np.maximum(np.bincount(rows, minlength=total), 1)
    out = np.ones((total, len(profiles)))
    for k, profile in enumerate(profiles):
        by_gram = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile[by_gram], grams), len(profile) - 1)
        place = by_gram[at]
        away = np.where(profile[place] == grams, np.abs(place - ranks), PROFILE_LENGTH)
        out[:, k] = np.bincount(rows, away, total) / (many * PROFILE_LENGTH)
    return out


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language of the closest profile, and ``score``.

    The score is one minus the mean distance, from 0 to 1. A null text or one
    without any letter is ``und`` with score 0, as is every text if there are
    no profiles. Of equally close languages the first by name wins. Columns
    named like the new ones are replaced.
    """
    names = sorted(profiles)
    ordered = [profiles[name] for name in names]
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "has_letter")]
    lettered = docs.select(*kept, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                rows, grams, counts = _gram_counts(part.column(text))
                inside = rows < len(part)
                away = _distances(rows[inside], grams[inside], counts[inside], len(part), ordered or [np.zeros(1)])
                best = away.argmin(1)
                sure = part.column("has_letter").to_numpy(zero_copy_only=False) & bool(names)
                langs = pc.if_else(pa.array(sure), pa.array(names or [UNDETERMINED]).take(pa.array(best)), UNDETERMINED)
                score = np.where(sure, 1 - away.min(1), 0.0)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), langs, pa.array(score)],
                                                 names=[*kept, "lang_pred", "score"])

    return lettered.mapInArrow(run, f"{fields}, lang_pred string, score double")
