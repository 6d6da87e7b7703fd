"""Quality of documents from their text and from the company they keep.

A logistic regression on simple measures of a text gives each document's own
evidence. Sites and their sections then get posteriors from the evidence of
all their documents, each shrunk towards the level above: a section with few
documents looks like its site, a site with few like the whole corpus. How
strongly is estimated from the data (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.buffers import SubstringHashes, text_bytes, text_slices, word_spans
from skyroutes.operators.lineage import materialize

_LETTER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(5)
_KIND = np.full(256, _SYMBOL, np.uint8)
_KIND[128:] = _LETTER
for _kind, _characters in ((_LETTER, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), (_DIGIT, b"0123456789"),
                           (_SPACE, b" \t\r\n"), (_STOP, b".,;:!?'\"()-")):
    _KIND[list(_characters)] = _kind


def text_measures(column: pa.Array) -> np.ndarray:
    """Measures of each text: shares of character kinds, word length, variety and repetition of words."""
    data, ends = text_bytes(column)
    sizes = np.maximum(np.diff(ends), 1)
    kinds = _KIND[data]
    shares = [np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[ends]) / sizes for k in range(5)]
    starts, stops, first = word_spans(data, ends)
    words = np.diff(first)
    rows = np.repeat(np.arange(len(words)), words)
    hashes = SubstringHashes(data).of(starts, stops) if len(starts) else np.zeros(0, np.uint64)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    distinct = np.bincount(rows, new, len(words)) if len(rows) else np.zeros(len(words))
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]) if len(rows) else new
    count = np.maximum(words, 1)
    length = np.bincount(rows, stops - starts, len(words)) / count if len(rows) else np.zeros(len(words))
    return np.stack([*shares, length / 10, distinct / count, np.bincount(rows, again, len(words)) / count,
                     np.log1p(words) / 10], 1)


def _log_odds(p: Column) -> Column:
    safe = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(safe / (1 - safe))


def _shrunk(groups: DataFrame, keys: list[str], prior: str | float) -> DataFrame:
    """Add ``posterior``: each group's mean, drawn to its prior as strongly as groups are alike.

    ``groups`` has ``n`` and ``total`` per key. The weight of the prior, in
    documents, compares the spread between groups with what chance alone
    would give.
    """
    expected = F.col(prior) if isinstance(prior, str) else F.lit(prior)
    mean = F.col("total") / F.col("n")
    within = expected * (1 - expected)
    spread, chance, typical = groups.agg(
        F.avg((mean - expected) ** 2), F.avg(within / F.col("n")), F.avg(within)).first()
    between = max((spread or 0) - (chance or 0), 1e-6)
    weight = min(max((typical or 0) / between - 1, 1.0), 1e6)
    return groups.select(*keys, ((F.col("total") + weight * expected) / (F.col("n") + weight)).alias("posterior"))


def document_quality(docs: DataFrame, labels: DataFrame, site: str, section: str, label: str) -> DataFrame:
    """Probability that each document is good, and the parts it comes from.

    ``docs`` has ``doc_id``, ``text`` and the columns of its site and section;
    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1 for some documents,
    all of which are learnt from. Returns ``doc_id``, ``evidence`` (from the
    text alone), ``site_quality``, ``section_quality`` and ``quality``. A null
    or empty text gives no evidence and gets its section's quality; null
    sites and sections are groups of their own. Without labels of both values
    all evidence is even.
    """
    docs = docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values = text_measures(part.column("text"))
                offsets = np.arange(len(part) + 1, dtype=np.int32) * values.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
                empty = np.diff(text_bytes(part.column("text"))[1]) == 0
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "site", "section")), lists,
                                                  pa.array(empty)],
                                                 names=["doc_id", "site", "section", "measures", "empty"])

    measured = docs.withColumns({"site": F.col("site").cast("string"), "section": F.col("section").cast("string")})
    measured = materialize(measured.mapInArrow(measure, "doc_id long, site string, section string, "
                                                        "measures array<double>, empty boolean"))
    measured = measured.withColumn("features", array_to_vector("measures"))
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).where("label IN (0, 1)")
    known = materialize(measured.where("NOT empty").join(known, "doc_id").select("features", "label"))
    if known.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(known)
        own = vector_to_array(F.col("probability"))[1]
        scored = model.transform(measured)
    else:
        own, scored = F.lit(0.5), measured
    scored = materialize(scored.select("doc_id", "site", "section", "empty", own.alias("evidence")))

    texts = scored.where("NOT empty")
    overall = texts.agg(F.avg("evidence")).first()[0] or 0.5
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total")]
    sites = _shrunk(texts.groupBy("site").agg(*sums), ["site"], overall).withColumnRenamed("posterior", "site_quality")
    sites = sites.withColumnRenamed("site", "known_site")
    sections = (texts.groupBy("site", "section").agg(*sums)
                .join(sites, F.equal_null("site", "known_site")).drop("known_site"))
    sections = _shrunk(sections, ["site", "section", "site_quality"], "site_quality")
    sections = sections.select(F.col("site").alias("of_site"), F.col("section").alias("of_section"), "site_quality",
                               F.col("posterior").alias("section_quality"))
    placed = scored.join(sections, F.equal_null("site", "of_site") & F.equal_null("section", "of_section"), "left")
    company = F.coalesce("section_quality", F.lit(overall))
    odds = _log_odds(F.col("evidence")) + _log_odds(company) - _log_odds(F.lit(overall))
    return placed.select("doc_id", "evidence", F.coalesce("site_quality", F.lit(overall)).alias("site_quality"),
                         company.alias("section_quality"),
                         F.when(F.col("empty"), company).otherwise(1 / (1 + F.exp(-odds))).alias("quality"))
