"""License notices inside longer texts.

Texts are read through overlapping windows of word shingles. A window and a
notice that share the smallest value of any of many hash functions are
compared exactly: the share of the notice's shingles that the window holds.

``find_licenses`` looks for notices: MIT, ISC, BSD-2-Clause, BSD-3-Clause,
Apache-2.0, MPL-2.0, GPL 2 and 3, LGPL 2, 2.1 and 3, AGPL 3, CC0 1.0, the six
Creative Commons 4.0 licenses and the Unlicense. ``find_license_texts`` looks for
any part of a license's text, with or without its title; the folder
``license_texts`` holds those of Apache-2.0, Artistic 1.0, BSD-3-Clause, CC0 1.0,
GFDL 1.2 and 1.3, GPL 1 to 3, LGPL 2, 2.1 and 3, and MPL 1.1 and 2.0.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroutes.operators.lineage import materialize

#: Hash functions, each a band of its own. A notice fills at least a quarter of
#: its window, so one that is there in full misses all bands once in 10,000 times.
BANDS = 32

#: Hash functions for license texts. A window that holds four fifths of a part of
#: the text misses all of them once in 6,000 times, one that equals it never.
TEXT_BANDS = 8

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

#: Name, version, SPDX name and date of the GNU licenses.
_GNU = (("General Public License", "2", "GPL-2.0", "June 1991"), ("General Public License", "3", "GPL-3.0", "29 June 2007"),
        ("Library General Public License", "2", "LGPL-2.0", "June 1991"),
        ("Lesser General Public License", "2.1", "LGPL-2.1", "February 1999"),
        ("Lesser General Public License", "3", "LGPL-3.0", "29 June 2007"),
        ("Affero General Public License", "3", "AGPL-3.0", "19 November 2007"))

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Usual notices of common licenses, with the SPDX name of each. Short ones hold
#: little but what tells their license from others, so that no other reaches
#: most of their shingles.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "either version 2 of the License, or (at your option) any later version"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", _MIT),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("ISC", "distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies"),
    # Both start alike; the disclaimer follows the second condition of one, the third condition that of the other.
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "names of its contributors may be used to endorse or promote products derived from this software "
                     "without specific prior written permission"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"{spdx}-or-later", f"the GNU {name} as published by the Free Software Foundation, either version {version} of the "
       "License, or (at your option) any later version") for name, version, spdx, _ in _GNU),
    *((f"{spdx}-only", f"GNU {name} Version {version}, {date}") for name, version, spdx, date in _GNU),
    *((f"CC-{code}-4.0", f"licensed under a Creative Commons {name} 4.0 International License.")
      for code, name in _CREATIVE_COMMONS.items()),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code in _CREATIVE_COMMONS),
)


def _shingles(text: Column, words: int) -> Column:
    """Hashes of every run of ``words`` successive lower-cased words, null if there are fewer."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), F.lit(0))
    return F.transform(F.array(found), lambda all_words: F.when(F.size(all_words) >= words, F.transform(
        F.sequence(F.lit(1), F.size(all_words) - (words - 1)),
        lambda at: F.xxhash64(F.slice(all_words, at, F.lit(words))))))[0]


def _band_keys(shingles: Column, bands: int = BANDS) -> Column:
    """Smallest value of each hash function over an array of shingles."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)),
                       lambda band: F.array_min(F.transform(shingles, lambda shingle: F.xxhash64(shingle, band))))


def _rivals(known: DataFrame, least: float) -> DataFrame:
    """Per notice, those of other licenses that hold most of its shingles, and whether they hold the ``whole`` of it."""
    others = known.select(F.col("license").alias("_license"), F.col("notice").alias("_notice"), F.col("sought").alias("_sought"))
    shared = F.size(F.array_intersect("sought", "_sought")) / F.size("sought")
    return (known.join(F.broadcast(others), (F.col("license") != F.col("_license")) & (shared >= least))
            .groupBy("notice").agg(F.collect_list(F.struct(F.col("_notice").alias("notice"), (shared == 1).alias("whole"))).alias("rivals")))


def find_licenses(docs: DataFrame, notices: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """Notices that a document holds, with the share of each notice's shingles found together.

    ``docs`` has ``doc_id`` and ``text``; ``notices`` has ``license`` and
    ``notice``, a library of bounded size whose shingles are sent to every
    task. Words are runs of letters and digits, whatever their case. A notice
    shorter than a shingle is never found, and a null text holds none. Where
    notices of different licenses share most shingles, a document holds those
    that fit it best, and none that is only a part of another it holds. Returns
    ``doc_id``, ``license``, ``notice`` and ``containment`` (at least
    ``least``), one row per document and notice, for the best window.
    """
    known = (notices.select("license", "notice", F.array_distinct(_shingles(F.col("notice"), words)).alias("sought"))
             .where(F.size("sought") > 0))
    known = materialize(known.withColumn("width", F.pow(F.lit(2), F.ceil(F.log2(2 * F.size("sought")))).cast("int")))
    rivals = _rivals(known, least)
    by_width = known.groupBy("width").agg(F.array_distinct(F.flatten(F.collect_list("sought"))).alias("every"),
                                          F.min(least * F.size("sought")).alias("fewest"))
    # A window with fewer shingles than any notice needs holds none, so its bands aren't needed.
    texts = (docs.select("doc_id", _shingles(F.col("text"), words).alias("shingles")).join(F.broadcast(by_width))
             .select("doc_id", "width", "fewest", "shingles", F.array_intersect("shingles", "every").alias("known"))
             .where(F.size("known") >= F.col("fewest")))
    windows = (texts.select("*", F.explode(F.expr("sequence(1, size(shingles), width div 2)")).alias("at"))
               .select("doc_id", "width", "at", "known", "fewest", F.expr("slice(shingles, at, width)").alias("window"))
               .where(F.size(F.array_intersect("window", "known")) >= F.col("fewest")).drop("known", "fewest"))
    asked = known.select("license", "notice", "sought", "width", F.posexplode(_band_keys(F.col("sought"))).alias("band", "key"))
    met = (windows.withColumn("keys", _band_keys(F.col("window")))
           .select("doc_id", "width", "at", "window", F.posexplode("keys").alias("band", "key"))
           .join(asked, ["width", "band", "key"]))
    held = F.size(F.array_intersect("sought", "window")) / F.size("sought")
    best = (met.select("doc_id", "license", "notice", held.alias("containment")).where(F.col("containment") >= least)
            .groupBy("doc_id", "license", "notice").agg(F.max("containment").alias("containment"))
            .join(F.broadcast(rivals), "notice", "left"))
    together = best.groupBy("doc_id").agg(F.collect_list(F.struct("license", "notice", "containment", "rivals")).alias("all"))

    def beaten(one: Column) -> Column:
        return F.exists("all", lambda other: F.coalesce(F.exists(one["rivals"], lambda rival: (
            rival["notice"] == other["notice"]) & ((other["containment"] > one["containment"]) | (
                rival["whole"] & (other["containment"] == one["containment"])))), F.lit(False)))

    return (together.select("doc_id", F.explode(F.filter("all", lambda one: ~beaten(one))).alias("one"))
            .select("doc_id", "one.license", "one.notice", "one.containment"))


def whole_texts(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licenses whose texts come with this package."""
    folder = Path(__file__).with_name("license_texts")
    return spark.createDataFrame([(path.stem, path.read_text("utf-8")) for path in sorted(folder.glob("*.txt"))],
                                 "license string, text string")


def _windows(shingles: str, width: int, step: int) -> Column:
    """Windows of ``width`` shingles, one every ``step``; the last may be shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles) - (width - step), F.lit(1)), F.lit(step))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice(shingles, at, width).alias("window")))


def find_license_texts(docs: DataFrame, templates: DataFrame, words: int = 5, width: int = 64, least: float = 0.8) -> DataFrame:
    """Licenses of which a document holds the text, or any part of about ``1.5 * width`` words.

    ``docs`` has ``doc_id`` and ``text``; ``templates`` has ``license`` and
    ``text``, a library of bounded size that is sent to every task. Documents
    are read in windows of ``width`` shingles that overlap by half. A window
    belongs to a license whose text holds at least ``least`` of its shingles.
    Where several licenses hold it equally well, it counts for the one that
    holds most windows of the document, or for all of those if they tie.
    Null texts and texts of fewer than ``width / 2`` shingles hold no license,
    and rows that share a ``doc_id`` count as one document. Returns ``doc_id``,
    ``license``, ``windows`` (how many different ones the document holds) and
    ``containment`` (of the best one), one row per document and license.
    """
    step = width // 2
    whole = materialize(templates.select("license", _shingles(F.col("text"), words).alias("whole")).where("whole is not null"))
    # Parts that start at every word: whatever part of a license a window holds, it meets its equal.
    index = materialize(whole.select("license", F.explode(_windows("whole", width, 1)).alias("part"))
                        .select("license", F.posexplode(_band_keys(F.col("part.window"), TEXT_BANDS)).alias("band", "key")).distinct())
    # The plain explode would add a filter that works out all shingles and keys a second time.
    windows = (docs.select("doc_id", _shingles(F.col("text"), words).alias("shingles"))
               .select("doc_id", F.explode_outer(_windows("shingles", width, step)).alias("part"))
               .select("doc_id", F.col("part.window").alias("window")).where(F.size("window") >= step))
    met = (windows.select("doc_id", "window", F.posexplode_outer(_band_keys(F.col("window"), TEXT_BANDS)).alias("band", "key"))
           .join(F.broadcast(index), ["band", "key"]).select("doc_id", "window", "license").distinct())
    held = F.size(F.array_intersect("window", "whole")) / F.size(F.array_distinct("window"))
    fitting = (met.join(F.broadcast(whole), "license").select("doc_id", "window", "license", held.alias("containment"))
               .where(F.col("containment") >= least)
               .groupBy("doc_id", "window").agg(F.max("containment").alias("containment"),
                                                F.collect_list(F.struct("containment", "license")).alias("all")))
    best = F.array_sort(F.transform(F.filter("all", lambda one: one["containment"] == F.col("containment")), lambda one: one["license"]))
    # From here on a document has one row per set of equally good licenses, however long it is.
    sets = (fitting.withColumn("equals", best).groupBy("doc_id", "equals")
            .agg(F.count("*").alias("windows"), F.max("containment").alias("containment")))
    votes = (sets.select("*", F.explode("equals").alias("license"))
             .withColumn("votes", F.sum("windows").over(Window.partitionBy("doc_id", "license"))))
    return (votes.withColumn("most", F.max("votes").over(Window.partitionBy("doc_id", "equals"))).where("votes = most")
            .groupBy("doc_id", "license").agg(F.sum("windows").alias("windows"), F.max("containment").alias("containment")))
