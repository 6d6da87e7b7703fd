"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns a
DataFrame. Vocabulary files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.llm import (
    languages,
    licenses,
    near_copies,
    packing,
    passages,
    privacy,
    quality,
    search,
    token_counts,
    tokens,
    vectors,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoded = tokens.encode(_documents(spark, data_dir).select("doc_id", "text"), ranks).drop("text")
    return tokens.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens."""
    return token_counts.document_sizes(_documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), 1024)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 2048 tokens; id 1 ends a document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    pieces = packing.cut_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), 2048, end_id=1, summary=ids_crc32)
    pieces = pieces.select("doc_id", "start", "length", F.col("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces, 2048, packing.packing_tasks(docs), ["doc_id", "start"])


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with cosines of 0.98 or more; the smallest id of a group is kept."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vectors.similar_vectors(rows, 0.98).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding with all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(search.usable("embedding"))
    rows = rows.select("vec_id", search.scaled_integers("embedding", 1024).alias("vector"))
    return search.top_k(rows.where("vec_id % 100 = 0"), rows, 10)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document; the smallest id of a group is kept."""
    groups = near_copies.near_copies(_documents(spark, data_dir))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document in 50-byte strings that an earlier document has too, and a digest of the rest."""
    cleaned = passages.without_repeats(_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, by their ids, is never learnt from."""
    docs = _documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    profiles = languages.learn_profiles(docs.where("NOT held_out"))
    return languages.identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with the terms that disclose it."""
    found = privacy.find_personal_data(_documents(spark, data_dir))

    def places(spans: str, kind: str | None = None) -> F.Column:
        names = F.array(*map(F.lit, privacy.KINDS))
        return F.transform(spans, lambda s: F.concat_ws(
            ":", F.lit(kind) if kind else F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))

    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(len(privacy.KINDS))]
    counts = [(F.size("found") - others).cast("long").alias(f"n_{kind}") for others, kind in zip(counts, privacy.KINDS)]
    base = places("found")
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, places("terms", privacy.TERM)), ",").alias("spans"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a source counts as a site and its texts of one language as a section."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rated = quality.document_quality(_documents(spark, data_dir), labels, "source", "lang", "quality")
    return rated.withColumn("kept", F.col("quality") >= 0.5)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual license notices that documents hold, and licenses of whose text they hold a part (``notice`` is null)."""
    docs = _documents(spark, data_dir)
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    texts = licenses.find_license_texts(docs, licenses.whole_texts(spark))
    return licenses.find_licenses(docs, notices).unionByName(
        texts.select("doc_id", "license", F.lit(None).cast("string").alias("notice"), "containment"))
