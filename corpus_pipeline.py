"""From raw documents to packed training sequences.

Five stages run one after the other, each on all that the one before kept:
language identification, near-copy removal, removal of repeated passages,
replacement of personal data, and packing. Every stage's result is written
before the next one starts, so a lost executor or a failed stage costs one
stage at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.llm import languages, near_copies, packing, passages, privacy
from skyroutes.llm.queries import vocabulary
from skyroutes.llm.rows import row_key
from skyroutes.operators.lineage import ensure_checkpoint_dir

#: What all stages but the last return.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language; null texts and texts without letters go, and missing languages are filled in."""
    docs = docs.select(*COLUMNS)
    found = languages.identify(docs, languages.learn_profiles(docs)).where(F.col("lang_pred") != languages.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near copies, the document with the smallest id; ids may repeat."""
    docs = docs.select(*COLUMNS, row_key().alias("row"))
    groups = near_copies.near_copies(docs.select(F.col("row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    kept = (groups.withColumnRenamed("doc_id", "row").join(docs.select("row", "doc_id"), "row")
            .groupBy("component_id").agg(first.alias("row")))
    return docs.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def fresh_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages of 50 bytes or more that earlier documents hold.

    Characters that a cut leaves incomplete go too, and a null text becomes empty.
    """
    whole = F.col("kept").cast("string")
    valid = F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit(""))
    cut = passages.without_repeats(docs, carried=["lang", "source"])
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, valid).otherwise(whole))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with personal data, and words that disclose it, replaced."""
    clean = privacy.sanitise(docs.select(*COLUMNS))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each closed by id 1, in sequences of at most 2048."""
    pieces = packing.cut_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), 2048, end_id=1)
    return packing.pack(pieces, 2048, packing.packing_tasks(docs), ["doc_id", "start"])


STAGES: list[tuple[str, Stage]] = [
    ("language", known_languages),
    ("near copies", one_of_each),
    ("repeated passages", fresh_passages),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; results are kept beside the session's checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
