"""How many tokens texts have, without keeping any ids.

Tasks take texts in batches of about equal bytes, so a few long texts weigh no
more than many short ones, and cut them where no token can cross. The library
encodes the distinct pieces of a batch together, and only lengths come back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroutes.llm.buffers import slices_of, text_bytes, text_slices
from skyroutes.llm.tokens import Remembered, safe_cuts


@lru_cache(maxsize=2)
def _piece_lengths(description: bytes) -> Remembered[int]:
    """Token counts of pieces by the tokenizer that ``description`` describes, remembered by the worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(pieces: list[bytes]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]

    return Remembered(count)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every text.

    ``vocabulary`` is a tokenizer description (``*.json``) of a byte-level BPE,
    a file of this process; its content travels with the tasks. Strings of
    special tokens inside a text count as those tokens, which is the library's
    default; none are added. A null or empty text has no tokens. Repeated rows
    are counted each, a column named like the new one is replaced, and all
    other columns stay.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()
    kept = [name for name in docs.columns if name != count]
    inputs = docs.select(*kept)
    schema = T.StructType([*inputs.schema.fields, T.StructField(count, T.LongType())])

    def lengths(column: pa.Array) -> np.ndarray:
        data, ends = text_bytes(column)
        if not len(data):
            return np.zeros(len(column), np.int64)
        cuts = safe_cuts(data, ends)
        pieces = slices_of(data, cuts).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        sizes = np.array(_piece_lengths(content).look_up(distinct), np.int64)
        totals = np.concatenate([[0], np.cumsum(sizes[pieces.indices.to_numpy()])])
        return np.diff(totals[np.searchsorted(cuts, ends)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lengths(part.column(text)) for part in text_slices(batch, text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([[], *found]).astype(np.int64))],
                                             names=[*kept, count])

    return inputs.mapInArrow(run, schema)


def document_sizes(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document; only sizes leave the tasks."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (count_tokens(sized, vocabulary).select("doc_id", "n_bytes", "n_tokens")
            .withColumn("over_limit", F.col("n_tokens") > limit))
