"""Byte-level BPE: texts to token ids and back, with public vocabulary files.

Texts are cut before each space that follows a visible character. No match of
the split pattern reaches across such a place, so the pieces can be encoded
one by one and their ids put end to end. Texts without spaces are cut at line ends
and before Chinese commas and stops as well. Most pieces of a text are words
seen before; each is encoded once per worker while it stays in a bounded memory.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroutes.llm.buffers import slices_of, text_bytes, text_slices

#: Split pattern of the byte-level vocabularies, as published with them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Memory that a worker gives to remembered pieces before it starts afresh, and the longest piece that it remembers.
REMEMBERED_BYTES, LONGEST_REMEMBERED = 32 << 20, 64
#: About what one remembered piece takes besides its own bytes.
ENTRY_BYTES = 180

#: First bytes of the ideographs U+5000 to U+8FFF, which are all letters, and the UTF-8 bytes of three marks.
IDEOGRAPHS, MARKS = (0xE5, 0xE8), ("、".encode(), "。".encode(), "，".encode())


def safe_cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Row starts, places where no match of the split pattern crosses, and the end.

    Such places lie before a space or line end that follows a visible
    character, and before a Chinese comma or stop that follows an ideograph.
    The character before a space is known to be visible when it is ASCII above
    the space, or when the first of its two or three bytes belongs to a block
    without any white space.
    """
    spaces = np.flatnonzero((data == 32) | (data == 10))
    spaces = spaces[spaces >= 3]
    before, second, third = data[spaces - 1], data[spaces - 2], data[spaces - 3]
    visible = ((before > 32) & (before < 127)) | (
        (before >= 128) & (before < 192)
        & (((second >= 0xC3) & (second <= 0xDF)) | ((second >= 128) & (second < 192) & (third >= 0xE4) & (third <= 0xEF))))
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    cut[spaces[visible]] = True
    for first, middle, last in MARKS:
        marks = np.flatnonzero((data[:-2] == first) & (data[1:-1] == middle) & (data[2:] == last))
        marks = marks[marks >= 3]
        cut[marks[(data[marks - 3] >= IDEOGRAPHS[0]) & (data[marks - 3] <= IDEOGRAPHS[1])]] = True
    return np.flatnonzero(cut)


class Remembered[Value]:
    """What a worker knows about short pieces of text; it forgets all when that takes too much memory."""

    def __init__(self, learn: Callable[[list[bytes]], list[Value]]) -> None:
        self._learn = learn
        self._known: dict[bytes, Value] = {}
        self._size = 0

    def look_up(self, pieces: list[bytes]) -> list[Value]:
        """The value of every piece; ``learn`` gives those of all new ones at once."""
        known = self._known
        new = [piece for piece in pieces if piece not in known]
        fresh = dict(zip(new, self._learn(new), strict=True)) if new else {}
        found = [fresh[piece] if piece in fresh else known[piece] for piece in pieces]
        short = {piece: value for piece, value in fresh.items() if len(piece) <= LONGEST_REMEMBERED}
        self._size += sum(map(len, short)) + ENTRY_BYTES * len(short)
        if self._size > REMEMBERED_BYTES:
            self._known, self._size = {}, 0
        else:
            known.update(short)
        return found


class PieceEncoder:
    """Encodes text columns piece by piece, remembering the ids of pieces.

    ``encode`` turns one string into its ids. New pieces go to it in one
    string, with a vertical tab (a white space that is a token of its own)
    after each; pieces that hold one themselves go alone.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]]) -> None:
        self._encode = encode
        self._codes = Remembered(self._learn)
        (self._tab,) = encode("\v")

    def _learn(self, pieces: list[bytes]) -> list[bytes]:
        joined = [piece for piece in pieces if b"\v" not in piece and not piece[-1:].isspace()]
        ids = np.array(self._encode((b"\v".join(joined) + b"\v").decode()), np.int32)
        stops = np.flatnonzero(ids == self._tab)
        data, at, learnt = ids.tobytes(), 0, {}
        for piece, stop in zip(joined, (4 * stops).tolist(), strict=True) if joined else ():
            learnt[piece] = data[at:stop]
            at = stop + 4
        return [learnt[piece] if piece in learnt else np.array(self._encode(piece.decode()), np.int32).tobytes()
                for piece in pieces]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts end to end, and each row's start (plus the end)."""
        data, ends = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
        cuts = safe_cuts(data, ends)
        pieces = slices_of(data, cuts).dictionary_encode()
        codes = self._codes.look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat = np.frombuffer(b"".join(codes), np.int32)
        lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        starts = np.cumsum(lengths) - lengths
        which = pieces.indices.to_numpy()
        counts = lengths[which]
        totals = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.repeat(starts[which] - totals[:-1], counts) + np.arange(totals[-1])]
        return ids, totals[np.searchsorted(cuts, ends)]


@lru_cache(maxsize=2)
def rank_file_encoding(ranks: bytes):
    """The tiktoken encoding of a rank file's content, without special tokens."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=2)
def _rank_file_encoder(ranks: bytes) -> PieceEncoder:
    return PieceEncoder(rank_file_encoding(ranks).encode_ordinary)


@lru_cache(maxsize=2)
def _tokenizer_encoder(description: bytes) -> PieceEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(description)
    tokenizer.encode_special_tokens = True
    return PieceEncoder(lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)


def vocabulary_encoder(vocabulary: str) -> Callable[[], PieceEncoder]:
    """What tasks call for the encoder of a vocabulary file of this process; its content travels with it."""
    with open(vocabulary, "rb") as file:
        content = file.read()
    make = _rank_file_encoder if vocabulary.endswith(".tiktoken") else _tokenizer_encoder
    return partial(make, content)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text.

    ``vocabulary`` is a local file of this process: a rank file
    (``*.tiktoken``, encoded by tiktoken) or a tokenizer description
    (``*.json``, encoded by tokenizers). Its content, about a megabyte,
    travels with the tasks. The whole text counts as ordinary text, strings of
    special tokens included. A null or empty text has no ids. A column named
    like the new one is replaced; all others stay.
    """
    make_encoder = vocabulary_encoder(vocabulary)
    kept = [c for c in docs.columns if c != ids]
    inputs = docs.select(*kept) if text in kept else docs.select(*kept, F.col(text).alias(text))
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        for batch in batches:
            for part in text_slices(batch, text):
                values, starts = encoder.encode(part.column(text))
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), lists], names=[*kept, ids])

    return inputs.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the raw bytes that token ids stand for; null or no ids give no bytes.

    ``ranks`` is a rank file of this process. Ids are joined as bytes, so a
    character split over several tokens comes back whole. An id outside the
    vocabulary fails the job.
    """
    with open(ranks, "rb") as file:
        content = file.read()
    kept = [c for c in encoded.columns if c != data]
    schema = T.StructType([*encoded.select(*kept).schema.fields, T.StructField(data, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = rank_file_encoding(content).decode_bytes
        for batch in batches:
            texts = [join(row.values.to_pylist()) if row.is_valid else b"" for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.binary())],
                                             names=[*kept, data])

    return encoded.select(*kept).mapInArrow(run, schema)
