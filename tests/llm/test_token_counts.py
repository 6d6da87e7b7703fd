"""Token counts and ids against the libraries on whole texts, made up for these tests."""

import os
import random

import pytest

from skyroutes.llm import token_counts, tokens

ALPHABET = [" ", " ", "\n", "\t", "\v", "\r", "a", "B", "é", "ß", "中", "文", "。", "，", "、", "’", "'s", "'ll", "7", "42", "!", "...",
            "😀", "　", " ", " ", "<|endoftext|>", "word", "And"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices(ALPHABET, k=pick.randrange(60))) for _ in range(2000)]
    texts += [None, "", "same", "same", "中文，" * 50_000, "a b " * 300_000]
    return spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, n_tokens string")


def test_counts_are_those_of_the_library_with_special_strings(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.n_tokens == len(plain.encode(row.text or "", add_special_tokens=False)), row.text[:80]


def test_ids_are_those_of_the_library_for_every_kind_of_space(docs):
    plain = tokens.rank_file_encoding(open(vocabulary("byte_bpe_50k.tiktoken"), "rb").read())
    for row in tokens.encode(docs, vocabulary("byte_bpe_50k.tiktoken")).collect():
        assert row.ids == plain.encode_ordinary(row.text or ""), row.text[:80]


def test_remembered_pieces_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 100_000)
    known = tokens.Remembered(lambda pieces: list(map(len, pieces)))
    for batch in range(200):
        pieces = [f"{batch}-{i}".encode() for i in range(100)] + [b"long" * 1000]
        assert known.look_up(pieces) == list(map(len, pieces))
        assert sum(map(len, known._known)) + tokens.ENTRY_BYTES * len(known._known) <= 100_000
        assert b"long" * 1000 not in known._known


def test_sizes_of_documents(spark):
    docs = spark.createDataFrame([(1, "é b"), (1, "é b"), (2, None)], "doc_id long, text string")
    path = vocabulary("byte_bpe_50k.json")
    rows = [tuple(row) for row in token_counts.document_sizes(docs, path, 1).collect()]
    assert rows == [(1, 4, 2, True), (1, 4, 2, True), (2, 0, 0, False)]
    assert token_counts.document_sizes(docs.limit(0), path, 1).count() == 0
