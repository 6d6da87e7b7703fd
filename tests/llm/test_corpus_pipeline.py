"""Pipeline stages on rows that share an id, made up for these tests."""

import corpus_pipeline
from skyroutes.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows_of(spark, stage, *rows):
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], SCHEMA)
    return sorted((row.doc_id, row.text) for row in stage(spark, docs, "").collect())


def test_one_row_of_each_group_stays_though_ids_repeat(spark):
    one, other = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    rows = [(3, one), (5, one), (5, other), (7, other), (7, other)]
    assert rows_of(spark, corpus_pipeline.one_of_each, *rows) == [(3, one), (5, other)]


def test_rows_with_equal_ids_keep_their_own_texts(spark):
    passage, other = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    rows = [(1, passage), (2, f"first {passage}"), (2, f"second {passage}"), (2, other)]
    assert rows_of(spark, corpus_pipeline.fresh_passages, *rows) == [(1, passage), (2, other), (2, "first "), (2, "second ")]


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    from skyroutes.llm.tokens import rank_file_encoding

    words = {"en": "the quick brown fox and the lazy dog were sleeping there", "de": "der schnelle braune Fuchs und die faule Katze schlafen"}
    rows = []
    for i in range(40):
        lang = "en" if i % 2 else "de"
        text = " ".join(f"{word}{chr(97 + (i * k) % 23)}" for k, word in enumerate(4 * words[lang].split()))
        rows.append((i, text, lang, "s", len(text)))
    passage = " ".join(f"shared{i}" for i in range(12))
    # A made-up address; one text stands in two rows, one has no letters and one is missing.
    rows += [(50, f"{words['en']} {passage}", None, "s", 1), (51, f"{passage} write to a@b.co and {words['de']}", "en", None, None),
             (52, rows[0][1], "de", "t", 1), (53, "12 34", "en", "s", 5), (54, None, "en", "s", 0), (None, "the fox without an id", "en", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ids = {row.doc_id: row.ids for row in packed}
    assert set(ids) == {None, *range(40), 50, 51} and all(row.ids[-1] == 1 for row in packed)
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        decode = rank_file_encoding(file.read()).decode
    assert decode(ids[0][:-1]) == rows[0][1] and decode(ids[51][:-1]) == f" write to [email] and {words['de']}"
    offsets = sorted((row.sequence_id, row.offset, row.length) for row in packed)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(offsets, offsets[1:])) and offsets[0][1] == 0


def test_all_of_many_words_that_disclose_an_address_are_replaced(spark):
    # Twelve made-up names beside a made-up address.
    names = " ".join(f"Quillon{chr(97 + i)}" for i in range(12))
    rows = [(i, f"text{chr(97 + i)} {names} a@b.co") for i in range(6)] + [(i, "number and others") for i in range(6, 90)]
    clean = rows_of(spark, corpus_pipeline.without_personal_data, *rows)
    assert len(clean) == 90 and not any("Quillon" in text for _, text in clean)
