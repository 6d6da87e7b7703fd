"""Operators on texts against plain versions of the same rules, on small rows made up for these tests."""

import os
import random
import re

import pytest

from skyroutes.llm import languages, licenses, near_copies, packing, passages, privacy, quality, tokens

SCHEMA = "doc_id long, text string, ids string, score string"
WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS)
TEXTS = [LONG, LONG, LONG.replace("w30", "x"), LONG + " end", " ".join(reversed(WORDS)), "", None, "two words", "two words",
         "  a  b   c\n\n d's  é 中文 😀\v x ", "9" * 3000, "a.b" * 500 + "@x" + ".y" * 500, "zero\0byte " + LONG[:80]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "clash", "clash") for i, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_ids_equal_the_library_and_decode_to_the_text(docs, none, name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    encoded = tokens.encode(docs, vocabulary(name))
    for row in tokens.decode(encoded, vocabulary("byte_bpe_50k.tiktoken")).collect():
        text = row.text or ""
        assert row.ids == plain.encode(text, add_special_tokens=False).ids
        assert bytes(row.decoded) == text.encode() and row.score == "clash"
    assert tokens.encode(none, vocabulary(name)).count() == 0


def test_packed_pieces_cover_every_document_without_gaps(docs, none):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoded = tokens.encode(docs, ranks)
    packed = packing.pack(packing.cut_documents(docs, ranks, 64, end_id=1), 64, 2, ["doc_id", "start"]).toPandas()
    for row in encoded.collect():
        pieces = packed[packed.doc_id == row.doc_id].sort_values("start")
        assert sum(map(list, pieces.ids), []) == [*row.ids, 1] and set(pieces.doc_tokens) == {len(row.ids) + 1}
        assert pieces.start.tolist() == list(range(0, len(row.ids) + 1, 64))
    sums = packing.cut_documents(docs, ranks, 64, end_id=1, summary=lambda ids: int(ids.sum())).toPandas()
    assert sorted(zip(sums.doc_id, sums.start, sums.ids)) == sorted(zip(packed.doc_id, packed.start, packed.ids.map(sum)))
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
    assert packing.cut_documents(docs.where("text IS NULL OR text = ''"), ranks, 64).count() == 0
    empty = packing.cut_documents(none, ranks, 64)
    assert packing.pack(empty, 64, 1, ["doc_id"]).count() == 0


def test_near_copies_are_the_groups_of_similar_texts(docs, none):
    groups = {row.doc_id: row.component_id for row in near_copies.near_copies(docs).collect()}
    assert [groups[i] for i in range(9)] == [0, 0, 0, 0, 4, 5, 6, 7, 7]
    assert near_copies.near_copies(none).count() == 0


def test_only_texts_that_share_a_bucket_are_compared_in_buckets(spark, monkeypatch):
    given = []

    def links(entries, texts, *options, compare=near_copies._links_in_buckets):
        given.append((entries.select("doc_id").distinct().count(), texts.count()))
        return compare(entries, texts, *options)

    monkeypatch.setattr(near_copies, "_links_in_buckets", links)
    alone = [" ".join(f"{word}of{i}" for word in WORDS) for i in range(50)]
    texts = [LONG, LONG.replace("w20", "x").replace("w40", "y"), *alone]
    groups = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert all(row.doc_id == row.component_id for row in groups.collect())
    assert given == [(2, 2)]


def check_repeats(rows, found):
    """Compare the operator's rows with a search of all windows of ``rows``, pairs of id and text in order of id."""
    found = {row.doc_id: row for row in found.collect()}
    seen = set()
    for number, text in rows:
        data = (text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(50)}
        seen.update(windows)
        row = found[number]
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.ids) == (len(data), len(gone), "clash")
        assert row.n_spans == sum(i - 1 not in gone for i in gone)


@pytest.mark.parametrize("busy_strings", [1, passages.BUSY_STRINGS])
def test_repeated_passages_equal_a_search_of_all_windows(docs, none, busy_strings):
    check_repeats(list(enumerate(TEXTS)), passages.without_repeats(docs, carried=["ids"], busy_strings=busy_strings))
    assert passages.without_repeats(none).count() == 0


@pytest.mark.parametrize("busy_strings", [1, 40, passages.BUSY_STRINGS])
def test_a_phrase_in_many_surroundings(spark, monkeypatch, busy_strings):
    monkeypatch.setattr(passages, "SHELF_BYTES", 20_000)
    pick = random.Random(2)
    sides = ["".join(pick.choices("abcdefgh ", k=pick.choice([10, 60]))) for _ in range(12)]
    texts = ["".join(pick.choices("ijklmnop ", k=pick.randrange(90))) + pick.choice(sides)
             + "a phrase that stands in nearly all texts" + pick.choice(sides) + "".join(pick.choices("qrst ", k=30)) for _ in range(900)]
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, ids string")
    check_repeats(rows, passages.without_repeats(table, carried=["ids"], busy_strings=busy_strings))


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_spans_equal_the_plain_patterns(spark, docs, none):
    # Addresses and numbers below are made up for this test.
    texts = [*TEXTS, "é a@b.c_d@e.f x@y.z. +1 (555) 555-0100..", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4",
             "4111 1111 1111 1111, 4111-1111-1111-1112"]
    rows = privacy.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        got = [(privacy.KINDS[s.kind], s.start, s.end) for s in row.found]
        matches = [(kind, m) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, row.text or "")]
        assert set(got) <= {(kind, m.start(), m.end()) for kind, m in matches}
        assert [g for g in got if g[0] == "email"] == [(k, m.start(), m.end()) for k, m in matches if k == "email"]
    last = [[privacy.KINDS[s.kind] for s in row.found] for row in sorted(rows)[-3:]]
    assert last == [["email", "email", "email", "phone"], ["ip", "ip", "ip"], ["card"]]
    assert privacy.find_personal_data(none).count() == 0


def test_a_word_that_always_stands_by_an_address_discloses_it(spark):
    # A made-up name beside a made-up address.
    rows = [(i, f"text{chr(97 + i)} number Zebulon a@b.co more{chr(97 + i)}") for i in range(6)]
    rows += [(i, "number and others") for i in range(6, 90)]
    clean = privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert "Zebulon" not in clean[0].text and "[email]" in clean[0].text and clean[50].text == rows[50][1]


def test_every_word_that_discloses_an_address_is_replaced_however_many_there_are(spark):
    # Twelve made-up names beside a made-up address.
    names = " ".join(f"Zebulon{chr(97 + i)}" for i in range(12))
    rows = [(i, f"text{chr(97 + i)} {names} a@b.co") for i in range(6)] + [(i, "number and others") for i in range(6, 90)]
    clean = privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any("Zebulon" in row.text for row in clean)


def test_words_that_met_a_value_by_chance_stay(spark):
    # Made-up sentences with made-up addresses; the second stands in ten copies.
    first = "Yesterday gardeners planted seventeen magnificent rhododendrons behind the village church; write to a@b.co"
    second = "Several curious travellers admired the enormous waterfall beneath ancient mountains before leaving; c@d.co"
    rows = [(i, "number and others") for i in range(200)] + [(200, first)] + [(300 + i, second) for i in range(10)]
    clean = privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert clean[200].text == first.replace("a@b.co", "[email]")
    assert {row.text for row in clean[201:]} == {second.replace("c@d.co", "[email]")}


def test_disclosing_terms_are_replaced_wherever_they_stand(spark):
    # A made-up name, address and card number; two rows share an id, and the columns have names that the code uses too.
    rows = [(i, "number and others, born with a card") for i in range(1000)]
    rows += [(2000 + i, f"text{chr(97 + i)} Zebulon a@b.co" + " and others" * 50 + " ZEBULON") for i in range(8)]
    rows += [(3000 + i, f"Quillon, born {1980 + i}, card 4111 1111 1111 1111") for i in range(20)]
    rows += [(1001, "others and Zebulon"), (1001, "and others")]
    docs = spark.createDataFrame([(*row, "kept", 1, 2.0) for row in rows],
                                 "doc_id long, text string, `row` string, `found` int, `a.b` double")
    clean = privacy.sanitise(docs).collect()
    assert not any("zebulon" in row.text.lower() or "Quillon" in row.text for row in clean)
    assert sorted(row.text for row in clean if row.doc_id == 1001) == ["and others", "others and [term]"]
    assert {row.text for row in clean if row.doc_id == 3001} == {", born 1981, card [card]"}
    assert clean[0].asDict().keys() == set(docs.columns) and {row.row for row in clean} == {"kept"}


def test_languages_are_told_apart_and_letterless_texts_are_undetermined(spark, none):
    known = spark.createDataFrame([("the cat and the dog with them", "en"), ("der Hund und die Katze mit ihnen", "de")],
                                  "text string, lang string")
    asked = spark.createDataFrame([("the other thing",), ("die andere und der eine",), ("12 !",), (None,)], "text string")
    rows = languages.identify(asked, languages.learn_profiles(known)).collect()
    assert [row.lang_pred for row in rows] == ["en", "de", "und", "und"]
    assert all(0 <= row.score <= 1 for row in rows)
    assert languages.learn_profiles(none.selectExpr("text", "ids AS lang")) == {}


def test_license_notices_are_found_inside_texts(spark, none):
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    texts = [(1, f"{LONG} released under the MIT license. {LONG}"), (2, LONG), (3, None), (4, licenses.NOTICES[3][1])]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string"), notices).collect()
    assert sorted((row.doc_id, row.license) for row in found) == [(1, "MIT"), (4, "GPL-3.0-only")]
    assert licenses.find_licenses(none, notices).count() == 0


def test_licenses_with_similar_notices_are_told_apart(spark):
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    start = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    second = "the following disclaimer in the documentation and/or other materials provided with the distribution. "
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission. ")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    either = "BSD-2-Clause OR BSD-3-Clause"
    cases = [(start + second + end, {either, "BSD-2-Clause"}), (start + second + third + end, {either, "BSD-3-Clause"}),
             (header.format("General Public License", "3"), {"GPL-3.0-or-later"}),
             (header.format("General Public License", "2"), {"GPL-2.0-or-later"}),
             (header.format("Lesser General Public License", "2.1"), {"LGPL-2.1-or-later"}),
             (header.format("Affero General Public License", "3"), {"AGPL-3.0-or-later"}),
             ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
             ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
              "granted, provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"})]
    docs = spark.createDataFrame([(i, f"{LONG} {text} {LONG}") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = licenses.find_licenses(docs, notices).collect()
    assert [{row.license for row in found if row.doc_id == i} for i in range(len(cases))] == [names for _, names in cases]


def test_any_part_of_a_license_text_is_found(spark, none):
    texts = {row.license: row.text.split() for row in licenses.whole_texts(spark).collect()}
    rows, wanted = [], {}
    for i, (name, words) in enumerate(sorted(texts.items())):
        middle = words[len(words) // 4:-len(words) // 4]
        rows += [(i, f"{LONG} {' '.join(middle)} {LONG}"), (100 + i, " ".join(w for n, w in enumerate(words) if n % 40))]
        wanted[i] = wanted[100 + i] = name
    gpl = " ".join(texts["GPL-2.0-only"])
    rows += [(200, LONG * 50), (201, None), (202, ""), (203, "the terms and conditions of this License"), (204, gpl), (204, gpl),
             (205, gpl + " " + " ".join(texts["Apache-2.0"])), (None, gpl)]
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], "doc_id long, text string, license string, window string")
    found = {}
    for row in licenses.find_license_texts(docs, licenses.whole_texts(spark)).collect():
        assert row.containment >= 0.8 and row.windows > 0
        found.setdefault(row.doc_id, set()).add(row.license)
    assert {i: names for i, names in found.items() if i is not None and i < 200 and wanted[i] not in names} == {}
    assert set(wanted) <= set(found) and found[204] == found[None] == {"GPL-2.0-only"}
    assert found[205] == {"GPL-2.0-only", "Apache-2.0"} and not {200, 201, 202, 203} & set(found)
    assert sum(len(names) for i, names in found.items() if i in wanted) <= len(wanted) + 4
    assert licenses.find_license_texts(none, licenses.whole_texts(spark)).count() == 0


def test_quality_follows_the_text_and_empty_texts_follow_their_section(spark):
    good, bad = "Some plain words in a sentence, and more.", "a### b$$$ c%%% d&&& e***"
    rows = [(i, good if i % 4 else bad, "s", "x") for i in range(40)] + [(40, None, None, "x"), (41, "", "s", "x")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(20)], "doc_id long, good int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, section string")
    rated = {r.doc_id: r for r in quality.document_quality(docs, labels, "site", "section", "good").collect()}
    assert len(rated) == 42 and all((rated[i].quality > 0.5) == (i % 4 > 0) for i in range(40))
    assert rated[41].quality == rated[41].section_quality
