"""Corpus operators on small, made-up rows, compared with plain computations.

All texts are invented for these tests, the personal data and credentials included.
"""

import os
import random
import zlib

import numpy as np
import pytest

from cadence.llm.decontamination import find_leaks, without_leaks
from cadence.llm.licenses import find_licenses, license_texts
from cadence.llm.near_duplicates import near_duplicates, without_near_duplicates
from cadence.llm.personal_data import find_personal_data
from cadence.llm.quality import assess, of_good_quality
from cadence.llm.subwords import encode_documents
from cadence.llm.token_files import Decoder, code_lengths, code_words, pack, read_token_file, write_token_file
from cadence.llm.url_filters import RULES, judge_urls

SCHEMA = "doc_id long, text string, source string, utf8 string, removed long, `group` long"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, item = prose(1, 200), prose(9, 30)
    words = base.split()
    texts = [base, base, " ".join(words[:100] + ["changed"] + words[101:]), prose(2, 120) + "\n" + " ".join(words[20:90]),
             prose(3, 60) + " " + item + " " + prose(4, 60), None, "", " \t\n", "short text",
             prose(5, 30) + "\nReleased under the MIT License.", "x" * 100_000, "mail a.b@c.example.org or +1 (017) 555-7713 now, 10.0.0.1 and 999.1.1.1"]
    rows = [(i, t, "h", "u", 1, 2) for i, t in enumerate(texts)] + [(None, prose(6, 40), None, None, None, None), (3, texts[3], "h", "u", 1, 2)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(spark, docs, empty):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(spark, docs).collect()}
    assert {(0, 0, True), (1, 0, False), (2, 0, False), (3, 3, True), (5, 5, True), (None, None, True)} <= got
    assert near_duplicates(spark, empty).count() == 0
    left = without_near_duplicates(spark, docs)
    assert left.columns == docs.columns and left.count() == docs.count() - 2


def test_quality(spark, docs, empty):
    got = {r.doc.doc_id: r.quality for r in assess(spark, docs, ["doc_id"]).collect()}
    assert (got[0].n_words, got[0].n_repeat_words, got[0].kept) == (200, 0, True)
    assert got[5].n_words == 0 and not got[5].kept
    assert of_good_quality(spark, docs).columns == docs.columns and of_good_quality(spark, empty).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_large_group_of_near_copies(spark):
    """Invented words; every copy has its own few changes, and many pairs lie close to the limit."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(10 ** 6)}" for _ in range(300)]
    texts = []
    for _ in range(250):
        words = list(base)
        for _ in range(draw.randrange(1, 14)):
            words[draw.randrange(300)] = f"x{draw.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.doc_id for r in rows if r.component_id != group[r.doc_id]] == []
    assert 1 < len(set(group)) < 200


def test_leaks(spark, docs, empty):
    items = spark.createDataFrame([(7, prose(9, 30)), (8, prose(10, 30)), (None, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(spark, docs, items).collect()] == [(4, 7)]
    assert without_leaks(spark, docs, items).count() == docs.count() - 1
    assert find_leaks(spark, empty, items).count() == 0 and find_leaks(spark, docs, items.limit(0)).count() == 0


def test_question_without_its_answer(spark):
    question, answer = prose(21, 12), prose(22, 40)
    items = spark.createDataFrame([(1, f"{question}? {answer}."), (2, f"{prose(23, 12)}? {prose(24, 40)}.")], "item_id long, text string")
    texts = [f"{prose(25, 90)} {question} {prose(26, 90)}", f"{prose(27, 90)} {answer} {prose(28, 90)}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(spark, rows, items).collect()] == [(0, 1)]


def test_short_question_needs_its_answer(spark):
    question, answer = prose(61, 6), prose(62, 10)
    items = spark.createDataFrame([(1, f"{question}? {answer}."), (2, f"{prose(63, 6)}? {prose(64, 10)}.")], "item_id long, text string")
    parts = ["", " ".join(answer.split()[:4]), answer]
    rows = spark.createDataFrame([(i, f"{prose(65, 90)} {question} {part} {prose(66, 90)}") for i, part in enumerate(parts)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(spark, rows, items).collect()] == [(2, 1)]


def test_licenses(docs, empty):
    assert [(r.doc_id, r.license, r.first_line) for r in find_licenses(docs).collect()] == [(9, "MIT", 1)]
    assert find_licenses(empty).count() == 0


def test_license_texts_and_notices_in_longer_lines(spark):
    gpl = """This program is free software; you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation; either version 2 of the License, or
        (at your option) any later version."""
    warranty = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU General Public License for more details."""
    known = license_texts()
    texts = [f"{prose(30, 50)}\n\n{text}\n{prose(31, 50)}" for _, text in known]
    texts += ["This project is licensed under the MIT License - see the LICENSE file for details", f"{prose(32, 20)}\n\n{gpl}\n\n{warranty}\n\n{prose(33, 20)}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.license) for r in find_licenses(rows).orderBy("doc_id").collect()]
    assert got == list(enumerate([name for name, _ in known] + ["MIT", "GPL-2.0"]))


def test_personal_data(spark, docs, empty):
    got = {r.doc_id: r for r in find_personal_data(spark, docs).collect()}
    assert got[11].checked == "email:5:22,ip:49:57,phone:26:43" and got[0].checked == ""
    assert find_personal_data(spark, empty).count() == 0


def test_rare_credentials_among_many_numbers(spark):
    # the tokens are made up for this test
    r = random.Random(8)
    texts = [f"token = {r.getrandbits(96):024x}" for _ in range(20)] + [f"order {r.randrange(10**8, 10**9)} shipped" for _ in range(20_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id for x in find_personal_data(spark, rows).where("spans like '%other:%'").collect()}
    assert got == set(range(20))


def test_urls(spark):
    urls = ["http://A.net/x", "https://example.net/en/1", "http://m.example.com/de/", "http://net", None, "nothing"]
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    got = {r.url: (r.host, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got == {urls[0]: ("a.net", "net/", "block"), urls[1]: ("example.net", "example.net/en/", "allow"),
                   urls[2]: ("m.example.com", "example.com/de/", "block"), urls[3]: ("net", None, "allow"),
                   None: ("", None, "allow"), "nothing": ("", None, "allow")}


def test_code_round_trip():
    r = np.random.default_rng(1)
    counts = r.zipf(1.3, 3000) % 100_000
    lengths = code_lengths(counts)
    assert (2.0 ** -lengths[lengths > 0]).sum() == 1
    ids = [r.choice(np.flatnonzero(counts), n).astype(np.uint32) for n in (1, 256, 257, 5000)]
    for own, payload, offsets in zip(ids, *pack(ids, lengths, code_words(lengths))):
        sizes = np.full(len(offsets), 256)
        sizes[-1] = len(own) - 256 * (len(offsets) - 1)
        assert (Decoder(lengths).decode(payload, offsets, sizes) == own).all()


def test_token_file(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_file(spark, docs.where("doc_id <> 3"), f"{scratch}/tokens", path)
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in read_token_file(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_subwords_equal_the_library(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in encode_documents(spark, docs, path).collect():
        assert row.restored and row.piece_ids == library.encode(row.text or "")
