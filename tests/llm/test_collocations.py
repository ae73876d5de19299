"""Phrase mining on made-up texts, compared with a plain count of every phrase."""

import random
import re
from collections import Counter

from cadence.llm.collocations import find_collocations, phrase_counts, score, top_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain_version(rows, min_count, top):
    counts = {}
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < min_count:
                continue
            if any(len(q) > len(p) and c >= min_count and p in (q[:2], q[1:]) and 100 * c >= 50 * a for q, c in f.items()):
                continue
            s, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases(spark):
    r = random.Random(11)
    words = ["a", "b", "C", "é", "É", "of", "the", "\x00", " x", "😀", "rare"]
    texts = ["".join(r.choice(words[:r.randint(2, 11)]) + r.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ? "]) for _ in range(r.randrange(60)))
             for _ in range(150)]
    rows = [(i, t, r.choice(["en", "en", "en", "de", None, "und"]), "p", 1) for i, t in enumerate(texts)]
    rows += [(None, None, "en", None, None), (1, "", "xx", None, None), (2, " . ", "yy", None, None), rows[3], rows[3], (5, "w" * 3_000_000 + " a b" * 700_000, "long", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    wanted = plain_version(rows, 10, 30)
    # a small budget extends common first words, and common pairs, by the next word
    for group_suffixes in (500_000, 200, 5):
        got = top_phrases(find_collocations(spark, docs, group_suffixes=group_suffixes), 30).collect()
        assert sorted(map(tuple, got)) == wanted
    assert find_collocations(spark, docs.limit(0)).count() == 0
    assert phrase_counts(spark, docs.where("doc_id is null"))[0].count() == 0


def test_score_of_large_counts(spark):
    a, left, right = 10**15 + 1, 10**15 + 7, 10**15 + 9
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(score(row.a, row.l, row.r)).first()[0] == 10**6 * a * a // (left * right)
