"""Fill-in-the-middle texts and source mixes, compared with plain Python versions.

All texts are made up for these tests.
"""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from cadence.llm.fill_in_middle import fill_in_middle, restore
from cadence.llm.source_mix import mix, mixed_documents, source_targets, text_quality

SCHEMA = "doc_id long, text string, source string, `size` long, form string, epoch long"


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    r = random.Random(3)
    pieces = ["word", " ", "\n", "é", "😀", "<", "<P", "S>", ">", "M", "$1", "\\", " ", "\r", "{2}", "0"]
    texts = ["".join(r.choices(pieces, k=r.randrange(40))) for _ in range(300)]
    texts += [None, "", "a<M>b", "<P>", "ab, " * 200_000, "x" * 300_000, "😀" * 100_000]
    rows = [(i, t, "s", 1, "f", 2) for i, t in enumerate(texts)] + [(None, "no id", None, None, None, None), (3, texts[3], "s", 1, "f", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = fill_in_middle(docs, docs.columns).withColumn("restored", restore(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(got) == len(rows) and {g.fim.form for g in got} == {"plain", "psm", "spm"}
    for g in got:
        assert tuple(g.fim) == plain_version(g.doc.doc_id, g.doc.text) and g.restored == (g.doc.text or "")
    assert fill_in_middle(docs.limit(0), ["doc_id"]).count() == 0


def shared(sizes, weights):
    """Targets by sharing again and again what the full sources can't take."""
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 3.0 * sizes[s] if s in full else w * left / open_weight for s, w in weights.items()}
        above = {s for s in weights if targets[s] > 3 * sizes[s] and s not in full}
        if not above:
            return targets
        full |= above


def test_source_targets(spark):
    r = random.Random(4)
    for _ in range(5):
        sizes = {f"s{i}": int(10 ** r.uniform(0, 6)) for i in range(12)} | {"none": 0}
        weights = {s: r.choice((1, 2, 5, 100)) for s in sizes}
        rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight int")
        got = {x.source: x.target for x in source_targets(rows).collect()}
        assert got == pytest.approx(shared(sizes, weights))
    unweighted = spark.createDataFrame([("a", 5, None), ("b", 5, 1)], "source string, source_size long, weight int")
    assert {x.source: x.target for x in source_targets(unweighted).collect()} == {"a": 0.0, "b": 10.0}


@pytest.fixture(scope="module")
def documents(spark):
    r = random.Random(5)
    rows = [(i, " ".join(["w"] * int(2 ** r.uniform(0, 9)) + ["#"] * r.choice((0, 0, 5))), r.choice(["a", "a", "a", "b", "c", None]), 1, "f", 2) for i in range(3000)]
    rows += [(3000, None, "a", 1, "f", 2), (3001, "", "empty", 1, "f", 2), (None, "no id", "b", None, None, None), rows[7], rows[7]]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([("a", 1), ("b", 5), ("c", 2), (None, 2), ("empty", 1)], "source string, weight int")


def test_mix_takes_the_smallest_keys(spark, documents):
    docs, weights = documents
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(1), "doc_id"), 11) + 0.5) / 2.0 ** 53
    known = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit("[^ ]+")), F.lit(0)).alias("size"),
                        (-F.log(uniform) / text_quality(F.col("text"))).alias("key")).collect()
    sizes = {s: sum(k["size"] for k in known if k.source == s) for s in ("a", "b", "c", None, "empty")}
    targets = shared(sizes, {"a": 1, "b": 5, "c": 2, None: 2, "empty": 1})
    wanted = []
    for s, target in targets.items():
        epochs = math.floor(target / sizes[s]) if sizes[s] else 0
        rest, before = target - epochs * sizes[s], 0
        for k in sorted((k for k in known if k.source == s), key=lambda k: (k.key, k.doc_id or -1, k["size"])):
            if k["size"]:
                wanted.append((k.doc_id or -1, k["size"], epochs + (before + k["size"] / 2 <= rest)))
            before += k["size"]
    got = mix(spark, docs, weights, ["doc_id"]).collect()
    assert len(got) == len(known)
    assert sorted((g.doc.doc_id or -1, g["size"], g.copies) for g in got if g["size"]) == sorted(wanted)


def test_mixed_documents(spark, documents):
    docs, weights = documents
    out = mixed_documents(spark, docs, weights)
    assert out.columns == [*docs.columns, "epoch_"]
    taken = mix(spark, docs, weights, ["doc_id"]).agg(F.sum("copies")).first()[0]
    assert out.count() == taken and out.where("source = 'b'").agg(F.max("epoch_")).first()[0] == 3
    assert mix(spark, docs.limit(0), weights, ["doc_id"]).count() == 0
    assert mix(spark, docs, weights.limit(0), ["doc_id"]).agg(F.sum("copies")).first()[0] == 0
