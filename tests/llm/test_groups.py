"""Groups of alike bucket mates against all pairs, on made-up numbers."""

import random

import numpy as np
import pytest

from cadence.llm import groups
from cadence.llm.tables import Workspace


@pytest.mark.parametrize("part", [1000, 7])
def test_no_link_between_bucket_mates_is_lost(spark, monkeypatch, part):
    """Most members are alike only to one other, which no choice of a few centres finds."""
    monkeypatch.setattr(groups, "PART", part)
    draw = random.Random(2)
    values = {i: draw.randrange(3000) for i in range(200)}
    buckets = spark.createDataFrame([(band, band * 10 + i % (band + 1), i) for i in values for band in range(3)], "band int, key long, id long")
    items = spark.createDataFrame([(i, 1, str(v)) for i, v in values.items()], "id long, size int, content string")

    def alike(a, b):
        return np.abs(np.array(a.to_pylist(), int) - np.array(b.to_pylist(), int)) <= 3

    wanted = {i: i for i in values}
    for i in values:
        for j in range(i):
            if abs(values[i] - values[j]) <= 3 and wanted[i] != wanted[j]:
                low, high = sorted((wanted[i], wanted[j]))
                wanted = {k: low if g == high else g for k, g in wanted.items()}
    found = {r.id: r.group for r in groups.group_by_buckets(Workspace(spark, "groups"), buckets, items, alike, 0.5, 1).collect()}
    assert {i: found.get(i, i) for i in values} == wanted
