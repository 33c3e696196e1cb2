"""Targets against resharing by hand, and budgets against all subsets."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from countrypanel.llm import mixing


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        share = sum(weight[s] for s in names if s not in capped)
        target = {s: 3.0 * sizes[s] if s in capped else left * weight[s] / share for s in names}
        over = {s for s in names if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_subset_sum_is_the_best():
    rng = random.Random(1)
    for _ in range(50):
        lengths = np.array(rng.sample(range(1, 30), 4))
        counts = np.array([rng.randint(0, 3) for _ in lengths])
        budget = rng.randint(0, 80)
        best = max(s for c in product(*(range(n + 1) for n in counts)) if (s := int(np.dot(c, lengths))) <= budget)
        taken = mixing.fill_exactly(lengths, counts, budget)
        assert (taken <= counts).all() and int(np.dot(taken, lengths)) == best


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(None, None, None), (None, "a b", "s1")]
    for source, n in (("s0", 400), ("s1", 40), ("s2", 40), ("s3", 5), (None, 30), ("Z", 60)):
        rows += [(len(rows), " ".join(["w"] * rng.randint(0, 90)), source) for _ in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", mixing.F.lit("x"))
    first = mixing.mix(docs).collect()
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix(docs.repartition(3)).collect()))
    assert len(first) == len(rows)
    sizes, taken = {}, {}
    for r in first:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["repeats"]
        assert 0 <= r["repeats"] <= 3
    expected = plain_targets(sizes)
    for r in first:
        assert r["target"] == pytest.approx(expected[r["source"]]) and r["source_size"] == sizes[r["source"]]
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 2, source


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
