"""Neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from countrypanel.llm import neighbours


def brute(ids, x, queries, k=20):
    out = {}
    for q in queries:
        score = (x * x[ids.index(q)]).sum(1)
        order = sorted((i for i in range(len(ids)) if ids[i] != q), key=lambda i: (-score[i], ids[i]))[:k]
        out[q] = [(ids[i], score[i]) for i in order]
    return out


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    x[500:900] = x[500]
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(x)]
    odd = [(3000, None, 0.0), (3020, [0.0] * 16, 0.0), (3040, [float("nan")] * 16, 0.0), (3060, [None] * 16, 0.0), (3080, [1.0], 0.0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score double")
    found = {}
    for r in neighbours.search(frame, "vec_id % 20 = 0").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    true = brute(list(range(3000)), x, range(0, 3000, 20))
    assert found.keys() == true.keys()
    hits = 0
    for q, rows in found.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 21)) and q not in [r[1] for r in rows]
        assert all(s == pytest.approx(float(x[q] @ x[i])) for _, i, s in rows)
        hits += len({r[1] for r in rows} & {i for i, _ in true[q]})
    assert hits >= 0.9 * 20 * len(true)
    assert all(rows == sorted(rows, key=lambda r: (-r[2], r[1])) for rows in found.values())


def test_small_groups_far_apart_get_full_answers(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SAMPLE", 5)
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(200, 8)), 5, axis=0)
    x = x / np.linalg.norm(x, axis=1)[:, None] + 1e-4 * rng.normal(size=x.shape)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(frame, "vec_id % 20 = 0").collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    true = brute(list(range(1000)), x, range(0, 1000, 20))
    assert all(len(found.get(q, ())) == 20 for q in true)
    assert sum(len(found[q] & {i for i, _ in rows}) for q, rows in true.items()) >= 0.9 * 20 * len(true)


def test_few_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (20, [2.0, 1.0])], "vec_id long, embedding array<float>")
    rows = neighbours.search(frame, "vec_id % 20 = 0").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 20, 2.0), (0, 2, 1, 0.5), (20, 1, 0, 2.0), (20, 2, 1, 2.0)]
    assert neighbours.search(frame.limit(0), "true").count() == 0
