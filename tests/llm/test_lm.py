"""Base scores against plain counts, and the model's fit on texts it has not seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from countrypanel.llm import lm


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def check(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    rng = random.Random(1)
    # two made-up languages: words of one end in a and follow each other
    vocabulary = [[f"{''.join(rng.choice('bcdfg') for _ in range(3))}{end}" for _ in range(60)] for end in "ao"]
    texts = [None, "", "É é unseen", " X  x\t"]
    texts += [" ".join(rng.choices(vocabulary[i % 2], range(1, 61), k=rng.randint(5, 80))) for i in range(300)]
    docs = spark.createDataFrame([(i, t, i % 10 == 2) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    counts = Counter(w for i, t in enumerate(texts) if i % 10 != 2 for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    rows = {r["doc_id"]: r for r in lm.score(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = split(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
    held = [r for i, r in rows.items() if i % 10 == 2]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 100
    return rows


def test_scores(spark, monkeypatch):
    joined, held = check(spark, monkeypatch, 5), check(spark, monkeypatch, 1000)
    for i, row in joined.items():
        assert row["score"] == pytest.approx(held[i]["score"], rel=1e-5)


def test_table_draws_follow_the_seating_rule():
    rng = np.random.default_rng(1)
    drawn = lm.seat(np.full(20000, 3), np.full(20000, 0.5), 0.4, lm.table_weights(0.4), rng)
    # three customers: one table (1-d)(2-d), two tables 3(1-d), three tables 1, each times the weight of its tables
    weight = np.array([0.6 * 1.6 * 0.5, 3 * 0.6 * 0.25, 0.125])
    assert np.bincount(drawn, minlength=4)[1:] / 20000 == pytest.approx(weight / weight.sum(), abs=0.02)


def test_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("a b a c d. a b", False), ("b a d. c c a", False), ("c e", True)], "text string, held_out boolean")
    model = lm.Model(docs, "held_out", "text")
    samples = range(lm.BURN_IN, lm.BURN_IN + lm.SAMPLES + 1)
    row, = model.seated(list(samples)).collect()
    words, first, second, count, known = lm.opened(row.asDict(recursive=True))
    assert count.max() > 1
    # e occurs in no training text and has the share of all unseen words
    size = len(words)
    counts = np.zeros((size, size), np.int64)
    counts[first, second] = count
    chances = model.restaurants.chances(row["block"], *np.divmod(np.arange(size * size), size), counts.ravel(), known)
    assert chances.min() > 0
    assert chances.reshape(size, size).sum(axis=1) == pytest.approx(np.ones(size))


def test_true_word_order_scores_above_a_senseless_one(spark):
    # made-up phrases; all first words end in the same letter, and so do all second words
    phrases = ["red car", "bad bar", "odd jar", "mad tar"]
    swapped = ["red bar", "bad car", "odd tar", "mad jar"]
    texts = [(i, p, False) for i, p in enumerate(phrases * 20)] + [(100 + i, p, True) for i, p in enumerate(phrases + swapped)]
    rows = {r["doc_id"]: r for r in lm.score(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).collect()}
    for i in range(4):
        assert rows[100 + i]["score"] > rows[104 + i]["score"] + 1
        assert rows[100 + i]["base_score"] == pytest.approx(rows[104]["base_score"])


def test_scores_do_not_depend_on_how_pairs_are_spread(spark, monkeypatch):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choices("abcdefgh", range(1, 9), k=40)), i % 10 == 0) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")
    one = {r["doc_id"]: r for r in lm.score(docs).collect()}
    monkeypatch.setattr(lm, "BLOCK_TOKENS", 400)
    monkeypatch.setattr(lm, "HOME_BLOCKS", 3)
    many = {r["doc_id"]: r for r in lm.score(docs).collect()}
    assert len(many) == len(texts)
    for i, row in one.items():
        assert (row["n_tokens"], row["n_known"]) == (many[i]["n_tokens"], many[i]["n_known"])
        assert many[i]["base_score"] == pytest.approx(row["base_score"])
        # the tables are drawn anew
        assert many[i]["score"] == pytest.approx(row["score"], rel=0.02)


def test_texts_are_read_only_to_learn(spark, tmp_path):
    path = str(tmp_path / "texts")
    texts = [("a", "x y x"), ("a", "y"), (None, "x y"), ("b", None)]
    spark.createDataFrame([(k, t, False) for k, t in texts], "name string, text string, held_out boolean").write.parquet(path)
    scores = lm.score(spark.read.parquet(path), key="name")
    # the blocks of pairs know their places, so no text is taken apart and shuffled again
    assert not [f for f in scores.inputFiles() if path in f]
    assert sorted((str(r["name"]), r["n_tokens"]) for r in scores.collect()) == [("None", 3), ("a", 2), ("a", 4), ("b", 1)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert lm.score(docs).count() == 0
