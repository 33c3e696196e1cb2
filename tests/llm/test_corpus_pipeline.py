"""The stages over small tables, with odd rows and planted cases."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline


def prose(rng, sentences):
    return " ".join(" ".join(f"w{rng.randrange(10 ** 5)}" for _ in range(rng.randint(6, 14))).capitalize() + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def docs(spark):
    # made-up prose with exact and near copies, a shared passage, a repeating text and odd rows
    rng = random.Random(8)
    texts = [prose(rng, 20) for _ in range(30)]
    passage = prose(rng, 8)
    texts += [texts[0], texts[1].upper().replace(" ", "  "), f"{texts[2]}\n{passage}", f"{passage}\n{prose(rng, 20)}", "same words here. " * 60, None, ""]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, "x") for i, t in enumerate(texts)] + [(None, prose(rng, 20), "en", "s1", 3, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")


def test_each_stage(spark, docs, tmp_path):
    ids = {r["doc_id"] for r in docs.collect()}
    gone = [{34, 35, 36}, {30, 31}, set()]
    now = docs
    for k, (_, stage) in enumerate(pipeline.STAGES[:3]):
        stage(spark, now, "").write.parquet(f"{tmp_path}/{k}")
        now = spark.read.parquet(f"{tmp_path}/{k}")
        ids -= gone[k]
        assert now.columns == docs.columns and {r["doc_id"] for r in now.collect()} == ids
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = {r["doc_id"]: r for r in now.collect()}
    assert rows[33]["text"] == text[33].split("\n")[1] and rows[33]["n_chars"] == len(rows[33]["text"])
    assert rows[32]["text"] == text[32].split("\n")[1]
    assert all(rows[i]["text"] == text[i] for i in range(30))
    mixed = pipeline.mix_sources(spark, now, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
    packed = pipeline.pack_sequences(spark, mixed, "")
    assert packed.agg({"length": "sum"}).first()[0] > 0


def test_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_rows_that_share_an_id(spark):
    # made-up prose: an exact repeated row, and a text of its own under the id of a copy
    rng = random.Random(9)
    one, other, third = (prose(rng, 20) for _ in range(3))
    rows = [(1, one, "a"), (1, one, "a"), (2, one, "a"), (2, other, "a"), (3, third, "a"), (None, third, "a"), (4, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    left = [tuple(r) for r in pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    # the other text's group has its own smallest id, 2
    assert sorted(left, key=str) == sorted({*rows} - {(2, one, "a")}, key=str)


def test_texts_of_their_own_under_one_id(spark):
    rng = random.Random(10)
    one, other, third = (prose(rng, 20) for _ in range(3))
    rows = [(1, one), (1, other), (2, third), (2, third), (3, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == sorted([(1, one), (1, other), (2, third)])
