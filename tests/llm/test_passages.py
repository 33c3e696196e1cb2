"""Repeated passages against a plain search, and texts that must stay."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from countrypanel.llm import passages


def test_words_of_slices():
    texts = pa.array([f"Ä{i} ß B{i}" for i in range(50)], pa.large_string())
    whole = passages.Marked(texts)
    for start in (1, 7, 49):
        part = passages.Marked(texts[start:])
        assert part.words.tolist() == whole.words[3 * start:].tolist() and part.doc.tolist() == [i for i in range(50 - start) for _ in range(3)]


def test_least_places():
    rng = np.random.default_rng(1)
    for size in (26, 27, 60, 500):
        values = rng.integers(0, 2 ** 63, size).astype(np.uint64) * np.uint64(2)
        plain = np.lib.stride_tricks.sliding_window_view(values, 26).argmin(1) + np.arange(size - 25)
        assert passages.least_places(values, 26).tolist() == plain.tolist()


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n)).capitalize() + "."


def test_sentences_join_to_the_text():
    for text in ("", "a", "A b. C d!\n\nE 3.14 f?\" g", "\n\n x. ", "Ü. “Q.” r\ns"):
        assert "".join(passages.sentences(text)) == text


def test_only_later_copies_of_a_passage_go(spark):
    rng = random.Random(1)
    own = {i: [sentence(rng, 9) for _ in range(8)] for i in range(6)}
    passage = " ".join(sentence(rng, n) for n in (12, 10, 14, 9, 11))
    short = "Read more here."
    texts = {i: " ".join([short, *s[:4], *([passage] if i in (1, 3, 4) else []), *s[4:]]) for i, s in own.items()}
    rows = [(i, t, "x") for i, t in texts.items()] + [(10, None, "x"), (11, "", "x"), (None, texts[1], "x"), (12, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    out = {(r["doc_id"]): r for r in passages.without_repeats(docs).collect()}
    assert len(out) == len(rows) and all(r["key"] == "x" for r in out.values())
    for i, text in texts.items():
        assert out[i]["text"] == (text.replace(passage + " ", "") if i in (3, 4) else text)
    assert out[10]["text"] is None and out[11]["text"] == "" and out[None]["text"] == texts[1] and out[12]["text"] == ""
    assert passages.without_repeats(docs.limit(0)).count() == 0


def test_repeat_within_a_text(spark):
    rng = random.Random(2)
    block = " ".join(sentence(rng, 12) for _ in range(3))
    docs = spark.createDataFrame([(1, f"{block} {block}")], "doc_id long, text string")
    assert passages.without_repeats(docs).first()["text"] == block


def test_one_long_sentence_is_a_passage(spark):
    rng = random.Random(3)
    shared, short = sentence(rng, 55), sentence(rng, 15)
    texts = [" ".join([sentence(rng, 12), short, sentence(rng, 12), shared, sentence(rng, 12)]) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in passages.without_repeats(docs).collect()}
    assert out == {0: texts[0], 1: texts[1].replace(shared + " ", ""), 2: texts[2].replace(shared + " ", "")}


def test_passages_within_sentences(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    # two sentences of 26 words, one piece without a sentence end, a long passage, and one that is too short to go
    shared = [f"{words(26)}. {words(26)}", words(51), f"{words(30)}. {words(90)}! {words(40)}", f"{words(20)}. {words(20)}"]
    texts, left = [], []
    for i in range(12):
        before, after = f"{words(30)}. {words(7)}", f"{words(8)}. {words(30)}."
        texts.append(f"{before} {shared[i % 4]} {after}")
        left.append(texts[i] if i < 4 or i % 4 == 3 else f"{before} {after}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r for r in passages.without_repeats(docs).collect()}
    assert [out[i]["text"] for i in range(12)] == left
    assert [out[i]["removed_sentences"] > 0 for i in range(12)] == [a != b for a, b in zip(texts, left)]


def test_words_repeated_over_and_over(spark):
    docs = spark.createDataFrame([(1, "a b " * 500)], "doc_id long, text string")
    assert passages.without_repeats(docs).first()["text"].startswith("a b")


def test_different_texts_under_one_id_stay(spark):
    rng = random.Random(5)
    passage = " ".join(sentence(rng, 15) for _ in range(4))
    own = [" ".join(sentence(rng, 12) for _ in range(6)) for _ in range(3)]
    # the second row of id 7 shares its id, not its text, with one that repeats an earlier passage
    rows = [(1, f"{passage} {own[0]}", 0, "x"), (7, f"{passage} {own[1]}", 1, "x"), (7, own[2], 2, "x"), (7, own[2], 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, asked int, content string")
    out = {r["asked"]: r["text"] for r in passages.without_repeats(docs).collect()}
    assert out == {0: rows[0][1], 1: own[1], 2: own[2], 3: own[2]}


def plain_sentence_cuts(texts):
    """Words in runs of two or more sentences, 20 words or more, that stood earlier; by comparing all runs."""
    seen, gone = {}, {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        parts = [p.lower().split() for p in passages.sentences(text)]
        for first in range(len(parts)):
            end = next((e for e in range(first + 2, len(parts) + 1) if sum(map(len, parts[first:e])) >= 20), None)
            if end and seen.setdefault(" ".join(sum(parts[first:end], [])), (i, first)) != (i, first):
                gone[i] |= set(range(sum(map(len, parts[:first])), sum(map(len, parts[:end]))))
    return gone


def test_sentence_spans_as_by_comparing_all(spark):
    rng = random.Random(6)
    pool = [sentence(rng, rng.choice([8, 11, 14])) for _ in range(12)]
    texts = [" ".join(rng.choice(pool) if rng.random() < 0.6 else sentence(rng, 10) for _ in range(7)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {i: set() for i in range(len(texts))}
    for r in passages.repeated_spans(docs).where("number > 0").collect():
        found[r["key"]] |= set(range(r["at"], r["at"] + r["number"]))
    assert found == plain_sentence_cuts(texts) and any(found.values())
