"""Quality measures against plain Python counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from countrypanel.llm.quality import judge


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, dup = Counter(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += lines[line] > 0
            lines[line] += 1
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, dup, len(inside), failed


def test_measures_equal_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\n ", "é" * 9, "a b c a b c", " lead\ttail \x0b x ", "line\nline\n line\nline", "# * | <a>"]
    texts += ["".join(rng.choice(["a", "b", "cé", "d"]) + rng.choice(" \n\t  ") for _ in range(rng.randint(1, 200)))
              for _ in range(60)]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (49, 50, 5000)] * 2
    rows = judge(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), ["id"]).collect()
    for row in rows:
        q = row["quality"]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == plain(
            texts[row["id"]]), texts[row["id"]]
    kept = {r["id"] for r in rows if r["quality"].kept}
    assert {i for i, t in enumerate(texts) if t and t.startswith("w0") and t != texts[-6]} - {len(texts) - 3} <= kept


def test_repeated_passage_is_rejected(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rest = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(1, f"{rest} {passage} {passage}", "x")], "id long, text string, kept string")
    row = judge(frame, ["id", "kept"]).first()
    assert row["kept"] == "x" and not row["quality"].base_failed and not row["quality"].kept


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "id long, text string"), ["id"]).count() == 0
