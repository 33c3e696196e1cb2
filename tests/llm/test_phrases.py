"""Phrases and their counts against a plain count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from countrypanel.llm import phrases
from countrypanel.llm.tokens import KeyFilter, Tokens, byte_kinds

ODD = ["", "  \t ", ".", "a", "The the. THE, the", "Ünder \x00 x\x00y z Ärger\nÄrger", "a\tb  c;d", "end.\r\nstart \x0b\x0c x", "x" * 5000]


def plain_pieces(text: str) -> list[list[str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def plain_collocations(rows, least, top, longest=3):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for words in plain_pieces(text):
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, f in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * f >= 50 * count[p[i:j]]}
        found = []
        for p, a in candidates.items():
            if p not in gone:
                score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_rows(seed: int, number: int):
    rng = random.Random(seed)
    words = ["new", "York", "city", "of", "the", "Ä", "hot", "dog", "is", "a", *(f"w{i}" for i in range(30))]
    rows = []
    for _ in range(number):
        text = "".join(rng.choice(["new york city", "hot dog", *[rng.choice(words)] * 4]) + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".\n", "!"])
                       for _ in range(rng.randrange(60)))
        rows.append((text, rng.choice(["en", "en", "en", "fr", None, ""])))
    return rows + [(None, "en"), (None, None), *((t, "en") for t in ODD), *((t, "fr") for t in ODD)]


def test_tokens_match_the_pattern():
    kinds = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
    texts = [*ODD, "x", "y", *(t or "" for t, _ in made_rows(3, 50))]
    for part in (pa.array(texts), pa.array(texts)[3:9], pa.array([], pa.string()), pa.array(["", ""])):
        found = Tokens(part, kinds)
        words = [found.distinct[c].as_py().decode() for c in found.codes]
        pieces = defaultdict(list)
        for doc, piece, word in zip(found.doc.tolist(), found.piece.tolist(), words):
            pieces[doc, piece].append(word)
        assert list(pieces.values()) == [p for t in part.to_pylist() for p in plain_pieces(t) if p]
        assert sorted({d for d, _ in pieces}) == [i for i, t in enumerate(part.to_pylist()) if any(plain_pieces(t))]


def test_index_extends_on_both_sides():
    rng = np.random.default_rng(1)
    ids = np.append(rng.integers(0, 5, 400), 0)
    index = phrases.PhraseIndex(ids, 4)
    for sides in ((True, True, True), (False, False, False), (True, False, True), (False, True, False)):
        found = index.words()
        for size, left in enumerate(sides, 2):
            found = index.extended(found, left)
            plain = Counter(tuple(w) for w in np.lib.stride_tricks.sliding_window_view(ids, size).tolist() if 0 not in w)
            assert dict(zip(map(tuple, found.words.tolist()), found.count.tolist())) == plain


def test_same_as_a_plain_count(spark):
    rows = made_rows(5, 400)
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, a int, phrase string").repartition(5)
    for least, top in ((10, 2000), (3, 7), (1, 10 ** 6)):
        out = phrases.collocations(docs, least=least, top=top)
        assert sorted(map(tuple, out.collect())) == plain_collocations(rows, least, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_key_filter_misses_none(spark):
    keys = spark.range(-5000, 5000).selectExpr("xxhash64(id) key")
    known = KeyFilter(keys, "key")
    inside = np.array([r["key"] for r in keys.collect()], np.int64).view(np.uint64)
    assert known.among(inside).all() and known.among(inside + np.uint64(1)).mean() < 0.2
    assert not KeyFilter(keys.limit(0), "key").among(inside).any()
