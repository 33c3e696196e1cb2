"""Licence phrases against a plain word scan, and expressions by hand."""

from __future__ import annotations

import re

import pytest

from countrypanel.llm import licences


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in licences.BASE_PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_places_equal_a_plain_scan(spark):
    texts = [None, "", "MIT License", "mit-license MIT  license mit licenses", "cc by cc by-nc 4.0", "é mit license é",
             "émit license", "x\x00apache\nlicense.", "word " * 3000 + "GNU General Public License", "cc cc by by"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for row in licences.licence_notices(docs, ["doc_id", "labels"]).collect():
        got = row["licence"]
        assert (got.n_words, got.n_base, got.first_word, got.last_word, got.base_labels) == plain(texts[row["doc_id"]])
        assert row["labels"] == "x" and 0 <= got.score <= 1
    assert licences.licence_notices(docs.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize("expression, labels, freedom", [
    ("mit", {"mit"}, 1.0),
    ("mit or gpl-3.0-only", {"mit", "gpl"}, 1.0),
    ("mit and gpl-3.0-only", {"mit", "gpl"}, 0.3),
    ("mit or apache-2.0 and gpl-2.0-or-later with classpath-exception-2.0", {"mit", "apache", "gpl"}, 1.0),
    ("(mit or apache-2.0) and gpl-2.0-only */", {"mit", "apache", "gpl"}, 0.3),
    ("licenseref-own", set(), 0.0),
])
def test_expressions(expression, labels, freedom):
    assert licences.evaluate(expression) == (labels, freedom)


def test_expression_without_operand_has_no_value():
    assert licences.evaluate("mit and") is None and licences.evaluate("") is None


def test_tag_adds_labels():
    text = b"# SPDX-License-Identifier: MIT OR GPL-2.0-only\ncode"
    assert licences.scan(text, licences.automaton())[5:7] == ("gpl,mit", 1.0)


@pytest.mark.parametrize("text, labels, score", [
    ("Creative Commons Attribution-NonCommercial 4.0", "non-commercial", 0.1),
    ("Creative Commons Attribution-ShareAlike 4.0", "share-alike", 0.5),
    ("Creative Commons Attribution 4.0", "cc-by", 1.0),
    ("https://creativecommons.org/licenses/by-nc/4.0/", "non-commercial", 0.1),
    ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "non-commercial,share-alike", 0.1),
    ("under CC BY-SA 3.0", "cc-by,share-alike", 0.5),
    ("BSD 3-Clause License", "bsd", 1.0),
    ("Apache 2.0", "apache", 1.0),
    ("GPLv3", "gpl", 0.3),
    ("LGPL v3", "lgpl", 0.6),
    ("Creative Commons Attribution. Creative Commons Attribution-NoDerivs", "cc-by,no-derivatives", 0.1),
    ("no licence", "", 0.0),
])
def test_names_of_licences(text, labels, score):
    assert licences.scan(text.encode(), licences.automaton())[5:7] == (labels, score)
