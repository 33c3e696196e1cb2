"""Licence scan: Aho-Corasick finds licence phrases and identifier tags; tagged expressions are parsed and evaluated."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import LOWER_ASCII, table, with_measures

# Phrases whose every place is counted, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notice phrases, which add labels only. Inside a longer one a phrase says nothing of its own.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "apache 2 0": "apache",
    "isc license": "isc",
    "eclipse public license": "epl",
    "cc0": "public-domain",
    "public domain": "public-domain",
    "all rights reserved": "proprietary",
    "permission is hereby granted free of charge": "mit",
}
# Short names that stand before a version, as in GPLv3 and GPL v3.
VERSIONED = {"gpl": ("2", "3"), "lgpl": ("2", "3"), "agpl": ("3",)}
# Names of Creative Commons licences, and the conditions that may follow them.
ATTRIBUTION = ("cc by", "creative commons attribution", "creativecommons org licenses by")
CONDITIONS = {
    "non-commercial": ("nc", "noncommercial", "non commercial"),
    "share-alike": ("sa", "sharealike", "share alike"),
    "no-derivatives": ("nd", "noderivatives", "noderivs", "no derivatives"),
}
TAG = "spdx license identifier"
# How freely a text under the label may be used, from 0 (not) to 1 (freely, at most with attribution).
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "public-domain": 1.0, "cc-by": 1.0,
    "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "share-alike": 0.5, "gpl": 0.3, "agpl": 0.2,
    "no-derivatives": 0.1, "non-commercial": 0.1, "proprietary": 0.0,
}
# Labels of identifiers by their first part; longer ones first where one begins another.
IDENTIFIERS = {
    "apache-": "apache", "mit": "mit", "bsd-": "bsd", "0bsd": "bsd", "isc": "isc", "mpl-": "mpl", "epl-": "epl",
    "agpl-": "agpl", "lgpl-": "lgpl", "gpl-": "gpl", "cc0-": "public-domain", "unlicense": "public-domain",
    "cc-by-nc": "non-commercial", "cc-by-nd": "no-derivatives", "cc-by-sa": "share-alike", "cc-by-": "cc-by",
}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
NO_WORD = bytes(32 if b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F else b for b in LOWER_ASCII)
EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
FIELDS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
          "expressions array<string>")


def identifier_label(identifier: str) -> str | None:
    return next((label for start, label in IDENTIFIERS.items() if identifier.startswith(start)), None)


def postfix(expression: str) -> list[str]:
    """Shunting-yard: the operands and operators of an and/or/with expression in the order of evaluation.

    Reading ends where the expression does, so a comment's end or further prose after it is left out.
    """
    out, held, operand = [], [], True
    for token in TOKEN.findall(expression):
        if token in PRECEDENCE and not operand:
            while held and held[-1] != "(" and PRECEDENCE[held[-1]] >= PRECEDENCE[token]:
                out.append(held.pop())
            held.append(token)
            operand = True
        elif token == "(" and operand:
            held.append(token)
        elif token == ")" and not operand and "(" in held:
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
        elif operand and token not in PRECEDENCE and token != ")":
            out.append(token)
            operand = False
        else:
            break
    while held:
        if (last := held.pop()) != "(":
            out.append(last)
    return out


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels that an expression names and the freedom it grants: the better side of ``or``, the worse of ``and``.

    ``with`` adds an exception to a licence and takes nothing from it. Unknown identifiers grant nothing. An
    expression that lacks an operand has no value.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if token in PRECEDENCE:
            if len(stack) < 2:
                return None
            (right, b), (left, a) = stack.pop(), stack.pop()
            stack.append((left, a) if token == "with" else (left | right, max(a, b) if token == "or" else min(a, b)))
        else:
            label = identifier_label(token)
            stack.append(({label} - {None}, FREEDOM.get(label, 0.0)))
    return stack[0] if len(stack) == 1 else None


def phrase_labels() -> dict[str, tuple[str, ...]]:
    """Every phrase that is looked for, in lower-case words, with its labels."""
    labels = {phrase: (label,) for phrase, label in NOTICE_PHRASES.items()}
    for name, versions in VERSIONED.items():
        labels |= {f"{name}{mark}{v}": (name,) for v in versions for mark in ("v", " v")}
    for name in ATTRIBUTION:
        labels[name] = ("cc-by",)
        for first, forms in CONDITIONS.items():
            labels |= {f"{name} {form}": (first,) for form in forms}
        for second in ("share-alike", "no-derivatives"):
            labels |= {f"{name} {a} {b}": ("non-commercial", second) for a in CONDITIONS["non-commercial"] for b in CONDITIONS[second]}
    return labels | {phrase: (label,) for phrase, label in BASE_PHRASES.items()}


def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase, labels in {**phrase_labels(), TAG: ()}.items():
        found.add_word(f" {phrase} ", (phrase, labels))
    found.make_automaton()
    return found


def scan(text: bytes, phrases) -> tuple:
    words = text.translate(NO_WORD).split()
    # each byte as one character: phrases are ASCII, and places need no decoding
    line = b" " + b" ".join(words) + b" " if words else b""
    line = line.decode("latin-1")
    starts, tagged, at, spaces = [], False, 0, 0
    base: set[str] = set()
    notices: list[tuple[int, int, tuple[str, ...]]] = []
    for end, (phrase, named) in phrases.iter(line):
        if phrase == TAG:
            tagged = True
            continue
        start = end - len(phrase)
        # of phrases with one end the longest comes first
        if not (notices and notices[-1][1] == end):
            while notices and notices[-1][0] >= start:
                notices.pop()
            notices.append((start, end, named))
        if phrase in BASE_PHRASES:
            # matches come by their ends, so the words before them are counted once
            spaces, at = spaces + line.count(" ", at, end), end
            starts.append(spaces - 1 - phrase.count(" "))
            base.update(named)
    meant = {label for _, _, named in notices for label in named}
    labels, freedom, expressions = base | meant, [FREEDOM[label] for label in meant], []
    if tagged:
        for written in EXPRESSION.findall(text.translate(LOWER_ASCII)):
            written = written.decode("utf-8", "replace").strip()
            if (value := evaluate(written)) is not None:
                expressions.append(written)
                labels |= value[0]
                freedom.append(value[1])
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), min(freedom, default=0.0), expressions)


def measure(texts: pa.Array) -> list:
    phrases = automaton()
    return [list(x) for x in zip(*(scan(t.as_buffer().to_pybytes(), phrases) for t in texts))]


def licence_notices(docs: DataFrame, carry: list[str], text: str = "text", name: str = "licence") -> DataFrame:
    """The ``carry`` columns and a struct: words, places and labels of licence phrases, tagged expressions, score.

    The score is the freedom that all notices of the text grant together, 0 without any. A null text is empty: no
    words, no labels, null places. Equal texts get equal results; an empty table stays empty.
    """
    return with_measures(docs, text, carry, FIELDS, measure, name)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the main phrases."""
    return licence_notices(table(spark, data_dir, "documents"), ["doc_id"]).select("doc_id", "licence.*")
