"""Licence scans: identifier tags and notice phrases, found in one pass over each whole text.

An Aho-Corasick automaton finds the phrases in the text's words, and the identifier tags. A tag's
licence expression is read by a shunting-yard parser that evaluates ``AND``, ``OR`` and ``WITH``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.text import slices

#: Phrases whose places are counted, and the label of each.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: More notice phrases; they add labels but are not counted as places.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
#: Licence families by the start of an identifier in a tag.
FAMILIES = ("agpl", "lgpl", "gpl", "apache", "mit", "bsd", "mpl", "epl", "cc-by-nc", "cc-by-sa", "cc-by-nd", "cc-by", "cc0", "isc", "unlicense")
TAG = "spdx license identifier"

_SEPARATORS = bytes(b for b in range(0x80) if not chr(b).isalnum())
_TO_WORDS = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)
_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_EXPRESSION = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def evaluate(expression: str) -> tuple[frozenset[str], frozenset[str]]:
    """The licences that bind under every choice of an expression, and those under some choice.

    ``AND`` binds to both sides, ``OR`` leaves the choice of one, and ``WITH`` ties an exception to
    the licence before it. Reading stops where the expression ends or breaks; what was complete
    until then counts. Nothing readable gives two empty sets.
    """
    values: list[tuple[frozenset[str], frozenset[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        op, (always, some), (left_always, left_some) = waiting.pop(), values.pop(), values.pop()
        if op == "or":
            values.append((left_always & always, left_some | some))
        elif op == "and":
            values.append((left_always | always, left_some | some))
        else:
            exception = "+".join(sorted(some))
            values.append(tuple(frozenset(f"{x} with {exception}" for x in side) for side in (left_always, left_some)))

    operand_next = True
    for token in _EXPRESSION.findall(expression):
        word = token.lower()
        if operand_next and word == "(":
            waiting.append("(")
        elif operand_next and word not in _BINDS and word != ")":
            values.append((frozenset([word]),) * 2)
            operand_next = False
        elif not operand_next and word in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while operand_next and waiting:  # what waits for an operand that never came
        operand_next = waiting.pop() == "("
    waiting = [w for w in waiting if w != "("]
    while waiting:
        apply()
    return values[-1] if values else (frozenset(), frozenset())


def family(identifier: str) -> str | None:
    """The licence family of an identifier such as ``GPL-3.0-only``; None if it has no known one."""
    return next((f for f in FAMILIES if identifier.startswith(f)), None)


class Scanner:
    """Finds notices and tags in one text after another; ``notices`` are the counted phrases."""

    def __init__(self, notices: dict[str, str] = NOTICES, more: dict[str, str] = MORE_NOTICES) -> None:
        import ahocorasick

        self.find = ahocorasick.Automaton()
        for phrase in {**more, **notices, TAG: ""}:
            label = notices.get(phrase) or more.get(phrase, "")
            self.find.add_word(f" {phrase} ", (f" {phrase} ", label, phrase in notices))
        self.find.make_automaton()

    def scan(self, text: str | None) -> dict:
        """All results for one text; positions count words from 0."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
        line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} " if words else ""
        base: set[str] = set()
        labels: set[str] = set()
        starts: list[int] = []
        tagged = False
        for end, (phrase, label, counted) in self.find.iter(line):
            if counted:
                starts.append(end - len(phrase) + 1)
                base.add(label)
            tagged |= not label
            labels.add(label)
        expressions = [e.strip() for e in _TAG_LINE.findall(text)] if tagged else []
        for expression in expressions:
            labels.update(filter(None, map(family, evaluate(expression)[1])))
        labels.discard("")
        kinds = len(labels - base)
        return {
            "n_words": len(words),
            "n_base": len(starts),
            "first_word": line.count(" ", 0, min(starts)) if starts else None,
            "last_word": line.count(" ", 0, max(starts)) if starts else None,
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)),
            "expressions": expressions,
            "score": 1.0 if expressions and labels else 1.0 - 0.5 ** (len(starts) + kinds),
        }


SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "expressions array<string>, score double"
)


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    notices: dict[str, str] = NOTICES, more: dict[str, str] = MORE_NOTICES,
) -> DataFrame:
    """Scan every text for licences: one row per input row, with counts, positions, labels and tags.

    Words are runs of ASCII digits and letters and of all characters above ASCII; A-Z count as
    a-z. ``n_base`` counts all places of the phrases in ``notices``, overlapping ones too.
    ``score`` is the confidence that the text states a licence: 1 with a readable identifier tag,
    0 without any find. Null and empty texts have no words, empty labels and score 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, more)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(pa.string()), pa.float64()]
        for batch in slices(batches):
            found = [scanner.scan(t) for t in batch.column(1).to_pylist()]
            names = list(found[0]) if found else []
            columns = [pa.array([f[n] for f in found], t) for n, t in zip(names, types)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])

    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}")
    return out.withColumnRenamed("id", id_col)
