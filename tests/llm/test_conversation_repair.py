"""Repairs of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from heapq import heappop, heappush

import pytest

from sonicframe.llm import conversation_repair
from sonicframe.session import ship_package

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, cost string, start string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("pair", "u"): "u", ("u", "a"): "pair"}


def _conversations():
    rng = random.Random(7)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv, turn if rng.random() < 0.9 else None, role, rng.choice(["Yes.", "no", "  ", None, f"Turn {turn}!", f"cut {turn}", "Why? \n"])))
    rows += [(None, 1, "user", "Hello."), (None, 4, "assistant", "Hi."), rows[0], rows[0]]
    return rows


def _order(row):
    turn, role, text = row
    return turn is not None, turn or 0, role.encode(), text.encode()


def _expected(turns):
    """Cheapest first over (turns read, place in the pattern), with edits in ASCII order."""
    turns = sorted(turns, key=_order)
    seen, faults = set(), []
    for _, role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    numbers = {t for t, _, _ in turns if t is not None}
    counts = [max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated"))]
    counts.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, at, out = heappop(heap)
        if (i, at) in done:
            continue
        done.add((i, at))
        if i == len(turns) and at in ("", "pair"):
            return *counts, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()
        options = [("I", 2, name[0], f"{name}:", i) for name in ("user", "assistant")]
        if i < len(turns):
            heappush(heap, (cost + 3, edits + "D", i + 1, at, out))
            if faults[i] not in ("blank", "duplicate"):
                _, role, text = turns[i]
                extra = faults[i] == "truncated"
                options.append(("K", extra, role[:1], f"{role}:{text}", i + 1))
                options += [("R", 2 + extra, name[0], f"{name}:{text}", i + 1) for name in ("user", "assistant")]
        for edit, more, initial, line, after in options:
            if (at, initial) in NEXT:
                heappush(heap, (cost + more, edits + edit, after, NEXT[at, initial], (*out, line)))


@pytest.mark.parametrize("span", [4096, 2], ids=["whole conversations", "spans of two turns"])
def test_repairs_match_search_over_all_edits(spark, monkeypatch, span):
    ship_package(spark)
    monkeypatch.setattr(conversation_repair, "SPAN", span)
    rows = _conversations()
    repair = conversation_repair.repair_conversations(spark.createDataFrame([(*r, "p", "c", "s") for r in rows], SCHEMA).repartition(5))
    digests = {r["conv_id"]: r["sha256"] for r in conversation_repair.conversation_digests(repair.turns).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn, " " if role is None else role, " " if text is None else text))
    empty = hashlib.sha256(b"").hexdigest()
    found = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], empty)) for r in repair.summary.collect()}
    assert found == {conv: _expected(own) for conv, own in turns.items()}


def test_no_conversations(spark):
    repair = conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.summary.count() == 0 and conversation_repair.conversation_digests(repair.turns).count() == 0
