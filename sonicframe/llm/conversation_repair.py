"""Repair the turn structure of conversations at the least cost, by weighted interval parsing.

A well-formed conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn: role initials ``(s?(ua)+)?``. Turns may be kept (0), given another role (2), deleted (3), or inserted
without text (2); keeping or renaming a truncated turn adds 1; blank and repeated turns have to go. Each edit
is written as its initial, K, R, D or I; of equally cheap repairs the one whose edits come first in ASCII order
is taken.

The grammar is in Chomsky normal form. A symbol (p, q) stands for turns that lead from place p of the
pattern to place q, and every rule has the form (p, q) -> (p, r) (r, q). A cell holds the cheapest
(cost, edits) of each symbol over one span of turns. Cells of single turns are closed under insertion,
and longer spans are combined bottom-up, by span length. Since every span can be derived at every split,
one split per span is enough: n turns take n combinations, not n^3.

That also lets a conversation be cut anywhere. Turns are sorted over the whole table by range, so a
conversation with any share of all turns lies on many tasks. Each task combines spans of up to
``SPAN`` turns, and only their cells come together for the whole conversation.

Defined cases: null conversation ids form one conversation; null roles and texts count as one space. Turns
are taken by ``turn``, nulls first, then by role and text. An empty role, or one with another initial than
s, u and a, can't be kept. Repeated rows are duplicates. An empty table gives empty results. Other columns
don't matter.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.session import scratch_location
from sonicframe.sources.tables import persist_and_reload

#: Turns of one conversation that are combined in one go.
SPAN = 4096
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
VISIBLE = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"
FAULTS = ("blank", "duplicate", "truncated")

#: Places of the pattern: at the start, behind the system turn, behind a user turn, behind a pair.
START, SYSTEM, USER, PAIR = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIR, "u"): USER, (USER, "a"): PAIR}

Cell = dict[tuple[int, int], tuple[int, str]]


def _best(options) -> Cell:
    cell: Cell = {}
    for symbol, value in options:
        if symbol not in cell or value < cell[symbol]:
            cell[symbol] = value
    return cell


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two adjoining spans, by all rules (p, q) -> (p, r) (r, q)."""
    return _best(
        ((p, q), (cost + more, edits + rest))
        for (p, r), (cost, edits) in left.items() for (at, q), (more, rest) in right.items() if at == r
    )


@cache
def insertions() -> tuple:
    """Inserted turns alone: from every place to every place that they can reach."""
    one = _best(((p, q), (INSERT, "I")) for (p, role), q in STEPS.items() if role != "s")
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    while (longer := _best([*cell.items(), *combine(cell, one).items()])) != cell:
        cell = longer
    return tuple(cell.items())


@cache
def turn_cell(kind: str) -> tuple:
    """The cell of one turn, with any insertions before it. ``kind``: its role's initial (capital:
    truncated), or ``-`` for a turn that has to go."""
    options = [((p, p), (DELETE, "D")) for p in range(4)]
    if kind != "-":
        extra = TRUNCATED if kind.isupper() else 0
        for (p, role), q in STEPS.items():
            if role == kind.lower():
                options.append(((p, q), (extra, "K")))
            if role != "s":
                options.append(((p, q), (RENAME + extra, "R")))
    return tuple(combine(dict(insertions()), _best(options)).items())


def merge(cells: list[Cell]) -> Cell:
    """The cell of several adjoining spans: pairs of spans first, then pairs of pairs."""
    while len(cells) > 1:
        pairs = [combine(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0]


def cheapest(cells: list[Cell]) -> tuple[int, str]:
    """Cost and edits of the best repair of a whole conversation, given the cells of its spans in order."""
    closed = combine(merge(cells), dict(insertions()))
    return min(closed[START, q] for q in (START, PAIR) if (START, q) in closed)


def repaired(edits: str, spans: list[dict]) -> Iterator[tuple[int, str | None]]:
    """The turns that ``edits`` leave: (place of a turn that stays, or -1 for a new one; its new role, if any)."""
    turns = ((span["start"] + i, kind) for span in spans for i, kind in enumerate(span["kinds"]))
    at = START
    for edit in edits:
        place, kind = (-1, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        initial = kind.lower() if edit == "K" else "a" if at == USER else "u"
        at = STEPS[at, initial]
        yield place, None if edit == "K" else {"a": "assistant", "u": "user"}[initial]


class Repair(NamedTuple):
    """``summary``: one row per conversation; ``turns``: its repaired turns (conv_id, seq, role, text), ``seq`` from 0."""

    summary: DataFrame
    turns: DataFrame


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns, numbered in the order of the whole table. Equal rows may fall on several tasks."""
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        (F.monotonically_increasing_id() % 1024).alias("spread"),
    )
    keys = ["conv_id", "turn", "role", "text", "spread"]
    same = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "conv_id", "turn", "role", "text", same.alias("same"), F.monotonically_increasing_id().alias("place")
    )


def _with_faults(rows: DataFrame) -> DataFrame:
    """Every turn with its first fault: blank, duplicate or truncated."""
    first = rows.groupBy("conv_id", "same").agg(F.min("place").alias("first"))
    r, f = rows.alias("r"), first.alias("f")
    known = r.join(f, F.col("r.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("r.same") == F.col("f.same"))).select("r.*", "first")
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(SENTENCE_END), "truncated")
    )
    return known.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of every conversation in ``turns`` (conv_id, turn, role, text) and repair it.

    The summary has conv_id, gaps (turn numbers missing between the smallest and the largest), the numbers of
    blank, duplicate and truncated turns and of adjoining turns whose roles may not follow each other
    (illegal), and the cost and the edits (audit) of the repair.
    """
    spark = turns.sparkSession
    rows = persist_and_reload(_in_order(turns), scratch_location(spark, "turns-in-order"))
    marked = _with_faults(rows)

    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    spans = marked.groupBy("conv_id", F.floor(F.col("place") / SPAN).alias("span")).agg(
        F.array_sort(F.collect_list(F.struct("place", kind.alias("kind"), initial.alias("initial")))).alias("t"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in FAULTS),
    ).select(
        "conv_id", *FAULTS, F.col("t")[0]["place"].alias("start"),
        F.array_join("t.kind", "").alias("kinds"), F.array_join("t.initial", "").alias("initials"),
    )
    parts = spans.mapInArrow(_parse, f"{spans.schema.simpleString()[7:-1].replace(':', ' ')}, cell string")
    together = parts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in FAULTS),
        F.array_sort(F.collect_list(F.struct("start", "kinds", "initials", "cell"))).alias("spans"),
    )
    schema = f"conv_id bigint, {', '.join(f'{name} bigint' for name in FAULTS)}, illegal bigint, cost bigint, audit string, spans array<struct<start: bigint, kinds: string>>"
    solved = persist_and_reload(together.mapInArrow(_solve, schema), scratch_location(spark, "repairs"))

    numbered = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    s, n = solved.alias("s"), numbered.alias("n")
    summary = s.join(n, F.col("s.conv_id").eqNullSafe(F.col("n.conv_id"))).select("s.conv_id", "gaps", *FAULTS, "illegal", "cost", "audit")

    # new turns get keys of their own, so that they don't meet in one task
    left = solved.select("conv_id", "audit", "spans").mapInArrow(_apply, "conv_id bigint, seq bigint, place bigint, new_role string")
    texts = rows.select("place", "role", "text")
    kept = left.join(texts, "place", "left").select(
        "conv_id", "seq", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repair(summary, kept)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [json.dumps([[*symbol, *value] for symbol, value in merge([dict(turn_cell(k)) for k in kinds.as_py()]).items()]) for kinds in batch["kinds"]]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.string())], [*batch.schema.names, "cell"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            spans = row.pop("spans")
            cells = [{(p, q): (cost, edits) for p, q, cost, edits in json.loads(span.pop("cell"))} for span in spans]
            initials = "".join(span.pop("initials") for span in spans)
            cost, audit = cheapest(cells)
            illegal = len(initials) - 1 - sum(initials.count(pair) for pair in ("su", "ua", "au"))
            out.append(row | {"illegal": illegal, "cost": cost, "audit": audit, "spans": spans})
        kinds = {"audit": pa.string(), "spans": pa.list_(pa.struct([("start", pa.int64()), ("kinds", pa.string())]))}
        names = ["conv_id", *FAULTS, "illegal", "cost", "audit", "spans"]
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([(name, kinds.get(name, pa.int64())) for name in names]))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("seq", pa.int64()), ("place", pa.int64()), ("new_role", pa.string())])

    def turns() -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                for seq, (place, role) in enumerate(repaired(row["audit"], row["spans"])):
                    yield row["conv_id"], seq, place if place >= 0 else -1 - seq, role

    for some in batched(turns(), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of every conversation's ``role:text`` lines, in order of ``seq``.

    Turns are read in order, one batch at a time, so a conversation of any length fits.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))))

        def digests() -> Iterator[tuple]:
            for conv, own in groupby(lines, itemgetter(0)):
                found = hashlib.sha256()
                for i, (_, role, text) in enumerate(own):
                    found.update(("\n" * (i > 0) + f"{role}:{text}").encode())
                yield conv, found.hexdigest()

        for some in batched(digests(), 10_000):
            convs, found = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(found, pa.string())], ["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "seq")
    return ordered.mapInArrow(digest, "conv_id bigint, sha256 string")
