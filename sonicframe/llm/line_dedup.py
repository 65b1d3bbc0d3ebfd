"""Near-duplicate lines: one line of each group of similar lines stays in the corpus.

Lines are compared by their sets of 8-byte character shingles, which fit an integer each, so
confirmed links rest on exact sets. A line of fewer bytes is one shingle, so it only equals its exact
copies. Blank lines are left alone, as they only part the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.links import bucket_members, candidate_filter, link_groups
from sonicframe.llm.minhash import SET_SCHEMA, MinHash, set_batch
from sonicframe.llm.text import LOWER_BYTES, mix, slices, unused_name
from sonicframe.session import scratch_location, short_lived_shuffles
from sonicframe.sources.tables import persist_and_reload

#: At a similarity of 0.75, two lines miss each other in all bands once in 400 pairs; at 0.85 once in 90,000.
MINHASH = MinHash(bands=16, rows=4)
WIDTH = 8


def _line_id(line: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(line, digest_size=8).digest(), "little", signed=True)


def _lines(text: str) -> list[tuple[int, bytes]]:
    """Number and lower-cased bytes of each line that isn't blank."""
    return [(n, x.encode().translate(LOWER_BYTES)) for n, x in enumerate(text.split("\n")) if x.strip()]


def _filled(line: bytes) -> bytes:
    """The line with at least one shingle; the byte that fills it up occurs in no text."""
    return line.ljust(WIDTH, b"\xff")


def _shingles(line: str) -> np.ndarray:
    """The distinct runs of 8 bytes of a lower-cased line, each as one mixed integer."""
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(_filled(line.encode()), np.uint8), WIDTH)
    return np.unique(mix(np.ascontiguousarray(windows).view(np.uint64).reshape(-1)))


def _all_shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of many lines one after another, with repeats, and how many each line has."""
    lines = [_filled(x) for x in lines]
    sizes = np.array([len(x) for x in lines])
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(lines), np.uint8), WIDTH)
    inside = np.ones(sizes.sum(), dtype=bool)
    inside[np.cumsum(sizes)[:, None] - np.arange(1, WIDTH)] = False  # these reach into the next line
    hashes = np.ascontiguousarray(windows[inside[: len(windows)]]).view(np.uint64).reshape(-1)
    return mix(hashes), sizes - WIDTH + 1


def _occurrences(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [
                (doc, n, _line_id(line))
                for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist())
                for n, line in _lines(text)
            ]
            if found:
                doc, line_no, line = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(line_no, pa.int32()), pa.array(line, pa.int64())], ["doc", "line_no", "line"]
                )

    return rows.mapInArrow(run, "doc bigint, line_no int, line bigint")


def _distinct(batch: pa.RecordBatch) -> dict[int, bytes]:
    lines = {line for text in batch.column("text").to_pylist() for _, line in _lines(text)}
    return {_line_id(line): line for line in lines}


def _banded(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if lines := _distinct(batch):
                keys = MINHASH.keys(MINHASH.minima(*_all_shingles(list(lines.values()))))
                ids = np.repeat(np.fromiter(lines, np.int64, len(lines)), MINHASH.bands)
                yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), pa.array(ids)], ["key", "id"])

    return rows.mapInArrow(run, "key bigint, id bigint")


def _sets(rows: DataFrame, wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _distinct(batch)
            ids = np.fromiter(lines, np.int64, len(lines))
            ids = ids[wanted(ids)]
            if len(ids):
                contents = [lines[i].decode() for i in ids.tolist()]
                yield set_batch(pa.array(ids), contents, [_shingles(x) for x in contents])

    return rows.mapInArrow(run, SET_SCHEMA)


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Lines to drop: (doc, lines), with ``doc`` the hash of a row's id and text and ``lines`` their numbers from 0."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.xxhash64(id_col, text).alias("doc"), F.col(id_col).alias("id"), text.alias("text"))
    with short_lived_shuffles(spark):
        members = bucket_members(_banded(rows), "line-buckets")
        candidates = members.select("id").distinct()
        sets = _sets(rows, candidate_filter(candidates)).join(candidates, "id", "left_semi").dropDuplicates(["id"])
        groups = link_groups(members, persist_and_reload(sets, scratch_location(spark, "line-sets")), percent, _shingles)
        places = persist_and_reload(_occurrences(rows), scratch_location(spark, "line-places"))
    grouped = places.join(groups.withColumnRenamed("id", "line"), "line", "left")
    grouped = grouped.join(rows.select("doc", "id").distinct(), "doc").select(
        "doc", "line_no", F.coalesce("component", "line").alias("line"), F.struct("id", "doc", "line_no").alias("place")
    )
    first = grouped.groupBy("line").agg(F.min("place").alias("first"))
    extra = grouped.join(first, "line").where("place <> first")
    return extra.groupBy("doc").agg(F.collect_set("line_no").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Remove near-duplicate lines: all rows and columns, with shorter texts and ``dropped_lines``.

    Lines that aren't blank are linked when the Jaccard similarity of their character shingles
    reaches ``percent`` / 100 (A-Z count as a-z). Of each connected group the
    line of the smallest id, then the first in its text, stays; a null id comes first.
    ``dropped_lines`` lists the removed line numbers from 0 and is empty where nothing was removed;
    such texts stay as they are, null ones too. Rows that repeat id and text lose the same lines.
    """
    extra = repeated_lines(docs, id_col, text_col, percent)
    doc, lines = (unused_name(n, docs.columns) for n in ("doc", "lines"))
    keyed = docs.withColumn(doc, F.xxhash64(id_col, F.coalesce(F.col(text_col), F.lit(""))))
    joined = keyed.join(extra.select(F.col("doc").alias(doc), F.col("lines").alias(lines)), doc, "left")
    kept = F.filter(F.split(text_col, "\n", -1), lambda _, n: ~F.array_contains(lines, n))
    names = [c for c in docs.columns if c != "dropped_lines"]
    return joined.select(
        *(F.when(F.col(lines).isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col else F.col(c) for c in names),
        F.coalesce(F.array_sort(lines), F.array().cast("array<int>")).alias("dropped_lines"),
    )
