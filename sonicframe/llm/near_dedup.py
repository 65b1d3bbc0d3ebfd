"""Near-duplicate documents: MinHash candidates, links confirmed on full shingle sets, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.links import bucket_members, candidate_filter, link_groups
from sonicframe.llm.minhash import SET_SCHEMA, MinHash, set_batch
from sonicframe.llm.text import shingle_set, slices
from sonicframe.session import scratch_location, short_lived_shuffles
from sonicframe.sources.tables import persist_and_reload

#: At a similarity of 0.75, two sets miss each other in all 48 bands once in 400,000 pairs.
MINHASH = MinHash(bands=48, rows=5)


def _signatures(rows: DataFrame, shingle_words: int) -> DataFrame:
    """(id, n_shingles, f1, f2, keys): f1 and f2 together name the set; an empty set has no keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, shingle_words) for t in batch.column(1).to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            for i, k in zip(full, MINHASH.keys(MINHASH.minima_of([sets[i] for i in full]))):
                keys[i] = k
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([int(np.bitwise_xor.reduce(s).view(np.int64)) for s in sets], pa.int64()),
                 pa.array([int(np.add.reduce(s).view(np.int64)) for s in sets], pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "f1", "f2", "keys"],
            )

    return rows.mapInArrow(run, "id bigint, n_shingles bigint, f1 bigint, f2 bigint, keys array<bigint>")


def _sets(rows: DataFrame, shingle_words: int, wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(id, content, sketch columns) for the rows whose id passes ``wanted``: the text and its set's sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(wanted(batch.column(0).fill_null(0).to_numpy())))
            texts = batch.column(1).to_pylist()
            sets = [shingle_set(t, shingle_words) for t in texts]
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                yield set_batch(batch.column(0).take(pa.array(full)), [texts[i] for i in full], [sets[i] for i in full])

    return rows.mapInArrow(run, SET_SCHEMA)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Group near-duplicate documents: (id, n_shingles, component_id, kept), one row per input row.

    Documents are linked when the Jaccard similarity of their sets of word shingles is at least
    ``percent`` / 100; A-Z count as a-z. ``component_id`` is the smallest id reachable by links, and
    the document that has it is kept. Shorter texts have their whole word sequence as one shingle.
    Texts without words (null and empty ones too) have an empty set and no links. Rows that repeat
    an id are one document, which takes the smallest component of its texts. A null id has no links: its component is null
    and the row is kept. Ids must be integers; other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with short_lived_shuffles(spark):
        signed = persist_and_reload(_signatures(rows, shingle_words), scratch_location(spark, "near-signatures"))
        # Equal sets are one item, named by the smallest id, so exact copies never meet in a bucket.
        filled = signed.where("id is not null and n_shingles > 0")
        items = filled.groupBy("n_shingles", "f1", "f2").agg(F.min("id").alias("id"))
        first = filled.join(items.select("id", "n_shingles", "f1", "f2"), ["id", "n_shingles", "f1", "f2"])
        members = bucket_members(first.select(F.explode("keys").alias("key"), "id"), "near-buckets")
        candidates = members.select("id").distinct()
        sets = _sets(rows, shingle_words, candidate_filter(candidates)).join(candidates, "id", "left_semi")
        groups = link_groups(members, persist_and_reload(sets, scratch_location(spark, "near-sets")), percent, partial(shingle_set, size=shingle_words))
    same_set = filled.select("id", "n_shingles", "f1", "f2").join(
        items.withColumnRenamed("id", "first_id"), ["n_shingles", "f1", "f2"]
    )
    by_id = same_set.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    by_id = by_id.groupBy("id").agg(F.min(F.coalesce("component", "first_id")).alias("component"))
    out = signed.select("id", "n_shingles").join(by_id, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one per group and with all columns; rows that repeat an id are one document."""
    verdict = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(id_col).distinct()
    known = docs.where(F.col(id_col).isNotNull()).join(verdict, id_col, "left_anti").dropDuplicates([id_col])
    return known.select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
