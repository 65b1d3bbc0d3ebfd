"""Merging into a table kept in parts, and adding documents to a stored hash index."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sonicframe.plans import lsh
from sonicframe.sources import merged_table, tables

SCHEMA = "k bigint, v string"


def _files(location):
    return {os.path.join(d, f) for d, _, names in os.walk(location + "/data") for f in names if f.endswith(".parquet")}


def _newest(stored, new):
    return stored.join(new.select("k"), "k", "left_anti").unionByName(new)


def test_merges_rewrite_only_the_parts_they_touch(spark, tmp_store):
    part = F.floor(F.col("k") / 10)

    def merge(*rows):
        return merged_table.merge(spark.createDataFrame(rows, SCHEMA), tmp_store, part, SCHEMA, _newest)

    assert merged_table.read(spark, tmp_store, SCHEMA).count() == 0
    assert merge((1, "a"), (12, "b"), (25, "c"), (-3, "d")) == [-1, 0, 1, 2]
    earlier, files = merged_table.read(spark, tmp_store, SCHEMA), _files(tmp_store)
    assert merge((12, "B"), (13, "e")) == [1] and merge() == []
    assert len(_files(tmp_store) - files) == 1
    assert sorted(map(tuple, merged_table.read(spark, tmp_store, SCHEMA).collect())) == [(-3, "d"), (1, "a"), (12, "B"), (13, "e"), (25, "c")]
    assert earlier.where("k = 12").first()["v"] == "b"  # a reader keeps what it began with
    assert merged_table.merge(spark.createDataFrame([(5, "x")], SCHEMA), tmp_store, part, SCHEMA) == [0]
    assert [tuple(r) for r in merged_table.read(spark, tmp_store, SCHEMA).collect()] == [(5, "x")]


def test_a_stopped_merge_changes_nothing(spark, tmp_store, monkeypatch):
    part = F.col("k") % 3
    merged_table.merge(spark.range(9).select(F.col("id").alias("k"), F.lit("old").alias("v")), tmp_store, part, SCHEMA)

    def stop(*_):
        raise OSError("stopped for the test")

    new = spark.createDataFrame([(4, "new")], SCHEMA)
    with monkeypatch.context() as m:
        m.setattr(tables, "write_table", stop)
        with pytest.raises(OSError):
            merged_table.merge(new, tmp_store, part, SCHEMA, _newest)
    assert merged_table.read(spark, tmp_store, SCHEMA).where("v = 'new'").count() == 0
    merged_table.merge(new, tmp_store, part, SCHEMA, _newest)
    assert merged_table.read(spark, tmp_store, SCHEMA).where("v = 'new'").count() == 1


def test_adding_documents_twice_changes_no_bucket(spark, sf0001, tmp_store):
    first = {(r["file"], r["hash_table"]): r for r in lsh.lsh_index_incremental(spark, sf0001, tmp_store).collect()}
    buckets = {(r["file"], r["hash_table"]): r["bucket"] for r in lsh.load_hash_index(spark, tmp_store)[3].collect()}
    assert buckets == {key: r["bucket"] for key, r in first.items()}
    assert {r["status"] for r in first.values()} == {"added", "rehashed", "kept"}
    again = lsh.lsh_index_incremental(spark, sf0001, tmp_store).collect()
    assert not any(r["changed"] for r in again) and {(r["file"], r["hash_table"]): r["bucket"] for r in again} == buckets
    # documents of the index itself move nothing, and later searches use what was added
    assert not lsh.add_documents(spark, tables.read_table(spark, sf0001, "feature_docs_added"), tmp_store).where("changed").count()
    assert lsh.lsh_candidate_knn(spark, sf0001, location=tmp_store).select("file").distinct().count() == len({f for f, _ in first})
