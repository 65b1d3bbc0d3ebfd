"""Every pipeline stage on small tables with nulls, repeated rows and no rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from sonicframe.session import ship_package
from sonicframe.sources.tables import table_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)
SHARED = "this notice stands at the end of several documents in the table"
TOXIC = range(0, 200, 8)


def _texts() -> dict[int, str | None]:
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "amber", "north", "quiet") for b in range(60)]
    # As in real text, some words of each document occur nowhere else.
    own = {i: [f"{rng.choice('bdfgkmp')}{rng.choice('aeiou')}{rng.getrandbits(40):x}" for _ in range(5)] for i in range(200)}
    texts = {i: " ".join(rng.choices(words, k=50) + own[i]) + (" dimwitted oaf" if i in TOXIC else "") for i in range(200)}
    near = texts[1].split()
    return {**texts, 201: texts[3] + "\n" + SHARED, 202: texts[5][:100] + "\n" + SHARED, 203: " ".join([*near[:-1], "changed"]), 204: None, 205: "", 206: SHARED}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    ship_package(spark)
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 5 else None, "web" if i % 3 else None, len(t or "")) for i, t in _texts().items()]
    rows += [rows[7], rows[7], (None, "a text of a row without an id", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(table_path(folder, "documents"))
    labels = [(i, 1, int(i in TOXIC)) for i in (*range(200), 201, 202)] + [(None, None, None), (1, 1, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(table_path(folder, "labels"))
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(table_path(tables, "documents"))


def _ids(df) -> list[int]:
    return sorted(r["doc_id"] for r in df.select("doc_id").where("doc_id is not null").collect())


def test_toxic_documents_go_and_all_others_stay(spark, docs, tables):
    out = STAGES["toxicity"](spark, docs, tables)
    assert out.columns == docs.columns
    assert _ids(out) == [i for i in _ids(docs) if i not in TOXIC]
    assert out.where("doc_id is null").count() == 1


def test_repeated_lines_go_and_lengths_follow(spark, docs, tables):
    out = STAGES["line dedup"](spark, docs, tables)
    assert out.columns == docs.columns
    texts = {r["doc_id"]: r for r in out.collect()}
    assert [texts[i]["text"] for i in (201, 204, 205)] == [SHARED, None, ""]
    assert texts[202]["text"] == _texts()[5][:100] and texts[202]["n_chars"] == 100
    assert 203 not in texts and 206 not in texts  # nothing is left of them
    assert texts[1]["text"] == _texts()[1]


def test_one_document_of_each_group_stays(spark, docs, tables):
    out = STAGES["near dedup"](spark, docs, tables)
    assert out.columns == docs.columns
    assert _ids(out) == [i for i in range(207) if i not in (200, 201, 203)]
    assert out.where("doc_id is null").count() == 1


def test_mixing_keeps_whole_rows(spark, docs, tables):
    out = STAGES["mixing"](spark, docs, tables)
    assert out.columns == docs.columns
    assert 0 < out.count() <= docs.count() and out.exceptAll(docs).isEmpty()


def test_encoded_documents_can_be_read_again(spark, docs, tables):
    out = STAGES["encoding"](spark, docs, tables)
    assert _ids(out) == _ids(docs)
    assert out.where("doc_id < 200 and size(ids) = 0").isEmpty()


@pytest.mark.parametrize("stage", STAGES)
def test_no_documents_give_no_documents(spark, docs, tables, stage):
    assert STAGES[stage](spark, docs.limit(0), tables).isEmpty()
