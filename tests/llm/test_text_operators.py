"""Text operators on small built rows: nulls, empty texts, ties, repeated rows and clashing columns.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sonicframe.llm import (
    exact_dedup, fingerprints, licenses, line_dedup, links, mixing, near_dedup, piece_codec, token_counts, token_files, toxicity,
)
from sonicframe.llm.components import connected_components
from sonicframe.llm.minhash import SET_SCHEMA, set_batch
from sonicframe.llm.text import mix
from sonicframe.session import ship_package

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, key string, kept string, tokens string"


def _words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("stone river cloud amber north quiet paper violet seven lantern harbor maple".split()) + str(rng.randrange(40)) for _ in range(n)]


def _texts() -> list[str | None]:
    rng = random.Random(3)
    base = _words(rng, 90)
    near = base[:40] + ["changed"] + base[41:]
    odd = ["", "   ", "\n\t", "one", "One", "two words", " lead  and   gaps \n\n end ", "é ñ ü ß 漢字 🙂", "x" * 3000, "a\0b", "İ ẞ", "<|endoftext|> as text"]
    return [" ".join(base), " ".join(near), " ".join(base).upper(), None, *odd, *(" ".join(_words(rng, rng.randrange(3, 120))) for _ in range(25)), " ".join(_words(rng, 9000))]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    rows = [(i, t, "en" if i % 3 else None, "big" if i % 2 else f"s{i % 5}", "i", "k", "?", "t") for i, t in enumerate(_texts())]
    rows += [rows[0], (None, "a row without id", None, None, None, None, None, None), (3, "id three again", "de", "big", "", "", "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str) -> bytes:
    return text.encode().translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _key(value):
    return (value is not None, value or 0)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.substring(F.sha2(c, 256), 1, 1)], ids=["sha256", "clashing"])
def test_exact_duplicates_match_brute_force(spark, docs, rows, tmp_store, digest):
    docs.write.parquet(tmp_store + "/docs")
    out = exact_dedup.exact_duplicates(spark, tmp_store + "/docs", digest=digest).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[_lower(t)].append(i)
    want = sorted(((i, max(groups[_lower(t)], key=_key), len(groups[_lower(t)])) for i, t in rows), key=str)
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in out), key=str) == want
    assert sum(r["kept"] for r in out) == len(groups)


def test_exact_duplicates_take_in_only_new_files(spark, docs, tmp_store):
    docs.limit(5).write.parquet(tmp_store + "/docs")
    exact_dedup.update_seen(spark, tmp_store + "/docs", tmp_store + "/store").count()
    docs.write.mode("append").parquet(tmp_store + "/docs")
    seen = exact_dedup.update_seen(spark, tmp_store + "/docs", tmp_store + "/store")
    assert seen.agg(F.sum("n")).first()[0] == docs.count() + 5


def test_near_duplicates_match_brute_force(docs, rows, empty):
    out = {(r["doc_id"], r["n_shingles"]): r for r in near_dedup.near_duplicates(docs).collect()}

    def shingles(text):
        w = _lower(text).split()
        return frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()

    assert all((i, len(shingles(t))) in out for i, t in rows)
    assert {i for (i, _), r in out.items() if r["component_id"] == 0} == {0, 1, 2}
    assert all(r["kept"] == (i is None or r["component_id"] == i) for (i, _), r in out.items())
    assert near_dedup.near_duplicates(empty).count() == 0
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id in (0, 1, 2)").count() == 1


def test_variants_of_one_set_are_linked_only_when_alike(spark, docs, monkeypatch):
    """Many variants of one set share a bucket; only the exact search after the centres' rounds runs."""
    rng = random.Random(5)
    sets = []
    for k in range(120):
        sets.append([x for x in range(60) if rng.random() > 0.04] + [1000 + 100 * (k // 3) + x for x in range(rng.randrange(10, 20))])
    contents = [" ".join(map(str, s)) for s in sets]

    def items_of(content):
        return np.unique(mix(np.array(content.split(), dtype=np.uint64)))

    batch = set_batch(pa.array(range(120), pa.int64()), contents, [items_of(c) for c in contents])
    table = spark.createDataFrame(batch.to_pandas(), SET_SCHEMA)
    members = spark.range(120).select(F.lit(1).cast("long").alias("key"), "id")
    monkeypatch.setattr(links, "ROUNDS", 0)
    out = {r["id"]: r["component"] for r in links.link_groups(members, table, 75, items_of).collect()}
    want = list(range(120))
    for a in range(120):
        for b in range(a):
            x, y = set(sets[a]), set(sets[b])
            if 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    assert 1 < len(set(want)) < 120
    assert [out.get(i, i) for i in range(120)] == want


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5), (300, 7)]
    random.Random(1).shuffle(edges)
    out = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert out == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 400)}


def test_few_links_take_few_tasks(spark):
    """However many shuffle partitions there are, a handful of links must not be dealt to all of them in each round."""
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("few links", "components")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        connected_components(spark.createDataFrame([(i, i + 1) for i in range(9)], "a bigint, b bigint"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = {s for j in tracker.getJobIdsForGroup("few links") for s in tracker.getJobInfo(j).stageIds}
    found = [i.numCompletedTasks for s in stages if (i := tracker.getStageInfo(s))]
    assert found and sum(found) < 600


def test_grouping_leaves_no_shuffle_files(spark, docs):
    def files() -> int:
        held = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return held.mkString("\n").count("/shuffle_")

    docs.count()
    before = files()
    near_dedup.near_duplicates(docs)
    for _ in range(50):  # they are deleted in the background
        if files() <= before:
            break
        time.sleep(0.2)
    assert files() <= before


def test_token_files_hold_the_ids_of_the_library(spark, docs, rows, empty, tmp_store):
    from tokenizers import Tokenizer

    token_files.write_token_files(docs, tmp_store + "/tokens", _file("byte_bpe_50k.json"), length=64, file_ids=3000)
    out = token_files.read_token_documents(spark, tmp_store + "/tokens").orderBy("start").collect()
    ordered = sorted(rows, key=lambda r: (_key(r[0]), r[1].encode()))
    start = 0
    for got, (i, _), ids in zip(out, ordered, Tokenizer.from_file(_file("byte_bpe_50k.json")).encode_batch([t for _, t in ordered], add_special_tokens=False), strict=True):
        ids = np.array([*ids.ids, 0], "<u4")
        assert tuple(got) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    data = spark.read.format("binaryFile").load(tmp_store + "/tokens").first()["content"]
    table = token_files.open_token_file(bytes(data))
    assert table.schema.field("ids").type.list_size == table.schema.field("mask").type.list_size == 64
    token_files.write_token_files(empty, tmp_store + "/none", _file("byte_bpe_50k.json"))
    assert token_files.read_token_documents(spark, tmp_store + "/none").count() == 0


def test_pieces_and_their_counts_are_those_of_the_library(docs, rows, empty):
    import sentencepiece

    model = _file("piece_bpe_32k.model")
    want = sentencepiece.SentencePieceProcessor(model_file=model).encode([t for _, t in rows])
    encoded = piece_codec.encode_documents(docs, model).cache()
    assert sorted((r["ids"] for r in encoded.collect())) == sorted(want)
    decoded = piece_codec.decode_documents(encoded, model).collect()
    assert sorted(r["text"] for r in decoded) == sorted(t for _, t in rows)
    counts = token_counts.count_tokens(docs, model).collect()
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in counts) == sorted((len(t.encode()), len(w)) for (_, t), w in zip(rows, want))
    assert piece_codec.encode_documents(empty, model).count() == token_counts.count_tokens(empty, model).count() == 0


def test_encoded_documents_come_with_their_decoded_text(spark, docs, rows, tmp_store):
    from sonicframe.llm import queries

    docs.write.parquet(tmp_store + "/documents.parquet")
    out = queries.piece_ids(spark, tmp_store).collect()
    assert sorted(r["text"] for r in out) == sorted(t for _, t in rows)
    assert all(bool(r["ids"]) == bool(r["text"]) for r in out)


def test_repeated_lines_leave_one_copy(spark, docs, empty):
    line = "the harbor lights went out one after another while the ferry waited"
    close = line.replace("ferry", "Ferry").replace("another", "another,")
    rows = [(1, f"first own line of text, long enough to be compared\n{line}"), (2, f"{close}\nshort\nshort"), (3, line), (4, None), (5, "short\n\nshort\n")]
    out = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [out[i]["dropped_lines"] for i in range(1, 6)] == [[], [0, 2], [0], [], [0, 2]]
    assert [out[i]["text"] for i in range(1, 6)] == [rows[0][1], "short", "", None, "\n"]
    cut = line_dedup.drop_repeated_lines(docs)
    assert cut.count() == docs.count() and cut.columns == [*docs.columns, "dropped_lines"]
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_short_lines_are_compared_too(spark):
    rows = [(1, "Released under the MIT License.\n}\n é\nab"), (2, "released under the MIT License\n}\n\n  \nabc"), (3, " é\nabc\nown words")]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r["dropped_lines"] for r in out] == [[], [0, 1], [0, 1]]
    assert [r["text"] for r in out] == [rows[0][1], "\n  \nabc", "own words"]


def test_documents_may_have_columns_of_any_name(spark):
    names = ["doc", "_doc", "lines", "Result", "id"]
    table = spark.createDataFrame([(i, "one line\nthe same line", i % 2, *names) for i in range(4)], ["doc_id", "text", "toxic", *names])
    out = line_dedup.drop_repeated_lines(table)
    assert out.columns == [*table.columns, "dropped_lines"] and {(r["doc"], r["_doc"], r["lines"]) for r in out.collect()} == {("doc", "_doc", "lines")}
    scored = toxicity.score_toxicity(table, toxicity.fit_toxicity(table))
    assert scored.columns == [*table.columns, "score"] and {(r["doc"], r["_doc"], r["Result"]) for r in scored.collect()} == {("doc", "_doc", "Result")}


def test_fingerprints_estimate_weighted_similarity(docs, rows, empty):
    out = fingerprints.compare_with_next(docs).collect()
    ordered = sorted(rows, key=lambda r: (_key(r[0]), r[1].encode()))
    following = [t for _, t in ordered[1:]] + [ordered[0][1]]
    want = sorted((len(t), fingerprints.splice(t, n)) for (_, t), n in zip(ordered, following))
    assert sorted((r["n_chars"], r["edited"]) for r in out) == want
    assert fingerprints.compare_with_next(empty).count() == 0
    sampler = fingerprints.Sampler(samples=2048)
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    a, b = " ".join(words), " ".join(words[:300])
    assert abs(fingerprints.likeness(sampler.fingerprint(a), sampler.fingerprint(b)) - 0.75) < 0.05
    # "z z z ..." repeated: terms weigh 95 and 45 plus the four at the start, so 49 / 99 are shared
    assert abs(fingerprints.likeness(sampler.fingerprint("z " * 99), sampler.fingerprint("z " * 49)) - 49 / 99) < 0.05


def test_fingerprints_of_very_long_texts():
    words = [f"w{i}" for i in range(400_000)]
    other = [f"v{i}" for i in range(200_000)]
    a = " ".join(words + words[:20_000])
    b = " ".join(words[:200_000] + other + words[:20_000])
    sampler = fingerprints.Sampler(samples=1024)
    # Of 420,000 shingles each, 220,000 are shared, 20,000 of them as second occurrences.
    assert abs(fingerprints.likeness(sampler.fingerprint(a), sampler.fingerprint(b)) - 220 / 620) < 0.05


def test_toxicity_is_learned_and_held_out(spark, docs, empty):
    rng = random.Random(9)
    texts = [(i, " ".join(_words(rng, 60) + (["dimwitted", "oaf"] if i % 8 == 0 else [])), int(i % 8 == 0)) for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    fitted = toxicity.fit_toxicity(table.where(~toxicity.held_out("doc_id")))
    scored = toxicity.score_toxicity(table.where(toxicity.held_out("doc_id")), fitted).collect()
    assert len(scored) > 80 and all((r["score"] >= 0.3) == (r["toxic"] == 1) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, fitted).collect())
    assert toxicity.fit_toxicity(empty.withColumn("toxic", F.lit(1)))[1](np.zeros((1, 3)))[0] == 0


def test_toxicity_counts_every_word_on_its_own(spark, docs):
    # Made-up words of one stem whose 64-bit hashes share their lowest 20 bits.
    toxic, ordinary = "cloudages", "cloudogak"
    rng = random.Random(6)
    texts = [(i, " ".join([*_words(rng, 20), ordinary if i % 4 else toxic]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    fitted = toxicity.fit_toxicity(table)
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, fitted).collect()}
    assert all((scored[i] >= 0.3) == (y == 1) for i, _, y in texts)
    both = table.select("doc_id", "text").union(docs.select("doc_id", "text"))
    all_common = sorted(r["score"] for r in toxicity.score_toxicity(both, fitted).collect())
    for common in (0, 12):
        joined = toxicity.score_toxicity(both, toxicity.fit_toxicity(table, common=common)).collect()
        assert np.allclose(sorted(r["score"] for r in joined), all_common)


def test_toxicity_with_rare_or_missing_classes(spark):
    rng = random.Random(4)
    texts = [(i, " ".join(_words(rng, 20) + (["dimwitted", "oaf"] if i % 500 == 0 else [])), int(i % 500 == 0)) for i in range(2000)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    scored = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, curve_rows=40)).collect()
    assert all((r["score"] >= 0.3) == (r["toxic"] == 1) for r in scored)
    for label in (0, 1):
        fitted = toxicity.fit_toxicity(table.where(F.col("toxic") == label))
        assert toxicity.score_toxicity(table, fitted).agg(F.max("score")).first()[0] < 0.3


def test_license_scan_and_expressions(spark, docs, empty):
    rows = [(1, "Licensed under the Apache License. MIT license; mit LICENSE"), (2, "SPDX-License-Identifier: (MIT OR GPL-2.0) AND BSD-3-Clause\nmore"), (3, None), (4, "submit licenses; cc BY-nc")]
    out = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [out[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [9, 3, 3, 7, "apache,mit"]
    assert out[2]["labels"] == "bsd,gpl,mit" and out[2]["score"] == 1.0 and out[3]["first_word"] is None
    assert (out[4]["base_labels"], out[4]["labels"]) == ("cc-by", "cc-by,cc-by-nc")
    assert licenses.evaluate("MIT OR Apache-2.0 AND GPL-2.0 WITH Classpath-exception-2.0")[0] == frozenset()
    assert licenses.evaluate("(a or b) and c") == ({"c"}, {"a", "b", "c"})
    for broken in ("", ")", "(", "and", "a and", "a b", "((a or", "a with"):
        licenses.evaluate(broken)
    assert licenses.evaluate("a and (b or")[1] == {"a", "b"}
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(empty).count() == 0


def test_mixing_meets_its_targets(spark, docs, empty):
    cells = [("a", "en", 900), ("a", "fr", 100), ("b", "en", 50), ("b", "fr", 150), (None, "en", 40)]
    table = spark.createDataFrame(cells, "source string, lang string, tokens bigint")
    wanted = {"source": spark.createDataFrame([("a", 2.0), ("b", 1.0), (None, 1.0)], "value string, target double"),
              "lang": spark.createDataFrame([("en", 0.7), ("fr", 0.3)], "value string, target double")}
    fitted = {(r["source"], r["lang"]): r["weight"] for r in mixing.fit_weights(table, wanted).collect()}
    assert abs(sum(w for (s, _), w in fitted.items() if s == "a") - 0.5) < 1e-3
    assert abs(sum(w for (_, lang), w in fitted.items() if lang == "fr") - 0.3) < 1e-3
    odds = fitted["a", "en"] * fitted["b", "fr"] / fitted["a", "fr"] / fitted["b", "en"]
    assert abs(odds - 900 * 150 / 100 / 50) < 1e-6 * odds  # raking keeps the odds between cells
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == docs.count() and mixed.where("probability between 0 and 1").count() == docs.count()
    assert mixing.mix_documents(empty).count() == 0
    clashing = docs.select("*", *(F.lit("own").alias(c) for c in ("t", "s", "l", "_source", "_draw", "_document")))
    again = mixing.mix_documents(clashing)
    assert again.where("t = 'own' and _source = 'own' and kept").count() == mixed.where("kept").count()


def test_text_hashes_follow_the_words():
    from sonicframe.llm.text import word_hashes

    w = word_hashes(b"a bc\td\n a")
    assert len(w) == 4 and w[0] == w[3] and len(set(w.tolist())) == 3
