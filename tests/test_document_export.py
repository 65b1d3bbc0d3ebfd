"""Feature documents from JSON exports: typed numbers, odd lines, and a round trip. All lines are made up for the test."""

from __future__ import annotations

import math

from sonicframe.plans import recommend
from sonicframe.sources import document_export
from sonicframe.sources.tables import read_table

GOOD = '{"_id": {"$oid": "0a"}, "file": "é.mp3"'


def test_lines_become_documents_or_rejects(spark):
    lines = {
        GOOD + ', "mfcc": [[1, 0.1, null, {"$numberDouble": "NaN"}, {"$numberDouble": "-Infinity"}], null, []], "more": {"x": []}}': None,
        '{"zero_crossing_rate": [[{"$numberInt": "3"}, 1e-7]], "file": "b", "_id": "plain"}': None,
        GOOD + "}": None,
        "  ": None,
        "nonsense": "not_a_document", "[]": "not_a_document", "null": "not_a_document", GOOD + '} more': "not_a_document",
        GOOD + '}, {"a": 1}': "not_a_document", GOOD + ', "mfcc": [[0.5]': "not_a_document", GOOD + ', "mfcc": "text"}': "not_a_document",
        GOOD + ', "mfcc": [1, 2]}': "not_a_document",
        '{"file": "a"}': "no_id", '{"_id": 5, "file": "a"}': "no_id", '{"_id": {"$oid": 5}, "file": "a"}': "no_id",
        '{"_id": "a"}': "no_file", '{"_id": "a", "file": 7}': "no_file", '{"_id": "a", "file": null}': "no_file",
        GOOD + ', "mfcc": [["x"]]}': "not_a_number", GOOD + ', "mfcc": [[true]]}': "not_a_number", GOOD + ', "mfcc": [[[1]]]}': "not_a_number",
    }
    export = document_export.parse_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert {r["line"]: r["error"] for r in export.rejects.collect()} == {line: e for line, e in lines.items() if e}
    first, second, third = export.documents.collect()
    assert (first["_id"], first["file"], first["spectral_centroid"]) == ("0a", "é.mp3", None)
    assert first["mfcc"][0][:3] == [1.0, 0.1, None] and first["mfcc"][1:] == [None, []]
    assert math.isnan(first["mfcc"][0][3]) and first["mfcc"][0][4] == -math.inf
    assert (second["_id"], second["zero_crossing_rate"]) == ("plain", [[3.0, 1e-7]]) and third["mfcc"] is None


def test_import_gives_the_collection_back_and_serves_recommendations(spark, sf0001, tmp_store):
    docs = read_table(spark, sf0001, "feature_docs")
    document_export.write_export(docs, tmp_store + "/json")
    spark.createDataFrame([("not a document",)], "value string").write.mode("append").text(tmp_store + "/json")
    stored = recommend.feature_collection_import(spark, tmp_store + "/json", tmp_store + "/store")
    assert sorted(map(str, stored.collect())) == sorted(map(str, docs.collect()))  # as text, NaN equals NaN
    counts = spark.read.parquet(tmp_store + "/store/counts").first()
    assert (counts["lines"], counts["documents"], counts["rejects"]) == (docs.count() + 1, docs.count(), 1)
    assert recommend.knn_all_tracks(spark, tmp_store + "/store").count() == recommend.knn_all_tracks(spark, sf0001).count()
