"""The operators of this package applied to whole tables, as functions of (spark, tables_dir).

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, toxic) and ``embeddings.parquet`` (vec_id, embedding). Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.llm import (
    bit_sliced_search, exact_dedup, fingerprints, licenses, line_dedup, mixing, near_dedup, piece_codec, pivot_clusters, token_counts,
    token_files, toxicity,
)
from sonicframe.session import scratch_location, ship_package
from sonicframe.sources.tables import persist_and_reload, table_path

#: Texts with more tokens than this do not fit one training sequence.
TOKEN_LIMIT = 4096
#: Up to this many labels (16 bytes each) go to every task; more are joined by a shuffle of the texts.
BROADCAST_LABELS = 2_000_000
#: From this probability on a text counts as toxic.
TOXIC = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text but for A-Z and a-z, and which of them stays?"""
    return exact_dedup.exact_duplicates(spark, table_path(tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share three quarters of their five-word shingles, directly or through others?"""
    return near_dedup.near_duplicates(documents(spark, tables_dir))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and tell where each one's ids lie, as read back from them."""
    location = scratch_location(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), location, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_documents(spark, location)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these give back."""
    model = tokenizer_file("piece_bpe_32k.model")
    return piece_codec.decode_documents(piece_codec.encode_documents(documents(spark, tables_dir), model), model)


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat, in similar form, in earlier documents."""
    return line_dedup.drop_repeated_lines(documents(spark, tables_dir)).select("doc_id", "text", "dropped_lines")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and test how likeness falls when half the text changes."""
    found = fingerprints.compare_with_next(documents(spark, tables_dir))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def fitted_toxicity(spark: SparkSession, tables_dir: str):
    """The toxicity models, learned from the labelled documents that are not held out."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~toxicity.held_out("doc_id")).select("doc_id", "toxic")
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return toxicity.fit_toxicity(documents(spark, tables_dir).select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic, by models that never saw the held-out quarter's labels?"""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fitted_toxicity(spark, tables_dir))
    return scored.select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry licence notices or identifier tags, where, and for which licences?"""
    return licenses.scan_licenses(documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens has each document, and does it exceed one training sequence?"""
    counted = token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mixture_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay so that sources, languages and topics have their target shares?"""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mixing.mix_documents(docs).drop("text", "n_chars")


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which 20 vectors have the largest inner product with every twentieth one?"""
    ship_package(spark)
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    index = persist_and_reload(bit_sliced_search.build_index(vectors), scratch_location(spark, "bit-sliced-index"))
    return bit_sliced_search.search(index, vectors.where("vec_id % 20 = 0"), k=20).withColumnRenamed("id", "vec_id")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Into which eight clusters do the embeddings fall, and how tight are they?"""
    ship_package(spark)
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    found = pivot_clusters.cluster_vectors(vectors, clusters=8, rounds=10)
    return found.withColumnRenamed("id", "vec_id").drop("centroid")
