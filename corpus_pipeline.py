"""From raw documents to token ids: five filtering, mixing and encoding stages in a row.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written as
Parquet and read again as the next stage's ``docs``. All stages but the last return the columns
of ``documents``. Run it with ``run(spark, tables_dir)`` or stage by stage from ``STAGES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.llm import queries
from sonicframe.llm.line_dedup import drop_repeated_lines
from sonicframe.llm.mixing import mix_documents
from sonicframe.llm.near_dedup import drop_near_duplicates
from sonicframe.llm.piece_codec import decode_documents, encode_documents
from sonicframe.llm.toxicity import score_toxicity
from sonicframe.session import scratch_location, ship_package
from sonicframe.sources.tables import persist_and_reload, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likely toxic, by models learned from the labelled documents."""
    scored = score_toxicity(docs, queries.fitted_toxicity(spark, tables_dir), score_col="_toxicity")
    return scored.where(F.col("_toxicity") < queries.TOXIC).drop("_toxicity")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents of which nothing is left."""
    cut = drop_repeated_lines(docs)
    changed = F.size("dropped_lines") > 0
    kept = cut.where(~changed | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    return mix_documents(docs).where("kept").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as SentencePiece ids, and the text that these give back."""
    model = queries.tokenizer_file("piece_bpe_32k.model")
    return decode_documents(encode_documents(docs, model), model)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is kept in the shared scratch folder."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = persist_and_reload(stage(spark, docs, tables_dir), scratch_location(spark, name.replace(" ", "-")))
    return docs
