"""Token counts of whole texts without making token ids.

Pieces of a SentencePiece BPE model never reach across a word boundary, so the count of a text is
the sum over its pre-tokens. Each batch of documents is reduced to its distinct pre-tokens, each of
those is counted once, and the counts are joined to the pre-token frequencies of the documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.text import WordMemory, slices

META = "▁"  # SentencePiece's stand-in for a space
#: A word with the spaces before it; one space at the end of the text goes with the last word.
_WORD = re.compile(rf"{META}*[^{META}]+(?:{META}\Z)?|{META}+")


def load_model(model_file: str):
    """Open a SentencePiece model whose pieces stay within words; others can't be used word by word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    odd = [p for i in range(model.get_piece_size()) if META in (p := model.id_to_piece(i)).lstrip(META)]
    if odd:
        raise ValueError(f"pieces reach across words, so words can't be encoded alone: {odd[:5]}")
    return model


def pre_tokens(text: str) -> list[str]:
    """Split a text into runs of spaces with the word that follows, without the model's own first space.

    The model puts one space before the text; here each pre-token loses its first space instead,
    which the model puts back when it encodes the pre-token alone.
    """
    if not text:
        return []
    if META not in text and "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [w[1:] for w in _WORD.findall(META + text.replace(" ", META))]


class PieceCounter:
    """Counts the pieces of pre-tokens and remembers the counts of frequent ones."""

    def __init__(self, model_file: str) -> None:
        self.model = load_model(model_file)
        self.known = WordMemory()

    def count(self, frequencies: list[Counter]) -> list[int]:
        """The number of pieces of each document, given its pre-token frequencies."""
        self.known.trim()
        new = list({w for f in frequencies for w in f if w not in self.known})
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            self.known.update(zip(part, map(len, self.model.encode(part, num_threads=1))))
        known = self.known
        return [sum(known[w] * n for w, n in f.items()) for f in frequencies]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the pieces of every text: (id, n_bytes, n_tokens).

    ``model_file`` is a SentencePiece BPE model that every executor can read, or whose name was
    given to ``SparkContext.addFile``. Null and empty texts have 0 bytes and 0 tokens; rows with a
    null or repeated id are counted each on their own; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_file)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            counts = counter.count([Counter(pre_tokens(t)) for t in texts])
            columns = [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
