"""SentencePiece encoding and decoding of whole texts.

Pieces never reach across a word boundary, so each batch of documents is reduced to its distinct
words; the model segments each of those once, and every document joins the ids of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.text import WordMemory, slices
from sonicframe.llm.token_counts import META, load_model, pre_tokens


class Codec:
    """Encodes and decodes texts with a SentencePiece BPE model and remembers the ids of frequent words."""

    def __init__(self, model_file: str) -> None:
        self.model = load_model(model_file)
        self.known = WordMemory()
        self.pieces = [self._piece(i) for i in range(self.model.get_piece_size())]

    def _piece(self, i: int) -> bytes:
        """What a piece stands for in a text, as UTF-8 bytes."""
        if self.model.is_byte(i):
            return bytes([int(self.model.id_to_piece(i)[3:5], 16)])
        return b"" if self.model.is_control(i) else self.model.id_to_piece(i).replace(META, " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        self.known.trim()
        words = [pre_tokens(t) for t in texts]
        new = list({w for ws in words for w in ws if w not in self.known})
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            for word, ids in zip(part, self.model.encode(part, num_threads=1)):
                self.known[word] = np.array(ids, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; the space that the model puts before every text is taken off."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every text, without begin or end pieces; null and empty texts have no ids.

    The ids are those of the model's own library. Rows with null or repeated ids are encoded each
    on their own; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model_file)
        for batch in slices(batches):
            ids = pa.array(codec.encode(batch.column("text").to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")
    return out.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, ids, text) with the text decoded from the ids; null counts as no ids, which give an empty text.

    Texts come back exactly, but for the character U+2581, which the format uses for spaces.
    """
    empty = F.array().cast("array<int>")
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col).cast("array<int>"), empty).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model_file)
        for batch in slices(batches):
            texts = [codec.decode(ids.values.to_numpy()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "ids"]).columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, text string")
    return out.withColumnsRenamed({"id": id_col, "ids": ids_col})
