"""Token ids as Arrow files of equal-length sequences that can be mapped into memory.

Texts are encoded in the order of their ids, each followed by an end id, and laid end to end into
sequences of fixed length. Each file is an Arrow IPC file with two fixed-size-list columns, ``ids``
and ``mask`` (false where the last sequence is filled up), so sequence n of a file lies at a known
place and is read without copying or parsing. A third column lists the documents that start in
each sequence. Spark's own writer places the files, on any file system, and redoes lost tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicframe.llm.text import WordMemory, slices

SEQUENCE = 2048
#: A file is closed at the first document end past this many ids.
FILE_IDS = 2_000_000
#: The last bytes of every Arrow IPC file. The text writer ends each row with them.
_MAGIC = "ARROW1"
_ODD_SPACE = re.compile(r" (?:\s|$)")
#: Places inside a word where pre-tokens always end: from a letter to a mark, and around a line's end.
_PUNCTUATION = re.compile(r"(?<=[^\W\d_])(?=[.,;:!?*#$%&\n])|(?<=[.,;:!?*#$%&])(?=\n)|(?<=\S\n)(?=[^\W\d_])")
_MARKS = frozenset(".,;:!?*#$%&")
_WORD_START = re.compile(r"(?= \S)")
DOCUMENT = pa.struct([("id", pa.int64()), ("at", pa.int32()), ("length", pa.int64())])


class Encoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library, each distinct word once.

    Pre-tokens never reach past a space that a word follows, so texts are cut there and the parts'
    ids are joined. A part that is new is cut further, at its punctuation, and often known then.
    """

    def __init__(self, tokenizer_file: str, end_id: int = 0) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.type).tobytes()
        self.known = WordMemory()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, as bytes of ``self.type``."""
        self.known.trim()
        known = self.known
        parts = [
            _WORD_START.split(t) if "\0" in t or _ODD_SPACE.search(t) else t.replace(" ", "\0 ").split("\0") for t in texts
        ]
        new = {p: [p] for part in parts for p in part if p not in known}
        for part in new:
            if part[-1:] in _MARKS or "\n" in part:
                new[part] = _PUNCTUATION.split(part)
        smaller = list({s for found in new.values() for s in found if s not in known})
        for start in range(0, len(smaller), 4096):
            some = smaller[start : start + 4096]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[part] = np.array(found.ids, self.type).tobytes()
        for part, found in new.items():
            if len(found) > 1:
                known[part] = b"".join(map(known.__getitem__, found))
        return [b"".join(map(known.__getitem__, part)) + self.end for part in parts]


def _file(documents: list[tuple[int | None, bytes]], kind: np.dtype, length: int, order: tuple[int, int]) -> bytes:
    """One Arrow IPC file with the ids of ``documents`` laid end to end."""
    ids = np.frombuffer(b"".join(d for _, d in documents), kind)
    rows = -(-len(ids) // length)
    filled = np.zeros(rows * length, kind)
    filled[: len(ids)] = ids
    sizes = np.array([len(d) // kind.itemsize for _, d in documents], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    entries = pa.StructArray.from_arrays(
        [pa.array([i for i, _ in documents], pa.int64()), pa.array((starts % length).astype(np.int32)), pa.array(sizes)],
        fields=list(DOCUMENT),
    )
    first = np.searchsorted(starts, np.arange(rows + 1) * length).astype(np.int32)
    columns = {
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(filled), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < len(ids)), length),
        "documents": pa.ListArray.from_arrays(pa.array(first), entries),
    }
    table = pa.table(columns).replace_schema_metadata({"part": str(order[0]), "file": str(order[1])})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def write_token_files(
    docs: DataFrame, location: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = 0, length: int = SEQUENCE, file_ids: int = FILE_IDS,
) -> None:
    """Encode all texts into Arrow files under ``location`` (new), in ascending order of their ids.

    Null texts count as empty and consist of the end id. Null ids come first; rows that repeat an
    id follow in the order of their texts. An empty table gives no files.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(tokenizer_file, end_id), TaskContext.get().partitionId()
        waiting: list[tuple[int | None, bytes]] = []
        files = size = 0

        def close() -> pa.RecordBatch:
            data = _file(waiting, encoder.type, length, (part, files))
            return pa.RecordBatch.from_arrays([pa.array([data[: -len(_MAGIC)]], pa.binary())], ["value"])

        for batch in slices(batches):
            for id_, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                waiting.append((id_, ids))
                size += len(ids) // encoder.type.itemsize
                if size >= file_ids:
                    yield close()
                    waiting, size, files = [], 0, files + 1
        if waiting:
            yield close()

    files = ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    files.write.option("lineSep", _MAGIC).option("maxRecordsPerFile", 1).text(location)


def open_token_file(data) -> pa.Table:
    """The table of one file, from its bytes or a memory map, without copying."""
    return pa.ipc.open_file(pa.py_buffer(data) if isinstance(data, bytes) else data).read_all()


def token_documents(data) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, with the end id, as views into the file."""
    table = open_token_file(data)
    for batch in table.to_batches():
        length = batch.schema.field("ids").type.list_size
        flat = batch.column("ids").flatten().to_numpy()
        entries = batch.column("documents")
        for row, found in enumerate(entries.to_pylist()):
            for d in found:
                start = row * length + d["at"]
                yield d["id"], flat[start : start + d["length"]]


def read_token_documents(spark: SparkSession, location: str, id_col: str = "doc_id") -> DataFrame:
    """Read the files back: (id, start, n_tokens, ids_crc32) per document.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit integers. One running sum over the files' totals (a row per file) ties
    them together; documents are summed within their file.
    """
    files = spark.read.format("binaryFile").load(location).select("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "file", "id", "before", "n_tokens", "ids_crc32"]
        for batch in batches:
            for k in range(batch.num_rows):
                data = batch.column(0)[k].as_buffer()
                order = open_token_file(pa.BufferReader(data)).schema.metadata
                found, before = [], 0
                for id_, ids in token_documents(pa.BufferReader(data)):
                    found.append((int(order[b"part"]), int(order[b"file"]), id_, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    before += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    kinds = "part bigint, file bigint, id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"
    documents = files.mapInArrow(run, kinds)
    totals = documents.groupBy("part", "file").agg(F.sum("n_tokens").alias("total"))
    running = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", "file", F.coalesce(F.sum("total").over(running), F.lit(0)).alias("offset"))
    return documents.join(offsets, ["part", "file"]).select(
        F.col("id").alias(id_col), (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
