"""Document fingerprints by consistent weighted sampling.

A text's terms are its word shingles, weighted by how often they occur. For each of the samples,
every occurrence of a term (its first, its second and so on) draws a number that depends on the term,
the occurrence and the sample alone, and the smallest draw is the sample. Two texts agree in a sample
with a probability equal to their generalised Jaccard similarity (sum of smaller weights over sum of
larger ones), however long they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.text import LOWER_BYTES, mix, shingles, slices, word_hashes

SAMPLES = 128
#: So many occurrences draw at a time, which fits the processor's cache.
PIECE = 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Sampler:
    """Fingerprints one text after another; ``seed`` must be the same for texts to be compared."""

    def __init__(self, samples: int = SAMPLES, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.samples = samples
        self.factors = rng.integers(0, 1 << 64, (samples, 1), dtype=np.uint64) | np.uint64(1)
        self.offsets = rng.integers(0, 1 << 64, (samples, 1), dtype=np.uint64)

    def fingerprint(self, text: str) -> np.ndarray:
        """One 16-bit mark per sample. All texts without words share a fingerprint of their own."""
        words = word_hashes(text.encode("utf-8", "surrogatepass").translate(LOWER_BYTES))
        if not len(words):
            return np.zeros(self.samples, dtype=np.uint16)
        # Four start marks give every word a shingle, so that short texts have several terms too.
        terms = np.sort(shingles(np.concatenate((np.arange(1, 5, dtype=np.uint64), words)), 5))
        place = np.arange(len(terms))
        first = np.maximum.accumulate(np.where(np.r_[True, terms[1:] != terms[:-1]], place, 0))
        occurrences = mix(terms + (place - first).astype(np.uint64) * _STEP)
        least = np.full(self.samples, np.iinfo(np.uint64).max)
        for start in range(0, len(occurrences), PIECE):
            draws = self.factors * occurrences[start : start + PIECE]
            draws += self.offsets
            np.minimum(least, draws.min(axis=1), out=least)
        return ((mix(least) >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of samples in which two fingerprints agree: an estimate of the texts' similarity."""
    return float((a == b).mean())


def _hex(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u2").tobytes().hex()


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """(id, fingerprint) of every text; equal texts have equal fingerprints, null counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(samples)
        for batch in slices(batches):
            marks = [_hex(sampler.fingerprint(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.string())], ["id", "fingerprint"])

    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint string")
    return out.withColumnRenamed("id", id_col)


def splice(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every text and its spliced form, and tell how alike they are.

    Returns (id, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next), where
    ``edited`` is ``splice`` of the text and the next one by ascending id; the last is followed by
    the first. Nulls count as empty and come first by id; rows that repeat an id follow in the order of
    their texts. Texts are shuffled once into ranges of ids; the first row of each range is also
    sent to the range before, where it only serves as the next one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(
        F.percentile_approx("id", [i / parts for i in range(1, parts)], 100 * parts).alias("cuts"), F.min("id").alias("low"),
        F.count("*") - F.count("id"),
    ).first()
    bounds = sorted(set(cuts["cuts"] or []) - {cuts["low"]})
    first = None if cuts[2] else cuts["low"]
    # Range n holds the ids from bounds[n - 1] on and below bounds[n].
    place = F.coalesce(F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b <= F.col("id"))), F.lit(0))
    before = F.when(F.col("id").eqNullSafe(F.lit(first)), F.lit(len(bounds))).when(
        F.array_contains(F.lit(bounds).cast("array<bigint>"), F.col("id")), place - 1
    )
    own = F.struct(place.alias("range"), F.lit(False).alias("only_next"))
    guest = F.struct(before.alias("range"), F.lit(True).alias("only_next"))
    dealt = rows.select("id", "text", F.explode(F.when(before.isNull(), F.array(own)).otherwise(F.array(own, guest))).alias("to"))
    dealt = dealt.select("id", "text", "to.*").repartitionByRange(len(bounds) + 1, "range")
    dealt = dealt.sortWithinPartitions("range", "only_next", "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(samples)
        names = ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        last = None  # id, text and fingerprint of the row that waits for the next one
        for batch in slices(batches):
            out = []
            for id_, text, only_next in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "only_next"))):
                if only_next and last is None:
                    continue  # another row of a repeated first id
                marks = sampler.fingerprint(text)
                if last is not None:
                    edited = splice(last[1], text)
                    changed = sampler.fingerprint(edited) if edited != last[1] else last[2]
                    out.append((last[0], len(last[1]), edited, _hex(last[2]), _hex(changed), likeness(last[2], changed), likeness(last[2], marks)))
                last = None if only_next else (id_, text, marks)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    out = dealt.mapInArrow(
        run, "id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    return out.withColumnRenamed("id", id_col)
