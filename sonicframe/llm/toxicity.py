"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Each model gives a word the discounted share it has in its class, and hands the rest to a backoff
that both share: in how many of the two classes the word occurs. A word's log-likelihood ratio
then grows with the evidence for it, and rare expressions stay near zero. The same is done for word
stems (the first five letters), so that unseen endings of a known word count too.

The counts of all words and stems are a table. The most frequent ones go to every task, which settles
nearly all words of a text; only its rare words are joined with the rest of the table.

A text is judged by its ratio per word over the whole text and by its most toxic single word and
stem; a logistic curve, fitted on a bounded sample of labelled rows, turns these into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.text import slices, unused_name
from sonicframe.session import scratch_location
from sonicframe.sources.tables import persist_and_reload

#: So many of the most frequent words and stems go to every task (24 bytes each).
COMMON = 1 << 21
DISCOUNT = 0.75
STEM = 5
_WORD = re.compile(r"[^\W\d_]+")


def word_counts(text: str) -> Counter:
    return Counter(_WORD.findall(text.lower()))


def word_keys(words: list[str], kind: int) -> np.ndarray:
    """64-bit hashes of words (kind 0) or of their stems (kind 1); the lowest bit is the kind."""
    keys = pd.Series(words if kind == 0 else [w[:STEM] for w in words], dtype=object)
    hashes = pd.util.hash_array(keys.to_numpy(), categorize=False)
    return (hashes & ~np.uint64(1) | np.uint64(kind)).view(np.int64)


@dataclass
class Models:
    """Both classes' models, with the counts of the most frequent words and stems.

    ``keys`` are sorted and ``counts[class]`` belong to them; ``totals[class, kind]`` and
    ``kinds[class, kind]`` tell how many words there are in all, and how many different ones.
    """

    keys: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    complete: bool  # no word was left out: those without counts never occurred

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts by class of some keys, and which of them are settled by that."""
        if not len(self.keys):
            return np.zeros((2, len(keys)), np.int64), np.full(len(keys), self.complete)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return self.counts[:, at] * known, known | self.complete

    def ratios(self, n: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary) of words with the counts ``n[class]``."""
        totals = np.maximum(self.totals, 1)
        backoff = DISCOUNT * self.kinds / totals
        shared = np.maximum((n > 0).sum(axis=0), 1) / (self.kinds.sum(axis=0) + 1.0)[kind]
        p = np.maximum(n - DISCOUNT, 0) / totals[:, kind].reshape(2, -1) + backoff[:, kind].reshape(2, -1) * shared + 1e-12
        return np.log(p[1] / p[0])


class Curve:
    """Logistic regression on standardised features, fitted by Newton steps with a small penalty.

    Each row counts as ``rows`` rows. With one class only there is nothing to tell apart, and all texts get 0.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, rows: np.ndarray) -> None:
        self.learned = len(np.unique(y)) == 2
        if not self.learned:
            return
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        z, penalty = self._rows(x), np.r_[0.0, np.ones(x.shape[1])]

        def loss(weights: np.ndarray) -> float:
            at = z @ weights
            return float(rows @ (np.logaddexp(0, at) - y * at) + penalty @ weights**2 / 2)

        self.weights = np.zeros(z.shape[1])
        for _ in range(50):
            p = self._squash(z)
            slope = (z.T * (rows * p * (1 - p))) @ z + np.diag(penalty + 1e-6)
            step = np.linalg.solve(slope, z.T @ (rows * (p - y)) + penalty * self.weights)
            before = loss(self.weights)
            while loss(self.weights - step) > before and np.abs(step).max() > 1e-9:
                step = step / 2
            self.weights = self.weights - step

    def _rows(self, x: np.ndarray) -> np.ndarray:
        return np.c_[np.ones(len(x)), (x - self.mean) / self.scale]

    def _squash(self, z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self._squash(self._rows(x)) if self.learned else np.zeros(len(x))


class Fitted(NamedTuple):
    """What a fit learned; ``rare`` has the counts (key, n0, n1) of the words and stems that ``models`` leaves out."""

    models: Models
    curve: Curve
    rare: DataFrame


def _count_words(labelled: DataFrame) -> DataFrame:
    """(key, n0, n1): how often each word and stem occurs by class; each batch is summed before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = Counter(), Counter()
            for part in slices([batch]):
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    found[label].update(_WORD.findall(text.lower()))
            for label, counts in enumerate(found):
                if counts:
                    words, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                    keys, back = np.unique(np.concatenate((word_keys(words, 0), word_keys(words, 1))), return_inverse=True)
                    n = np.bincount(back, np.concatenate((n, n))).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(n * (label == 0)), pa.array(n * (label == 1))], ["key", "n0", "n1"]
                    )

    rows = labelled.mapInArrow(run, "key bigint, n0 bigint, n1 bigint")
    return rows.groupBy("key").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def _split(counts: DataFrame, common: int) -> tuple[Models, DataFrame]:
    """The models with at most ``common`` of the most frequent words and stems, and the counts of the others."""
    digits = F.length(F.bin(F.col("n0") + F.col("n1")))
    kind = F.col("key").bitwiseAND(F.lit(1)).cast("int")
    sums = [F.sum("n0"), F.sum("n1"), F.count_if(F.col("n0") > 0), F.count_if(F.col("n1") > 0), F.count("*")]
    totals, kinds, sizes = np.zeros((2, 2), np.int64), np.zeros((2, 2), np.int64), Counter()
    for k, d, n0, n1, kinds0, kinds1, size in counts.groupBy(kind, digits).agg(*sums).collect():
        totals[:, k] += (n0, n1)
        kinds[:, k] += (kinds0, kinds1)
        sizes[d] += size
    least = max(sizes, default=0) + 1
    while least > 1 and sizes[least - 1] <= common:
        least -= 1
        common -= sizes[least]
    found = counts.where(digits >= least).toArrow().sort_by("key")
    table = np.stack([found.column(c).to_numpy() for c in ("n0", "n1")])
    return Models(found.column("key").to_numpy(), table, totals, kinds, least <= 1), counts.where(digits < least)


def _partial_features(models: Models, texts: list[str], labels: list[int | None]) -> list[pa.Array]:
    """For each text the sum of its words' ratios, their number and the largest ratio of a word and of a
    stem, as far as ``models`` settles them, and the keys and numbers of the words and stems left."""
    found = [word_counts(t) for t in texts]
    sizes = np.array([len(c) for c in found])
    places: dict[str, int] = {}
    at = np.fromiter((places.setdefault(w, len(places)) for c in found for w in c), np.int64, sizes.sum())
    n = np.fromiter((x for c in found for x in c.values()), np.int64, len(at))
    doc = np.repeat(np.arange(len(texts)), sizes)
    own = np.array([[y == label for y in labels] for label in (0, 1)])
    total, most, left = np.zeros(len(texts)), np.full((2, len(texts)), -np.inf), []
    for kind in (0, 1):
        keys, back = np.unique(word_keys(list(places), kind), return_inverse=True)
        pairs, back = np.unique(doc * len(keys) + back[at], return_inverse=True)
        uses = np.bincount(back, n, len(pairs)).astype(np.int64)
        owner, key = np.divmod(pairs, max(1, len(keys)))
        counts, settled = models.find(keys)
        ratios = models.ratios(counts[:, key] - own[:, owner] * uses, kind)
        settled = settled[key]
        np.maximum.at(most[kind], owner[settled], ratios[settled])
        if kind == 0:
            total = np.bincount(owner[settled], (ratios * uses)[settled], len(texts)).astype(np.float64)
        left.append((owner[~settled], keys[key[~settled]], uses[~settled]))
    owner, keys, uses = (np.concatenate(x) for x in zip(*left))
    order = np.argsort(owner, kind="stable")
    ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))].astype(np.int32)
    rest = pa.StructArray.from_arrays([pa.array(keys[order]), pa.array(uses[order])], ["key", "n"])
    words = np.bincount(doc, n, len(texts)).astype(np.int64)
    return [pa.array(total), pa.array(words), pa.array(most[0]), pa.array(most[1]), pa.ListArray.from_arrays(pa.array(ends), rest)]


def _features(rows: DataFrame, models: Models, rare: DataFrame) -> DataFrame:
    """(doc, label, copies, x) for each distinct ``doc`` and ``label`` of ``rows (doc, text, label)``.

    ``x`` has the mean ratio per word and the largest ratio of a word and of a stem; zeros without
    words. A labelled text's own counts are left out.
    """
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "label", "copies", "total", "words", "word", "stem", "rest"]
        for batch in slices(batches):
            found = _partial_features(shared.value, batch.column("text").to_pylist(), batch.column("label").to_pylist())
            ones = pa.array(np.ones(batch.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("label"), ones, *found], names)

    @F.pandas_udf("double")
    def ratio(key: pd.Series, n0: pd.Series, n1: pd.Series) -> pd.Series:
        return pd.Series(shared.value.ratios(np.stack((n0, n1)), key.to_numpy() & 1))

    parts = rows.select("doc", "text", "label").mapInArrow(
        run,
        "doc bigint, label int, copies bigint, total double, words bigint, word double, stem double, rest array<struct<key: bigint, n: bigint>>",
    )
    if not models.complete:
        parts = persist_and_reload(parts, scratch_location(rows.sparkSession, "toxicity-words"))
        rest = parts.select("doc", "label", F.explode("rest").alias("r")).select("doc", "label", "r.*").join(rare, "key", "left")
        counts = [F.coalesce(f"n{c}", F.lit(0)) - F.when(F.col("label") == c, F.col("n")).otherwise(0) for c in (0, 1)]
        rest = rest.select("doc", "label", "n", (F.col("key").bitwiseAND(F.lit(1)) == 0).alias("whole"), ratio("key", *counts).alias("ratio"))
        none = F.lit(0).cast("bigint")
        rest = rest.select(
            "doc", "label", none.alias("copies"), F.when(F.col("whole"), F.col("ratio") * F.col("n")).otherwise(0.0).alias("total"),
            none.alias("words"), F.when(F.col("whole"), F.col("ratio")).alias("word"), F.when(~F.col("whole"), F.col("ratio")).alias("stem"),
        )
        parts = parts.drop("rest").unionByName(rest)
    summed = parts.groupBy("doc", "label").agg(*(F.sum(c).alias(c) for c in ("copies", "total", "words")), F.max("word").alias("word"), F.max("stem").alias("stem"))
    x = F.when(F.col("words") > 0, F.array(F.col("total") / F.nullif("words", F.lit(0)), "word", "stem")).otherwise(F.array(*[F.lit(0.0)] * 3))
    return summed.select("doc", "label", "copies", x.alias("x"))


def fit_toxicity(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", curve_rows: int = 10_000, common: int = COMMON
) -> Fitted:
    """Fit both language models on all labelled rows, and the curve on about ``curve_rows`` of them.

    Rows whose label is not 0 or 1 are left out. Half of the curve's sample is drawn from each class, so
    that a rare class is in it too, and each text is scored without its own counts. With one class
    only, all texts score 0. Up to ``common`` words and stems are sent to every task; the scores
    do not depend on it.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"), F.xxhash64("*").alias("draw")
    )
    counts = persist_and_reload(_count_words(rows.select("text", "label")), scratch_location(labelled.sparkSession, "toxicity-counts"))
    models, rare = _split(counts, common)
    sample, weights = _sample(rows, curve_rows // 2)
    found = _features(sample.withColumn("doc", F.xxhash64("text")), models, rare).toPandas()
    y = found["label"].to_numpy(dtype=np.int64)
    return Fitted(models, Curve(np.array(found["x"].tolist()).reshape(-1, 3), y, weights[y] * found["copies"].to_numpy()), rare)


def _sample(rows: DataFrame, most: int) -> tuple[DataFrame, np.ndarray]:
    """About ``most`` rows of each class, chosen by their hash ``draw``, and how many rows one of class 0 or 1 stands for."""
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    shares = np.array([min(1.0, most / sizes.get(label, 1)) for label in (0, 1)])
    first, second = (F.lit(int(share * (1 << 40))) for share in shares)
    drawn = F.pmod("draw", F.lit(1 << 40)) < F.when(F.col("label") == 0, first).otherwise(second)
    return rows.where(drawn).select("text", "label"), 1 / shares


def score_toxicity(docs: DataFrame, fitted: Fitted, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each text is toxic; null and empty texts get that of a text without words.

    Words that no labelled text has count slightly for the class with fewer labelled words, so a text of
    such words only may pass for toxic.
    """
    curve = fitted.curve
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = _features(docs.select(F.xxhash64(text).alias("doc"), text.alias("text"), F.lit(None).cast("int").alias("label")), fitted.models, fitted.rare)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(curve(np.array(x.tolist()).reshape(-1, 3)))

    doc, result = (unused_name(n, docs.columns) for n in ("doc", "result"))
    scores = found.select(F.col("doc").alias(doc), score("x").alias(result))
    names = [c for c in docs.columns if c != score_col]
    return docs.withColumn(doc, F.xxhash64(text)).join(scores, doc, "left").select(*names, F.col(result).alias(score_col))


def held_out(id_col: str | Column) -> Column:
    """Whether a row is kept for testing: a quarter of all ids, by checksum."""
    return F.crc32(F.coalesce(F.col(id_col) if isinstance(id_col, str) else id_col, F.lit(0)).cast("string").cast("binary")) % 4 == 2
