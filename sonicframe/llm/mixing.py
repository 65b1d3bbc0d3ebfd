"""Mix a corpus to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. The cells' token weights are scaled to
each target in turn until all of them hold, and every document is then kept with a probability
that gives its cell the fitted weight.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.session import cut_lineage

#: Topics by the first pattern found in a text; all other texts are "prose".
TOPICS = {
    "legal": ("licensed under", "license", "copyright"),
    "contact": ("@", "http://", "https://"),
    "table": (" | ",),
}
#: Fitted cells up to this number are sent to every task; more are joined by key.
BROADCAST_CELLS = 100_000
#: No source, language or topic should make up more of the tokens than this.
MOST = {"source": 0.2, "lang": 0.5, "topic": 0.8}
#: Rounds of fitting between two checkpoints.
STEPS = 4


def topic(text: Column) -> Column:
    """The topic of a text by fixed marks; null counts as prose."""
    out = F.lit("prose")
    for name, marks in reversed(TOPICS.items()):
        out = F.when(reduce(lambda a, b: a | b, (F.contains(text, F.lit(m)) for m in marks)), F.lit(name)).otherwise(out)
    return out


def word_count(text: Column) -> Column:
    """Tokens of a text, counted as blank-separated words; an empty text has none."""
    blanks = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(F.length(text) > 0, blanks + 1).otherwise(0).cast("long")


def capped_targets(cells: DataFrame, dimension: str, most: float) -> DataFrame:
    """Target shares (value, target): each value's own share of the tokens, but at most ``most``."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").alias("n"))
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    return sums.select("value", F.least(F.col("n") / F.lit(total), F.lit(most)).alias("target"))


def fit_weights(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, rounds: int = 60) -> DataFrame:
    """Rake ``cells (dimensions..., tokens)`` to the targets: the same rows with a fitted ``weight``.

    ``targets`` maps a dimension to (value, target); targets are relative, and a value without a
    target gets no weight. Stops when all shares are within ``tolerance`` of their targets, relative
    to them, or after ``rounds`` (targets that contradict each other have no exact solution).
    """
    state = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name, table in targets.items():
        wanted = table.select(F.col("value").alias("_v"), F.col("target").cast("double").alias(f"_t{name}"))
        held = cells.where("tokens > 0").select(F.col(name).alias("_c")).distinct()
        total = wanted.join(held, F.expr("_v <=> _c")).agg(F.sum(f"_t{name}")).first()[0] or 1.0
        state = state.join(F.broadcast(wanted) if _few(wanted) else wanted, F.expr(f"`{name}` <=> _v"), "left")
        state = state.drop("_v").withColumn(f"_t{name}", F.coalesce(f"_t{name}", F.lit(0.0)) / F.lit(total))

    def scale(name: str) -> Column:
        now = F.sum("weight").over(Window.partitionBy(name))
        return F.when(now > 0, F.col(f"_t{name}") / now).otherwise(0.0)

    first = next(iter(targets))
    for _ in range(0, rounds, STEPS):
        for _ in range(STEPS):
            for name in targets:
                state = state.withColumn("weight", F.col("weight") * scale(name))
        state = cut_lineage(state)
        # The last target holds exactly after each step; the first one is then the furthest off.
        off = state.where("weight > 0").select(F.abs(scale(first) - 1).alias("off")).agg(F.max("off")).first()[0]
        if (off or 0.0) <= tolerance:
            break
    return state.select(*cells.columns, "weight")


def _few(table: DataFrame) -> bool:
    return table.limit(BROADCAST_CELLS + 1).count() <= BROADCAST_CELLS


def mix_documents(
    docs: DataFrame, targets: dict[str, DataFrame] | None = None, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", lang_col: str = "lang", seed: int = 0,
) -> DataFrame:
    """Add (topic, tokens, probability, kept) to every document, with shares that meet the targets.

    ``targets`` maps "source", "lang" or "topic" to (value, target); by default all keep
    their shares of the corpus up to the limits in ``MOST``. The scarcest cell is kept whole and sets the scale. A document
    is kept if a hash of its id and text falls below its cell's probability, so reruns and lost
    executors give the same sample, and repeated rows share their fate. Null sources and languages are
    values of their own; texts without tokens carry no weight and follow their cell.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = {"_source": F.col(source_col), "_lang": F.col(lang_col), "_topic": topic(text), "_tokens": word_count(text)}
    names = {"source": "_source", "lang": "_lang", "topic": "_topic"}
    keys["_draw"] = F.pmod(F.xxhash64(id_col, text, F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # the document's own columns stay in a struct, where no name can clash
    keyed = docs.select(F.struct("*").alias("_document"), *(c.alias(n) for n, c in keys.items()))
    cells = cut_lineage(keyed.groupBy("_source", "_lang", "_topic").agg(F.sum("_tokens").alias("tokens")))
    targets = targets or {d: capped_targets(cells, n, MOST[d]) for d, n in names.items()}
    fitted = fit_weights(cells, {names[d]: t for d, t in targets.items()})
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens"))
    most = fitted.agg(F.max(rate), F.count("*")).first()
    rates = fitted.select(
        F.col("_source").alias("s"), F.col("_lang").alias("l"), F.col("_topic").alias("t"),
        F.coalesce(rate / F.lit(most[0]), F.lit(1.0)).alias("_probability"),
    )
    small = F.broadcast(rates) if most[1] <= BROADCAST_CELLS else rates
    joined = keyed.join(small, F.expr("_source <=> s and _lang <=> l and _topic = t"))
    own = [F.col("_document").getField(c).alias(c) for c in docs.columns if c not in ("topic", "tokens", "probability", "kept")]
    return joined.select(
        *own, F.col("_topic").alias("topic"), F.col("_tokens").alias("tokens"), F.col("_probability").alias("probability"),
        (F.col("_draw") < F.col("_probability")).alias("kept"),
    )
