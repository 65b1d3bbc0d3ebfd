"""Exact k-nearest-neighbour search over vector tables, without comparing all pairs.

Ranking rule everywhere: Euclidean distance rounded to 9 decimals, then the neighbour key; ranks
start at 1 and the reported distance is unrounded.

``exact_knn`` answers many queries at once as a *band join*. Every vector is projected on one axis
(the corpus dimension of largest variance). Queries and corpus rows are bucketed by that projection
with width ``w`` and equi-joined on the query's bucket and its two neighbours, so each query sees
only nearby rows. The projection never exceeds the true distance, so a query is proven exact when
its k-th distance is below the radius its buckets cover. A query that is not yet proven but has
seen k rows knows an upper bound D on its k-th distance; the next round searches exactly the band
``[s - D, s + D]``, at a bucket width from the ladder ``w * 4^level`` that makes the band about ten
buckets wide, which proves it. A query that saw fewer than k rows (a sparse region) retries three
buckets two levels (sixteen times) wider. Each round is one join and one action; after the first rounds
the pending queries and finished answers are checkpointed to the shared checkpoint folder. The answer
is checkpointed once at the end and every cached intermediate is released.

Hot values are trimmed before the join: of a group of identical vectors, no query ever needs more
than its k (k + 1 when the query itself is excluded) smallest keys, so only those are joined.
A single key holding a third of the corpus therefore costs k rows, not a third of all pairs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonicframe.functions import arrays
from sonicframe.session import cut_lineage

ROUND_DECIMALS = 9
# Slack added to a k-th distance before comparing it with the covered radius; larger than the
# rounding step's half-width, so rounding cannot reorder a covered and an uncovered row.
PROOF_SLACK = 1e-9
MAX_ROUNDS = 40
# Corpus rows per bucket above which a bucket is split over several salts.
SALT_ROWS = 50_000
# Rounds whose pending set stays cached; later rounds checkpoint, so lineage never grows long.
CACHED_ROUNDS = 2
MAX_DIM = 65536


def axis_stats(corpus: DataFrame, vec: str) -> tuple[int, float | None, float | None, int]:
    """(axis, min, max, rows) for the dimension of largest variance, from one aggregation pass."""
    rows = (
        corpus.select(F.posexplode(vec).alias("dim", "x"))
        .groupBy("dim")
        .agg(F.var_pop("x").alias("v"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n"))
        .collect()
    )
    if len(rows) > MAX_DIM:
        raise ValueError(f"vectors of {len(rows)} dimensions exceed the supported {MAX_DIM}")
    if not rows:
        return 0, None, None, 0
    best = max(rows, key=lambda r: ((r["v"] if r["v"] is not None and r["v"] == r["v"] else -1.0), -r["dim"]))
    return int(best["dim"]), best["lo"], best["hi"], int(best["n"])


def trim_duplicates(corpus: DataFrame, key: str, vec: str, keep: int, group_cols=()) -> DataFrame:
    """Keep the ``keep`` smallest keys of every group of identical vectors (per group columns).

    Planned as a window group limit, which also cuts each group to ``keep`` rows per task before the
    shuffle.
    """
    w = Window.partitionBy(*group_cols, vec).orderBy(key)
    return corpus.withColumn("_dup", F.row_number().over(w)).where(F.col("_dup") <= keep).drop("_dup")


def exact_knn(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    query_key: str = "file",
    corpus_key: str = "file",
    query_vec: str = "vector",
    corpus_vec: str = "vector",
    exclude_self: bool = False,
    group_cols=(),
    out_query: str = "file",
    out_neighbor: str = "neighbor",
    query_k: str | None = None,
    max_k: int | None = None,
    salt_rows: int = SALT_ROWS,
) -> DataFrame:
    """The k nearest corpus rows of every query: ``out_query, *group_cols, rank, out_neighbor, distance``.

    ``group_cols`` restrict neighbours to corpus rows with equal group values (used for hash buckets).
    With ``exclude_self`` a corpus row whose key equals the query key is skipped. ``query_k`` names
    a column of per-query neighbour counts, at most ``max_k``; the band is still sized for ``k``, so
    a few queries asking for many neighbours widen only their own search. Queries with fewer
    possible neighbours than asked get all of them. A bucket holding more than ``salt_rows``
    corpus rows (a dense cluster, or a band covering everything) is split over several salts with
    its queries replicated to each, so no single task joins the whole bucket.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    groups = list(group_cols)
    axis, lo, hi, n = axis_stats(corpus, corpus_vec)
    if not n:
        return spark.createDataFrame([], _schema(queries, corpus, query_key, corpus_key, groups, out_query, out_neighbor))
    q = queries.select(
        F.col(query_key).alias("_q"), F.col(query_vec).alias("_qv"), *groups,
        (F.col(query_k).cast("int") if query_k else F.lit(k)).alias("_k"),
    ).withColumn("_qs", F.col("_qv")[axis]).persist(StorageLevel.MEMORY_AND_DISK)
    held = [q]
    c = corpus.select(F.col(corpus_key).alias("_c"), F.col(corpus_vec).alias("_cv"), *groups)
    keep = max(k, max_k or k) + (1 if exclude_self else 0)
    c = trim_duplicates(c, "_c", "_cv", keep, groups).withColumn("_cs", F.col("_cv")[axis])
    c = c.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(c)
    # A query that has seen every corpus row of its group is exact whatever the distances.
    sizes = None
    if groups and not exclude_self:
        sizes = c.groupBy(*groups).agg(F.count(F.lit(1)).alias("_gn")).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(sizes)
    lo, hi = float(lo), float(hi)
    span = hi - lo
    width = span * 4.0 * (k + 1) / n if span > 0 else 1.0
    if width <= 0:
        width = 1.0

    def bucket(col, level):
        return F.floor(col / (F.lit(width) * F.pow(F.lit(4.0), level.cast("double")))).cast("bigint")

    slack = F.lit(2 * PROOF_SLACK)
    # Every pending query carries a search level (bucket width = width * 4^level) and, once it has
    # seen k rows, a proven bound on its k-th distance; a bounded query searches exactly its band.
    pending = q.withColumn("_lv", F.lit(0)).withColumn("_bound", F.lit(None).cast("double"))
    levels = [0]
    done = []
    for round_no in range(MAX_ROUNDS):
        w = F.lit(width) * F.pow(F.lit(4.0), F.col("_lv").cast("double"))
        b = bucket(F.col("_qs"), F.col("_lv"))
        lo_b = F.when(F.col("_bound").isNull(), b - 1).otherwise(
            F.floor((F.col("_qs") - F.col("_bound") - slack) / w).cast("bigint"))
        hi_b = F.when(F.col("_bound").isNull(), b + 1).otherwise(
            F.floor((F.col("_qs") + F.col("_bound") + slack) / w).cast("bigint"))
        ranged = pending.withColumn("_lo", lo_b).withColumn("_hi", hi_b)
        qx = ranged.withColumn("_nb", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
        cx = c.withColumn("_lv", F.explode(F.array(*[F.lit(v) for v in levels]))).withColumn(
            "_nb", bucket(F.col("_cs"), F.col("_lv"))
        )
        if n > salt_rows:
            qx, cx = _salt_hot_buckets(qx, cx, groups + ["_lv", "_nb"], salt_rows)
        else:
            qx, cx = qx.withColumn("_salt", F.lit(0)), cx.withColumn("_salt", F.lit(0))
        pairs = qx.join(cx, groups + ["_lv", "_nb", "_salt"], "inner")
        if exclude_self:
            pairs = pairs.where(F.col("_q") != F.col("_c"))
        pairs = (
            pairs.withColumn("distance", arrays.euclidean("_qv", "_cv"))
            .where(F.col("distance").isNotNull())
            .withColumn("_dr", F.round("distance", ROUND_DECIMALS))
        )
        order = Window.partitionBy("_q", *groups).orderBy("_dr", "_c")
        # The literal bound lets Spark cut each query's candidates before the shuffle (window group
        # limit); the per-query bound then applies exactly.
        top = (
            pairs.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= F.lit(max(k, max_k or k)))
            .where(F.col("rank") <= F.col("_k"))
            .select("_q", *groups, "rank", "_c", "distance", "_dr")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(top)
        covered = F.least(F.col("_qs") - F.col("_lo") * w, (F.col("_hi") + 1) * w - F.col("_qs"))
        covers_all = (F.col("_lo") * w <= F.lit(lo)) & ((F.col("_hi") + 1) * w > F.lit(hi))
        found = top.groupBy("_q", *groups).agg(F.count(F.lit(1)).alias("_n"), F.max("distance").alias("_kmax"),
                                               F.max("_dr").alias("_kth"))
        n_found = F.coalesce(F.col("_n"), F.lit(0))
        ok = covers_all | ((n_found >= F.col("_k")) & (F.col("_kth") + F.lit(PROOF_SLACK) < covered))
        if sizes is not None:
            ok = ok | (n_found >= F.coalesce(F.col("_gn"), F.lit(0)))
        new_bound = F.when(n_found >= F.col("_k"), F.col("_kmax") + F.lit(PROOF_SLACK))
        # Level whose bucket width makes the bounded band about ten buckets wide.
        bound_level = F.greatest(
            F.lit(0),
            F.ceil(F.log(4.0, F.greatest(new_bound / F.lit(4.0 * width), F.lit(1e-300)))).cast("int"),
        )
        next_level = F.when(new_bound.isNotNull(), bound_level).otherwise(F.col("_lv") + 2).cast("int")
        seen = ranged.join(found, ["_q", *groups], "left")
        if sizes is not None:
            seen = seen.join(sizes, groups, "left")
        status = seen.select(
            "_q", *groups, "_qv", "_qs", "_k", ok.alias("_ok"), next_level.alias("_next"), new_bound.alias("_nbound"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(status)
        summary = status.where(~F.col("_ok")).groupBy("_next").count().collect()
        if not summary:
            done.append(top)
            break
        levels = sorted({int(r["_next"]) for r in summary})
        keep = status.where("_ok").select("_q", *groups)
        finished = top.join(keep, ["_q", *groups], "left_semi")
        still = status.where(~F.col("_ok")).select(
            "_q", "_qv", *groups, "_k", "_qs", F.col("_next").alias("_lv"), F.col("_nbound").alias("_bound")
        )
        if round_no >= CACHED_ROUNDS:
            done.append(cut_lineage(finished))
            pending = cut_lineage(still)
        else:
            done.append(finished)
            pending = still
    else:
        raise RuntimeError("exact_knn did not converge")

    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    answer = cut_lineage(
        result.select(
            F.col("_q").alias(out_query),
            *groups,
            F.col("rank").cast("int").alias("rank"),
            F.col("_c").alias(out_neighbor),
            "distance",
        )
    )
    for df in held:
        df.unpersist()
    return answer


def _salt_hot_buckets(qx: DataFrame, cx: DataFrame, keys: list[str], salt_rows: int):
    """Give every row a ``_salt``: 0 in ordinary buckets; in a bucket over ``salt_rows`` corpus rows,
    corpus rows spread over ``ceil(rows / salt_rows)`` salts by key hash and queries replicated to all.

    The hot-bucket list is at most (corpus rows / salt_rows) rows, checked before it is joined.
    """
    sizes = cx.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.where(F.col("_size") > salt_rows).select(
        *keys, F.ceil(F.col("_size") / F.lit(float(salt_rows))).cast("int").alias("_salts")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    if hot.isEmpty():
        hot.unpersist()
        return qx.withColumn("_salt", F.lit(0)), cx.withColumn("_salt", F.lit(0))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    cx = cx.join(hot, keys, "left").withColumn("_salt", F.pmod(F.xxhash64("_c"), salts).cast("int")).drop("_salts")
    qx = qx.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    return qx, cx


def _schema(queries, corpus, query_key, corpus_key, groups, out_query, out_neighbor):
    fields = [T.StructField(out_query, queries.schema[query_key].dataType)]
    fields += [queries.schema[g] for g in groups]
    fields += [
        T.StructField("rank", T.IntegerType()),
        T.StructField(out_neighbor, corpus.schema[corpus_key].dataType),
        T.StructField("distance", T.DoubleType()),
    ]
    return T.StructType(fields)


def nearest_to_vector(corpus: DataFrame, vector: list[float], k: int, key: str = "file", vec: str = "scaled") -> DataFrame:
    """The k corpus rows nearest one query vector: ``rank, key, distance``.

    The query is a literal, so this is a projection plus a distributed top-k (each task keeps its k
    best rows before a single final merge of at most k rows per task).
    """
    q = F.array(*[F.lit(float(v)) for v in vector])
    scored = corpus.select(F.col(key), arrays.euclidean(F.col(vec), q).alias("distance")).withColumn(
        "_dr", F.round("distance", ROUND_DECIMALS)
    )
    top = scored.orderBy("_dr", key).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("_dr", key)).cast("int")).select(
        "rank", key, "distance"
    )
