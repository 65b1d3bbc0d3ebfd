"""Nearest neighbours of every row when vectors have one component: they stand next to each other in order.

Distinct values are numbered in order over the whole table and cut into blocks; each block borrows the
few values before and behind it. One pass over the blocks then answers all values at once, however
unevenly they are spread. Rows of one value share its answer, so a value held by a third of all rows
is searched once. The same order finds the nearest rows that a query has not taken yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.operators import neighbors
from sonicframe.operators.ranking import global_rank
from sonicframe.session import cut_lineage

BLOCK = 4096


def nearest_in_order(corpus: DataFrame, k: int, exclude_self: bool = False, key: str = "file", vec: str = "scaled") -> DataFrame:
    """The same rows as ``neighbors.exact_knn(corpus, corpus, k)``: ``key, rank, neighbor, distance``.

    ``vec`` holds arrays of one number, none null or NaN.
    """
    reach = k + 1 if exclude_self else k
    rows = corpus.select(F.col(key).alias("key"), F.col(vec)[0].alias("x"))
    # no row needs more than the first few keys of a value
    values = neighbors.trim_duplicates(rows, "key", "x", reach).groupBy("x").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    numbered = global_rank(values, [F.col("x")], "at")
    blocks = F.array_distinct(F.transform(F.array(F.lit(-reach), F.lit(0), F.lit(reach)), lambda d: F.floor((F.col("at") + d) / BLOCK)))
    beside = Window.partitionBy("block").orderBy("at").rowsBetween(-reach, reach)
    around = numbered.withColumn("block", F.explode(blocks)).withColumn("near", F.collect_list(F.struct("x", "at", "keys")).over(beside))
    around = around.where(F.col("block") == F.floor(F.col("at") / BLOCK))

    def ranked(value):
        gap = F.abs(value["x"] - F.col("x"))
        return F.transform(value["keys"], lambda name: F.struct(F.round(gap, neighbors.ROUND_DECIMALS).alias("r"), name.alias("key"), gap.alias("d")))

    best = F.slice(F.array_sort(F.flatten(F.transform("near", ranked))), 1, reach)
    answers = around.select("x", "at", best.alias("best"), F.element_at("near", 1).alias("low"), F.element_at("near", -1).alias("high"))
    # Values past the borrowed ones could only tie by rounding; such a value is searched the general way.
    farthest = F.array_max(F.transform("best", lambda b: b["d"])) + neighbors.PROOF_SLACK
    open_below = (F.col("at") - F.col("low.at") == reach) & (F.col("x") - F.col("low.x") <= farthest)
    open_above = (F.col("high.at") - F.col("at") == reach) & (F.col("high.x") - F.col("x") <= farthest)
    answers = cut_lineage(answers.select("x", "best", (open_below | open_above).alias("open")))

    found = rows.join(answers.where("not open"), "x").select("key", F.slice(F.filter("best", lambda b: (b["key"] != F.col("key")) | F.lit(not exclude_self)), 1, k).alias("best"))
    result = found.select(F.col("key").alias(key), F.posexplode("best").alias("i", "b")).select(
        key, (F.col("i") + 1).alias("rank"), F.col("b.key").alias("neighbor"), F.col("b.d").alias("distance")
    )
    left = answers.where("open").select("x")
    if left.isEmpty():
        return result
    queries = corpus.select(key, vec).join(left, F.col(vec)[0] == F.col("x"), "left_semi")
    return result.unionByName(
        neighbors.exact_knn(queries, corpus, k, query_key=key, corpus_key=key, query_vec=vec, corpus_vec=vec, exclude_self=exclude_self)
    )


def _free_places(queries: DataFrame, taken: DataFrame, corpus: DataFrame, k: int, upward: bool) -> DataFrame:
    """The first k free rows of ``corpus`` on one side of each query: ``query, key, x, distance, last``.

    Upward from the query's own value, or downward below it; rows of one value come in the order of their keys.
    """
    points = corpus.select("key", "x", F.lit(None).cast(queries.schema["query"].dataType).alias("query")).unionByName(
        queries.select(F.lit(None).cast("string").alias("key"), "x", "query")
    )
    is_row = F.col("key").isNotNull()
    order = [F.col("x"), is_row] if upward else [F.col("x").desc(), is_row.desc()]
    placed = global_rank(points, [*order, F.col("key"), F.col("query")], "at", is_row)
    rows, asked = placed.where(is_row).select("key", "x", "at"), placed.where(~is_row).select("query", F.col("x").alias("from"), F.col("at").alias("start"))
    # Free places between the query and each taken one; the n-th free place lies behind all with fewer than n.
    ahead = taken.join(rows.select("key", "at"), "key").join(asked, "query").where("at > start")
    nth = F.row_number().over(Window.partitionBy("query").orderBy("at"))
    free = ahead.select("query", (F.col("at") - F.col("start") - nth).alias("free"))
    passed = free.groupBy("query").agg(F.array(*(F.count(F.when(F.col("free") <= n, 1)) for n in range(k))).alias("passed"))
    none = F.array_repeat(F.lit(0).cast("bigint"), k)
    wanted = asked.join(passed, "query", "left").select("query", "from", "start", F.posexplode(F.coalesce("passed", none)).alias("n", "skip"))
    places = wanted.select("query", "from", (F.col("n") == k - 1).alias("last"), (F.col("start") + 1 + F.col("n") + F.col("skip")).alias("at"))
    return places.join(rows, "at").select("query", "key", "x", F.abs(F.col("x") - F.col("from")).alias("distance"), "last")


def nearest_free(queries: DataFrame, taken: DataFrame, corpus: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The k rows of ``corpus`` nearest to each query, without those that it has ``taken``.

    ``queries`` holds ``query, x``, ``corpus`` ``key, x`` and ``taken`` ``query, key``, each pair once. Rows are numbered in order, so
    that only k rows on either side of a query are looked up, however many it has taken. Returns
    ``query, rank, key, distance``, and the queries left out because rows behind the last one looked up may tie by rounding.
    """
    near = _free_places(queries, taken, corpus, k, True).unionByName(_free_places(queries, taken, corpus, k, False))
    near = near.withColumn("r", F.round("distance", neighbors.ROUND_DECIMALS))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("r", "key")))
    kth = F.max(F.when(F.col("rank") <= k, F.col("r"))).over(Window.partitionBy("query"))
    found = ranked.withColumn("unsure", F.col("last") & (F.col("r") <= kth)).where((F.col("rank") <= k) | F.col("unsure"))
    found = cut_lineage(found.select("query", "rank", "key", "distance", "x", "unsure"))
    # Different values can only tie by rounding if they lie in the same narrow cell or in adjoining ones.
    cell = F.floor(F.col("x") / (2 * neighbors.PROOF_SLACK))
    beside = corpus.select("x", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    crowded = beside.groupBy("cell").agg(F.min("x").alias("low"), F.max("x").alias("high")).where("low < high")
    left = cut_lineage(found.where("unsure").withColumn("cell", cell).join(crowded, "cell", "left_semi").select("query").distinct())
    return found.where(F.col("rank") <= k).join(left, "query", "left_anti").select("query", "rank", "key", "distance"), left
