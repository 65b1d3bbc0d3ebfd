"""From band keys to groups of similar items, without listing all pairs of a crowded bucket.

Items that share a band key are candidates. First, each item is compared with a few centres of its
buckets; a large group of copies falls into one component this way at the cost of a few comparisons
per item. Then only pairs whose items still lie in different components are compared, so that no link
between groups is lost: in small buckets directly, in crowded ones by the rarest items they share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.llm.components import connected_components, release_shuffles, stored
from sonicframe.llm.minhash import SKETCH_COLUMNS, SKETCH_SLACK
from sonicframe.llm.text import slices
from sonicframe.session import scratch_location
from sonicframe.sources.tables import persist_and_reload

#: Rounds of comparing items with the centres of their buckets, all but the first in crowded buckets
#: only, and comparisons per item and round.
ROUNDS = 4
TRIES = 4
#: Up to this many items, the pairs of a bucket are compared directly.
SMALL_BUCKET = 64

#: The sorted distinct hashes of a text's shingles.
Items = Callable[[str], np.ndarray]


def bucket_members(banded: DataFrame, name: str) -> DataFrame:
    """Rows (key, id) of the buckets that hold more than one item, written to the shared folder.

    One shuffle of ``banded (key, id)``; rows may repeat. A bucket's rows are sorted and spilled, not held.
    """
    bucket = Window.partitionBy("key")
    marked = banded.withColumns({"low": F.min("id").over(bucket), "high": F.max("id").over(bucket)})
    return persist_and_reload(marked.where("low <> high").select("key", "id"), scratch_location(banded.sparkSession, name))


def candidate_filter(ids: DataFrame, bits: int = 25) -> Callable[[np.ndarray], np.ndarray]:
    """A test for arrays of ids that is true for all of ``ids`` and for few others.

    It holds 2^bits bits whatever the number of ids, so it can go to every task. It only spares
    work: what passes wrongly must still be joined away.
    """
    place = F.pmod(F.col("id"), F.lit(1 << bits))
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("b"))
    table = np.zeros((2 + (1 << bits) // 32_768, 4096), dtype=np.uint8)
    for row in parts.collect():
        table[row["n"]] = np.frombuffer(row["b"], dtype=np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def test(values: np.ndarray) -> np.ndarray:
        at = values % (1 << bits)  # bucket 1 holds the positions from 1 on, bucket 0 only those up to 0
        at = np.where(at > 0, at - 1 + 32_768, 0)
        return (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    return test


def _distance(a: str, b: str):
    return F.expr(" + ".join(f"bit_count({a}.{s} ^ {b}.{s})" for s in SKETCH_COLUMNS))


def _labelled(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Add each item's component, and keep only buckets that hold more than one."""
    if components is None:
        return members.withColumn("component", F.col("id"))
    found = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = found.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return found.join(mixed.where("low <> high").select("key"), "key")


def _nearest_centres(members: DataFrame, turn: int) -> DataFrame:
    """For each item up to TRIES candidates: of its buckets' centres, which change each turn, the most alike."""
    order = F.struct(F.xxhash64("id", "key", F.lit(turn)).alias("o"), "id", "component", *SKETCH_COLUMNS)
    centres = members.groupBy("key").agg(F.min(order).alias("c")).select("key", "c.*")
    near = members.alias("m").join(centres.alias("c"), "key").where("m.component <> c.component")
    near = near.select(F.col("m.id").alias("a"), F.struct(_distance("m", "c").alias("d"), F.col("c.id").alias("b")).alias("to"))
    best = near.where(F.col("to.d") <= SKETCH_SLACK).groupBy("a").agg(F.sort_array(F.collect_set("to")).alias("to"))
    return best.select("a", F.explode(F.slice("to", 1, TRIES)).alias("to")).select("a", "to.b").distinct()


class _Memory(dict):
    """The sets of texts met so far, as texts come up in many pairs; emptied at ``most`` items (32 MB)."""

    def __init__(self, items_of: Items, most: int = 4_000_000) -> None:
        super().__init__()
        self.items_of, self.most, self.held = items_of, most, 0

    def __missing__(self, text: str) -> np.ndarray:
        if self.held > self.most:
            self.clear()
            self.held = 0
        found = self[text] = self.items_of(text)
        self.held += len(found)
        return found


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, items_of: Items) -> DataFrame:
    """The pairs (a, b) whose full sets meet ``100 * intersection >= percent * union``."""
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("content").alias("x")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("content").alias("y")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Memory(items_of)
        for batch in slices(batches):
            alike = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                left, right = known[x], known[y]
                shared = len(np.intersect1d(left, right, assume_unique=True))
                alike.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint").distinct()


def _items(sets: DataFrame, items_of: Items) -> DataFrame:
    """(id, version, item): one row per item; texts that share an id are versions of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [items_of(x).view(np.int64) for x in batch.column("content").to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("version").take(rows), pa.array(np.concatenate(found))], ["id", "version", "item"]
            )

    return sets.select("id", F.xxhash64("content").alias("version"), "content").mapInArrow(run, "id bigint, version bigint, item bigint")


def _rarest_items(sets: DataFrame, percent: int, items_of: Items) -> DataFrame:
    """(id, n, at, item): the start of each set in order from rare to frequent items, without unshared ones.

    ``n`` is the set's size and ``at`` the item's place from 0. Sets that are alike share an item of these.
    """
    items = _items(sets, items_of)
    uses = items.groupBy("item").agg(F.count("*").alias("uses"))
    order = F.sort_array(F.collect_list(F.struct("uses", "item")))
    ordered = items.join(uses, "item").groupBy("id", "version").agg(order.alias("order")).withColumn("n", F.size("order"))
    start = F.slice("order", 1, F.floor((100 - percent) * F.col("n") / 100).cast("int") + 1)
    return ordered.select("id", "n", F.posexplode(start).alias("at", "o")).where("o.uses > 1").select("id", "n", "at", "o.item")


def _sized(members: DataFrame) -> DataFrame:
    """Add the number of items in each row's bucket."""
    return members.withColumn("size", F.count("*").over(Window.partitionBy("key")))


def _links_left(members: DataFrame, sets: DataFrame, percent: int, items_of: Items) -> DataFrame:
    """All links between items that still lie in different components.

    In crowded buckets only items with a similar sketch beside them are looked at. Variants of one text
    share most of their set, and so many buckets, without being alike. They are told apart by their
    rarest items: after the first one that two sets share, enough must be left of both.
    """
    sized = _sized(members)
    small, crowded = sized.where(F.col("size") <= SMALL_BUCKET), sized.where(F.col("size") > SMALL_BUCKET)
    apart = F.expr("x.key = y.key and x.component <> y.component") & (_distance("x", "y") <= SKETCH_SLACK)
    pairs = small.alias("x").join(small.alias("y"), apart & F.expr("x.id < y.id")).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    rest = crowded.alias("x").join(crowded.alias("y"), apart, "left_semi").select("id", "component").distinct()
    rest, count = stored(rest)
    if count:
        rarest = _rarest_items(sets.join(rest, "id", "left_semi"), percent, items_of)
        rarest = rarest.join(rest.join(sets.select("id", *SKETCH_COLUMNS), "id"), "id")
        enough = F.expr(f"{100 + percent} * least(x.n - x.at, y.n - y.at) >= {percent} * (x.n + y.n)")
        test = F.expr("x.id < y.id and x.component <> y.component") & enough & (_distance("x", "y") <= SKETCH_SLACK)
        more = rarest.alias("x").join(rarest.alias("y"), (F.col("x.item") == F.col("y.item")) & test)
        pairs = pairs.union(more.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    return _confirmed(pairs.distinct(), sets, percent, items_of)


def link_groups(members: DataFrame, sets: DataFrame, percent: int, items_of: Items) -> DataFrame:
    """Components of the links among items that share a bucket: (id, component).

    ``members`` has (key, id), ``sets`` has (id, content, sketch columns): the text of each item, of
    which ``items_of`` makes its sorted set, and the set's sketch. Items without a link are absent.
    """
    members = members.distinct().join(sets.select("id", *SKETCH_COLUMNS).dropDuplicates(), "id")
    components = None

    def joined(links: DataFrame) -> DataFrame | None:
        """The components with new links added; earlier components stand for the links that made them."""
        found, count = stored(links)
        if not count:
            return components
        joint = connected_components(found if components is None else found.union(components))
        release_shuffles(joint.sparkSession)
        return joint

    crowded = members
    for turn in range(ROUNDS):
        left = _labelled(crowded, components)
        if turn == 1:
            left = _sized(left).where(F.col("size") > SMALL_BUCKET).drop("size")
        left, count = stored(left)
        if not count:
            break
        if turn == 1:
            crowded = left.drop("component")
        components = joined(_confirmed(_nearest_centres(left, turn), sets, percent, items_of))
    left, count = stored(_labelled(members, components))
    if count:
        components = joined(_links_left(left, sets, percent, items_of))
    return members.select("id", F.col("id").alias("component")).limit(0) if components is None else components
