"""Shared beginnings of conversations as a tree, with totals of every subtree.

Each different sequence of first turns is a node; a conversation passes all
nodes from the root to its own end. Tokens of a shared beginning need to be
computed once only, so the tree shows what a cache of prefixes saves.

Subtree totals come from an Euler tour. Every node has an arc in and an arc out,
each arc knows the next one, and a node's subtree is what lies between its two
arcs. The tour is ranked by pointer jumping: first up to sparse marked arcs, then
along these alone, which are marked again, until few are left. Running sums over
the ranked arcs then give the totals of all subtrees at once, however deep or wide
the tree is.

No conversation, node or set of siblings has to fit into one task: places, running
sums and siblings are found over sorted ranges of all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import scratch_path

# Rows whose running sum one task forms.
SPAN = 65_536
# One arc in so many is marked; so few marked arcs are ranked in one task.
SPARSE = 16
FEW = 100_000
KEY = ["depth", "k1", "k2"]
PARENT = ["depth", "p1", "p2"]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, f"trie-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, order: list[Column], ranges: list[Column], name: str) -> DataFrame:
    """All rows with their ``number`` from 0 in ``order``. ``ranges`` deals them
    to tasks and must agree with the order."""
    placed = _written(rows.repartitionByRange(*ranges).sortWithinPartitions(*order)
                      .withColumn("place", F.monotonically_increasing_id()), name)
    # The id holds the task in its upper bits and the place there in the lower 33.
    # The driver adds up one count per task.
    task = F.shiftright("place", 33)
    sizes = placed.groupBy(task.alias("task")).count().orderBy("task").collect()
    starts = [(r["task"], start) for r, start in zip(sizes, accumulate((r["count"] for r in sizes), initial=0))]
    before = F.broadcast(rows.sparkSession.createDataFrame(starts, "task long, start long"))
    return placed.withColumn("task", task).join(before, "task") \
        .withColumn("number", F.col("place") - F.shiftleft("task", 33) + F.col("start")).drop("task", "place", "start")


def running(rows: DataFrame, keys: list[str], place: str, values: list[str], total: Callable[[str], Column],
            add: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its running total by ``place``
    within ``keys``. Totals are formed within spans of places and then added up."""
    rows = rows.withColumn("span", F.floor(F.col(place) / SPAN))
    here = Window.partitionBy(*keys, "span").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*keys, "span").agg(*(total(v).alias(v) for v in values)) \
        .select(*keys, "span", *(F.coalesce(total(v).over(before), F.lit(0)).alias(f"{v}_before") for v in values))
    return rows.withColumns({v: total(v).over(here) for v in values}).join(spans, [*keys, "span"]) \
        .withColumns({v: add(F.col(v), F.col(f"{v}_before")) for v in values}) \
        .drop("span", *(f"{v}_before" for v in values))


def turns_in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: turns with their place from 1 in their
    conversation. Null turns come first, ties go by role and text, repeated rows
    stay. Null roles and texts are empty; rows without a conversation are left out."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    columns = ["conv_id", "turn", "role"]
    all_ = numbered(rows, [F.col(c) for c in [*columns, "text"]], [F.col(c) for c in columns] + [F.left("text", F.lit(32))], "turns")
    first = all_.groupBy("conv_id").agg(F.min("number").alias("first"))
    return all_.join(first, "conv_id").select("conv_id", (F.col("number") - F.col("first") + 1).alias("place"), "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and node on its way: ``conv_id``, the node's key
    (depth and a 128-bit hash of all turns so far), its parent's, the size of
    its last text and whether the conversation ends there."""
    own = [F.xxhash64(F.lit(seed), "place", "role", "text") for seed in (1, 2)]
    hashed = _written(turns.select("conv_id", "place", own[0].alias("t1"), own[1].alias("t2"),
                                   F.octet_length("text").cast("long").alias("bytes")), "hashes") \
        .withColumns({"k1": F.col("t1"), "k2": F.col("t2")})
    # Each turn's hash depends on its place, so together they stand for the sequence.
    hashed = running(hashed, ["conv_id"], "place", ["k1", "k2"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    last = hashed.groupBy("conv_id").agg(F.max("place").alias("length"))
    known = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).union(last.select("conv_id")).distinct() \
        .join(last, "conv_id", "left").select("conv_id", F.coalesce("length", F.lit(0)).alias("length"))
    zero = F.lit(0).cast("long")
    root = known.select("conv_id", zero.alias("depth"), zero.alias("k1"), zero.alias("k2"), F.lit(None).cast("long").alias("p1"),
                        F.lit(None).cast("long").alias("p2"), zero.alias("bytes"), (F.col("length") == 0).alias("ends"))
    return root.unionByName(hashed.join(last, "conv_id").select(
        "conv_id", F.col("place").alias("depth"), "k1", "k2", F.col("k1").bitwiseXOR(F.col("t1")).alias("p1"),
        F.col("k2").bitwiseXOR(F.col("t2")).alias("p2"), "bytes", (F.col("place") == F.col("length")).alias("ends")))


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's pieces, which follow one another, comma-joined."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(KEY, node)) | {"ends_sha256": digest.hexdigest()}], schema=schema)

    schema = pa.schema([(c, pa.int64()) for c in KEY] + [("ends_sha256", pa.string())])
    for batch in batches:
        for *key, piece in zip(*(batch.column(c).to_pylist() for c in [*KEY, "piece"])):
            if key != node:
                if node is not None:
                    yield row()
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
    if node is not None:
        yield row()


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids ending at each node. Ids are joined in short
    pieces by many tasks; only their hashing, which has to go in order, is left to
    one task a node, and it holds one piece at a time."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ends.groupBy(*KEY, F.shiftright("conv_id", 10).alias("part")).agg(F.array_join(ids, ",").alias("piece"))
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "part") \
        .mapInArrow(_hash_pieces, "depth long, k1 long, k2 long, ends_sha256 string")


def _follow(arcs: DataFrame, name: str) -> DataFrame:
    """``arc, end, hops``: where each arc's pointers lead and how far that is.
    ``next`` is null in an arc whose ``end`` is reached. Each round doubles the
    distance looked ahead; an arc is the next one of at most one other."""
    arcs = _written(arcs, name)
    while not arcs.where(F.col("next").isNotNull()).isEmpty():
        ahead = arcs.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("end").alias("far"), F.col("hops").alias("more"))
        arcs = _written(arcs.join(ahead, "next", "left").select(
            "arc", F.col("then").alias("next"), F.coalesce("far", "end").alias("end"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")), name)
    return arcs.drop("next")


def _rank_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``arc, rest``: steps from each arc to the last one, by pointer jumping in memory."""
    schema = pa.schema([(c, pa.int64()) for c in ("arc", "next", "hops")])
    arcs = pa.Table.from_batches(batches, schema).sort_by("arc")
    arc, rest = arcs["arc"].to_numpy(), np.append(arcs["hops"].to_numpy(), 0)
    # The last arc has no row; it stands behind all others and points to itself.
    to = np.append(np.searchsorted(arc, arcs["next"].to_numpy()), len(arc))
    to[:-1][~np.isin(arcs["next"].to_numpy(), arc)] = len(arc)
    while (to < len(arc)).any():
        rest, to = rest + rest[to], to[to]
    yield pa.RecordBatch.from_arrays([pa.array(arc), pa.array(rest[:-1])], ["arc", "rest"])


def _steps_to_last(arcs: DataFrame, last: int, sparse: int, level: int = 0) -> DataFrame:
    """``arc, rest``: steps from each arc to the last one, given ``arc, next, hops``."""
    marked = lambda arc: (F.pmod(F.xxhash64(arc, F.lit(level)), F.lit(sparse)) == 0) | (F.col(arc) == last)
    to_mark = _follow(arcs.select("arc", F.when(~marked("next"), F.col("next")).alias("next"), F.col("next").alias("end"), "hops"), "steps")
    between = to_mark.where(marked("arc")).select("arc", F.col("end").alias("next"), "hops")
    if between.count() <= FEW:
        rest = between.repartition(1).mapInArrow(_rank_few, "arc long, rest long")
    else:
        rest = _steps_to_last(between, last, sparse, level + 1)
    return to_mark.join(rest.withColumnRenamed("arc", "end"), "end", "left") \
        .select("arc", (F.col("hops") + F.coalesce("rest", F.lit(0))).alias("rest"))


def tour_positions(arcs: DataFrame, n: int, last: int, sparse: int = SPARSE) -> DataFrame:
    """``arc, position`` for a tour of ``n`` arcs given as ``arc, next``; ``last``
    is its final arc, without a next one."""
    one = F.lit(1).cast("long")
    ranked = _steps_to_last(arcs.where(F.col("next").isNotNull()).withColumn("hops", one), last, sparse)
    return ranked.select("arc", (F.lit(n - 1) - F.col("rest")).alias("position")) \
        .unionByName(arcs.where(F.col("arc") == last).select("arc", F.lit(n - 1).cast("long").alias("position")))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node: ``conv_id`` (the least conversation that passes it),
    ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` of its subtree (all but one passing
    conversation's bytes of its last text), and ``ends_sha256``, a digest of the
    conversations that end there.

    ``turns`` is as :func:`turns_in_order` gives it; ``conversations`` lists the
    ids, also of conversations without turns, which end at the root. Without any
    conversation there are no nodes. Other columns are ignored."""
    prefixes = _written(_prefixes(turns, conversations), "prefixes")
    distinct = prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.any_value(c).alias(c) for c in ("p1", "p2", "bytes")))
    # Siblings get numbers in a row, the root number 0.
    order = [F.col(c) for c in [*PARENT, "k1", "k2"]]
    nodes = numbered(distinct, order, order, "nodes").withColumnRenamed("number", "node")
    n = nodes.count()
    if not n:
        return prefixes.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, "
                                                     "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    families = nodes.where("depth > 0").groupBy(*PARENT).agg(
        F.min("node").alias("first"), F.max("node").alias("youngest"), F.count("*").alias("n_children"))
    parents = families.select((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"), "first", "youngest", "n_children") \
        .join(nodes.select(*KEY, F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), KEY)
    up = parents.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), "youngest", "parent", "parent_conv_id")
    down = parents.select(F.col("parent").alias("node"), "first", "n_children")
    own_savings = (F.col("n_convs") - 1) * F.col("bytes")
    tree = _written(nodes.join(up, PARENT, "left").join(down, "node", "left").select(
        "node", *KEY, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "first", "youngest", "parent", own_savings.alias("saved")), "tree")

    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    after = F.when(F.col("node") < F.col("youngest"), enter + 2).otherwise(2 * F.col("parent") + 1)
    arcs = tree.select(F.explode(F.array(
        F.struct(enter.alias("arc"), F.coalesce(2 * F.col("first"), leave).alias("next")),
        F.struct(leave.alias("arc"), after.alias("next")))).alias("a")).select("a.*")
    placed = tour_positions(arcs, 2 * n, last=1).withColumn("node", F.shiftright("arc", 1))
    going_in = F.col("arc") % 2 == 0
    leaf = (F.col("n_children") == 0).cast("long")
    values = _written(placed.join(tree.select("node", leaf.alias("leaf"), "saved"), "node").select(
        "node", "position", *(F.when(going_in, F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved"))), "values")
    sums = running(values, [], "position", ["leaf", "saved"], F.sum, lambda a, b: a + b)
    # A subtree's sum grows from its arc in, which counts the node itself, to its arc out.
    grown = sums.groupBy("node").agg(*((F.max(c) - F.min(c)).alias(f"{c}_below") for c in ("leaf", "saved")))
    ends = _end_digests(prefixes.where("ends").select(*KEY, "conv_id"))
    return tree.join(grown, "node").join(ends, KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaf_below") + leaf).alias("n_leaves"),
        (F.col("saved_below") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
