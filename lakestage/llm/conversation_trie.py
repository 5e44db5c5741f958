"""Conversations that start alike, as a trie of shared turns with totals of every subtree.

A node is a sequence of first turns.  Its key combines a hash of each turn and
its place, so the key of the sequence without the last turn follows from it, and
no task needs a whole conversation.  A node is named after its smallest member.

Totals of subtrees come from centroid decomposition of the forest of parent
edges: a component is split at its centroid, again and again, until every node
has been one.  Then, from the smallest components up, each centroid's total is
added to the nodes on its path to the component's top.  Every node is on
logarithmically many such paths, however deep or wide the trie is.

What only one conversation continues is a chain without savings and with one
leaf; its first node stands for it.  Of the rest, nodes with more than
``LARGE`` turns at or below them are split off first: what they leave are
components that fit a task, and with those components' totals they form a small
forest of their own.

Null roles and texts read as empty.  Turns without a conversation id are left
out.  Turns of equal number are ordered by role, then by a hash of the text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.ordered import numbered
from lakestage.plans.workspace import new_run_folder

LARGE = 200_000
ID_RANGE_BITS = 14  # conversation ids whose upper bits are equal are listed together
NAMES = "conv_id bigint, depth bigint, parent_conv_id bigint"
TOTALS = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def centroid_totals(parents: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (a row per node) over the subtree of every node.

    ``parents`` holds each node's parent, which comes before it, or -1.
    """
    n = len(parents)
    sizes, children = [1] * n, [[] for _ in range(n)]
    for node in range(n - 1, -1, -1):
        if parents[node] >= 0:
            sizes[parents[node]] += sizes[node]
            children[parents[node]].append(node)
    tops = [node for node in range(n) if parents[node] < 0]
    splits = []  # centroid, top of its component, and the tops of what lies below the centroid
    while tops:
        top = centroid = tops.pop()
        half = sizes[top] // 2
        while (below := next((c for c in children[centroid] if sizes[c] > half), None)) is not None:
            centroid = below
        splits.append((centroid, top, children[centroid]))
        tops += children[centroid]
        if centroid != top:
            above = parents[centroid]
            children[above] = [c for c in children[above] if c != centroid]
            while above != top:
                sizes[above] -= sizes[centroid]
                above = parents[above]
            sizes[top] -= sizes[centroid]
            tops.append(top)
    columns = []
    for own in values.T.tolist():
        totals = [0] * n
        for centroid, top, below in reversed(splits):
            total = own[centroid] + sum(totals[c] for c in below)
            totals[centroid] = total
            while centroid != top:
                centroid = parents[centroid]
                totals[centroid] += total
        columns.append(totals)
    return np.array(columns, np.int64).T.reshape(n, values.shape[1])


def _whole_components(batches):
    """Joins and cuts batches so that each holds whole components."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        component = table.column("component").to_numpy()
        cut = int(np.searchsorted(component, component[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None:
        yield held


def roll_up(forest: DataFrame) -> DataFrame:
    """Adds up the nodes of each ``component`` along its parent edges.

    Takes ``key``, ``parent``, ``above`` (the name of a parent outside the
    component) and the columns of ``NAMES`` and ``TOTALS`` with each node's own
    part; nodes without children are leaves.  Gives these with whole totals.
    """
    def run(batches):
        for table in _whole_components(batches):
            table = table.sort_by([("depth", "ascending")])
            keys = list(zip(table.column("key_a").to_pylist(), table.column("key_b").to_pylist()))
            row = dict(zip(keys, range(len(keys))))
            parents = [row.get(k, -1) for k in zip(table.column("parent_a").to_pylist(),
                                                   table.column("parent_b").to_pylist())]
            parents = [p if p != i else -1 for i, p in enumerate(parents)]  # the root's parent is itself
            at = np.array(parents, np.int64)
            convs = table.column("conv_id").to_numpy()
            children = table.column("n_children").to_numpy() + np.bincount(at[at >= 0], minlength=len(at))
            leaves = table.column("n_leaves").to_numpy() + (children == 0)
            totals = centroid_totals(parents, np.stack([leaves, table.column("saved_tokens").to_numpy()], 1))
            outside = table.column("above").to_pylist()
            yield from pa.table({
                "key_a": table.column("key_a"), "key_b": table.column("key_b"),
                "parent_a": table.column("parent_a"), "parent_b": table.column("parent_b"),
                "conv_id": table.column("conv_id"), "depth": table.column("depth"),
                "parent_conv_id": pa.array([outside[i] if p < 0 else int(convs[p])
                                            for i, p in enumerate(parents)], pa.int64()),
                "n_convs": table.column("n_convs"), "n_children": children,
                "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1]}).to_batches()

    flat = forest.select(
        "component", "above", F.col("key.a").alias("key_a"), F.col("key.b").alias("key_b"),
        F.col("parent.a").alias("parent_a"), F.col("parent.b").alias("parent_b"),
        "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
    summed = flat.repartition("component").sortWithinPartitions("component").mapInArrow(
        run, f"key_a bigint, key_b bigint, parent_a bigint, parent_b bigint, {NAMES}, {TOTALS}")
    return summed.select(F.struct(F.col("key_a").alias("a"), F.col("key_b").alias("b")).alias("key"),
                         F.struct(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).alias("parent"),
                         *summed.columns[4:])


def _prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Every start of every conversation: ``conv_id``, ``depth``, ``key``, ``parent``, ``n_bytes``,
    and the number of ``turns`` in the conversation."""
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("h1"),
                          F.xxhash64(text, F.lit(1), role).alias("h2"),
                          F.octet_length(text).cast("bigint").alias("n_bytes")).where("conv_id is not null")
    placed = numbered(hashed, "conv_id", ["turn"], ties=("role", "h1")).select(
        "conv_id", "slice", (F.col("place") + 1).alias("depth"), F.col("size").alias("turns"), "n_bytes",
        F.xxhash64("h1", "place", "h2").alias("a"), F.xxhash64("h2", "h1", "place").alias("b"))
    # A conversation that goes on in a later slice hands over what its turns so far combine to.
    slices = placed.groupBy("conv_id", "slice").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.min("depth").alias("from"),
        F.count("*").alias("own"), F.first("turns").alias("turns")).where("own < turns")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(F.col("conv_id").alias("_conv"), F.col("slice").alias("_slice"),
                            F.bit_xor("a").over(earlier).alias("_a"), F.bit_xor("b").over(earlier).alias("_b"))
    so_far = Window.partitionBy("conv_id", "slice").orderBy("depth")
    joined = placed.select("*", F.bit_xor("a").over(so_far).alias("to_a"), F.bit_xor("b").over(so_far).alias("to_b")
                           ).join(carried, (F.col("conv_id") == F.col("_conv")) & (F.col("slice") == F.col("_slice")), "left")
    a, b = (F.col(f"to_{c}").bitwiseXOR(F.coalesce(f"_{c}", F.lit(0))) for c in "ab")
    prefixes = joined.select("conv_id", "depth", F.struct(a.alias("a"), b.alias("b")).alias("key"), F.struct(
        a.bitwiseXOR(F.col("a")).alias("a"), b.bitwiseXOR(F.col("b")).alias("b")).alias("parent"), "n_bytes", "turns")
    lengths = placed.groupBy("conv_id").agg(F.count("*").alias("turns"))
    none = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    starts = conv_ids.select("conv_id").where("conv_id is not null").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), none.alias("key"), none.alias("parent"),
        F.lit(0).cast("bigint").alias("n_bytes"), F.coalesce("turns", F.lit(0)).alias("turns"))
    return prefixes.unionByName(starts)


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """Per ``key``, ``ends_sha256`` of the ids of conversations that end there, in ascending order.

    Ids are first listed by ranges, so that a node at which very many end takes
    few rows, which are hashed one after the other.
    """
    ids = prefixes.where("depth = turns").groupBy(
        "key", F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")),
                     ",").alias("ids"))

    def run(batches):
        last = digest = None
        for batch in batches:
            keys, found = [], []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    keys.append(last)
                    found.append(digest.hexdigest())
                last, digest = (a, b), hashlib.sha256(ids.encode())
            yield rows(keys, found)
        if last is not None:
            yield rows([last], [digest.hexdigest()])

    def rows(keys, found):
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
             pa.array(found, pa.string())], ["a", "b", "ends_sha256"])

    flat = ids.select("key.a", "key.b", "range", "ids")
    return (flat.repartition("a", "b").sortWithinPartitions("a", "b", "range")
            .mapInArrow(run, "a bigint, b bigint, ends_sha256 string")
            .select(F.struct("a", "b").alias("key"), "ends_sha256"))


def share_turns(turns: DataFrame, conv_ids: DataFrame | None = None, large: int = LARGE) -> DataFrame:
    """The trie of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_ids`` lists the conversations, for when some have no turns.  Per node:
    ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of its subtree's
    turns beyond one copy of each) and ``ends_sha256``, a digest of the members
    with no further turn.  No conversations give no rows.
    """
    spark, folder = turns.sparkSession, new_run_folder(turns.sparkSession, "trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prefixes = stored(_prefixes(turns, turns if conv_ids is None else conv_ids), "prefixes")
    nodes = stored(prefixes.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("n_bytes").alias("n_bytes"), F.max("turns").alias("turns"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("weight")), "nodes")

    alone = nodes.where("n_convs = 1")
    chains = alone.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("depth").alias("_from"))
    alone = alone.join(chains, (F.col("conv_id") == F.col("_conv")) & (F.col("depth") == F.col("_from")), "left")
    more = (F.col("depth") < F.col("turns")).cast("bigint")
    nothing = F.lit(0).cast("bigint")
    inner = alone.where("_conv is null").select(
        "key", "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), "n_convs", more.alias("n_children"),
        F.lit(1).cast("bigint").alias("n_leaves"), nothing.alias("saved_tokens"))
    columns = ["key", "parent", "conv_id", "depth", "n_convs", "weight"]
    forest = alone.where("_conv is not null").select(
        *columns, more.alias("n_children"), more.alias("n_leaves"), nothing.alias("saved_tokens")).unionByName(
        nodes.where("n_convs > 1").select(*columns, nothing.alias("n_children"), nothing.alias("n_leaves"),
                                          ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")))

    # Each conversation's lowest large node, and the top of the component below it.
    heavy = forest.where(F.col("weight") > large)
    lowest = prefixes.select("key", "conv_id").join(
        heavy.select("key", F.col("depth").alias("_depth"), F.col("conv_id").alias("above")), "key").groupBy(
        "conv_id").agg(F.max(F.struct("_depth", "above")).alias("low"))
    found = prefixes.where("depth = 0").select("conv_id").join(lowest, "conv_id", "left").select(
        F.col("conv_id").alias("_conv"), F.coalesce(F.col("low._depth") + 1, F.lit(0)).alias("_depth"),
        F.col("low.above").alias("above"))
    tops = prefixes.join(found, (F.col("conv_id") == F.col("_conv")) & (F.col("depth") == F.col("_depth"))).select(
        "_conv", F.xxhash64("key").alias("component"), "above")
    light = stored(roll_up(forest.where(F.col("weight") <= large).join(
        tops, F.col("conv_id") == F.col("_conv"))), "light")
    below = light.join(heavy.select(F.col("key").alias("parent")), "parent", "left_semi").groupBy("parent").agg(
        F.count("*").alias("_children"), F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
    added = heavy.join(below.withColumnRenamed("parent", "key"), "key", "left")
    for column, part in (("n_children", "_children"), ("n_leaves", "_leaves"), ("saved_tokens", "_saved")):
        added = added.withColumn(column, F.col(column) + F.coalesce(part, F.lit(0)))
    upper = roll_up(added.withColumn("component", nothing).withColumn("above", F.lit(None).cast("bigint")))

    names = inner.columns
    every = light.select(names).unionByName(upper.select(names)).unionByName(inner)
    digests = every.join(_end_digests(prefixes), "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return digests.drop("key")
