"""Hash-tree manifest of a dataset: proves which rows it holds, row by row.

Every row is a leaf.  The leaves of a group (such as a language) ascend by id and
form a tree in which each run of ``FAN_OUT`` nodes has one parent; the groups'
roots, in order of the group, form the top tree in the same way.

Aligned builders, each over ``SPAN`` consecutive leaves, append their nodes to a
log in the order in which these are completed: children first, then their
parent.  So a node's position follows from the sizes of the subtrees before it,
and the siblings that prove a leaf are addressed in the log without a search.
The last nodes of all builders are the leaves of the next log, until each tree
has one node left.

Leaves with the same id are ordered by their digest; null ids and null groups
come first.  No rows give no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.ordered import numbered
from lakestage.plans.workspace import new_run_folder

FAN_OUT = 8
LEVELS = 3  # of a builder's subtree above its leaves
SPAN = FAN_OUT ** LEVELS
#: What joins a node to its parent: the digests left and right of it, as hexadecimal text.
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the bytes in UTF-8, a colon and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda h, step: F.sha2(
        F.concat(step["left"], h, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of a path's siblings, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _height(leaves: int) -> int:
    height = 0
    while FAN_OUT ** height < leaves:
        height += 1
    return height


def append_nodes(leaves: list[str], height: int) -> list[str]:
    """The log of a subtree: every node right after its last child.

    A run that the leaves end early gets its parent all the same.
    """
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]
    for i, node in enumerate(leaves):
        level = 0
        log.append(node)
        open_runs[0].append(node)
        while level < height and (len(open_runs[level]) == FAN_OUT or i == len(leaves) - 1):
            node = hashlib.sha256("".join(open_runs[level]).encode()).hexdigest()
            open_runs[level].clear()
            level += 1
            log.append(node)
            open_runs[level].append(node)
    return log


def position(level: int, index: np.ndarray, leaves: int, height: int) -> np.ndarray:
    """Where a subtree's log holds the nodes ``index`` of a level.

    Up to the end of a node's last leaf, all nodes of its level and below are
    complete; above it, those that ended before that leaf.
    """
    end = np.minimum((index + 1) * FAN_OUT ** level, leaves)
    place = -1
    for other in range(height + 1):
        size = FAN_OUT ** other
        place = place + (-(-end // size) if other <= level else (end - 1) // size)
    return place


def paths(log: list[str], leaves: int, height: int) -> list[list[dict[str, str]]]:
    """The path of every leaf of a subtree, read from its log."""
    nodes, count = np.array(log), leaves
    out: list[list[dict[str, str]]] = [[] for _ in range(leaves)]
    for level in range(height):
        row = nodes[position(level, np.arange(count), leaves, height)].tolist()
        steps = [{"left": "".join(row[i - i % FAN_OUT:i]),
                  "right": "".join(row[i + 1:i - i % FAN_OUT + FAN_OUT])} for i in range(count)]
        for leaf, path in enumerate(out):
            path.append(steps[leaf // FAN_OUT ** level])
        count = -(-count // FAN_OUT)
    return out


def _write_log(nodes: DataFrame, path: str) -> DataFrame:
    """Builds ``nodes`` (tree, place, size, leaf) into logs: one row per builder, read back.

    ``size`` is the number of leaves of the whole tree.
    """
    member = F.struct("place", "leaf", *(c for c in nodes.columns
                                         if c not in ("tree", "place", "size", "leaf")))
    builders = nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("builder")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(member)).alias("members"))

    def run(batches):
        for batch in batches:
            logs = [append_nodes(leaves, min(LEVELS, _height(size))) for leaves, size in zip(
                batch.column("leaves").to_pylist(), batch.column("size").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("tree", "builder", "size", "members")), pa.array(logs)],
                ["tree", "builder", "size", "members", "log"])

    kinds = {f.name: f.dataType.simpleString() for f in builders.schema}
    builders.withColumn("leaves", F.col("members.leaf")).mapInArrow(
        run, ", ".join(f"{n} {kinds[n]}" for n in ("tree", "builder", "size", "members"))
        + ", log array<string>").write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def _proven(log: DataFrame) -> DataFrame:
    """A log's rows with ``paths``, the path of every member up to the builder's last node."""
    def run(batches):
        for batch in batches:
            found = [paths(log, leaves, min(LEVELS, _height(size))) for log, leaves, size in zip(
                batch.column("log").to_pylist(), batch.column("n").to_pylist(),
                batch.column("size").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("tree", "builder", "members")),
                 pa.array(found, pa.list_(pa.list_(pa.struct([("left", pa.string()),
                                                              ("right", pa.string())]))))],
                ["tree", "builder", "members", "paths"])

    kinds = {f.name: f.dataType.simpleString() for f in log.schema}
    return log.withColumn("n", F.size("members")).mapInArrow(
        run, f"tree {kinds['tree']}, builder bigint, members {kinds['members']}, paths array<{PATH}>")


def _grow(nodes: DataFrame, folder: str, number: int = 0) -> tuple[DataFrame, DataFrame]:
    """Per leaf its columns, ``path`` to the root of its tree and that ``root``; and all ``trees``."""
    log = _write_log(nodes, f"{folder}/log{number}")
    tops = log.select("tree", F.col("builder").alias("place"),
                      F.ceil(F.col("size") / SPAN).alias("size"), F.element_at("log", -1).alias("leaf"))
    if tops.where("size > 1").isEmpty():
        trees = tops.select("tree", F.col("leaf").alias("root"))
        above = tops.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("leaf").alias("root"))
    else:
        above, trees = _grow(tops, folder, number + 1)
    above = above.select(F.col("tree").alias("above"), F.col("place").alias("number"),
                         F.col("path").alias("rest"), "root")
    joined = _proven(log).join(
        above, F.col("tree").eqNullSafe(F.col("above")) & (F.col("builder") == F.col("number")))
    leaves = joined.select("tree", "rest", "root", F.inline(F.arrays_zip("members", "paths")))
    return leaves.select("tree", "members.*", F.concat("paths", "rest").alias("path"), "root"), trees


def prove_rows(rows: DataFrame, group_col: str, id_col: str, leaf_col: str,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Builds the manifest of ``rows`` and returns each leaf with its proof.

    Columns: ``id_col``, ``leaf``, the columns ``keep``, ``path``, ``subroot``
    (the root of the row's group) and ``root``.  The logs stay in the shared work folder.
    """
    folder = new_run_folder(rows.sparkSession, "manifest")
    narrow = rows.select(rows[group_col].alias("tree"), rows[id_col].alias("id"),
                         rows[leaf_col].alias("leaf"), *(rows[c].alias(f"kept_{c}") for c in keep))
    leaves, groups = _grow(numbered(narrow, "tree", ["id"], ties=("leaf",)).drop("slice"), f"{folder}/groups")
    groups = numbered(groups.select(F.lit(0).alias("tree"), F.col("tree").alias("group"),
                                    F.col("root").alias("leaf")), "tree", ["group"]).drop("slice")
    top, _ = _grow(groups, f"{folder}/top")
    top = top.select("group", F.col("path").alias("rest"), F.col("root").alias("top"))
    return leaves.join(top, F.col("tree").eqNullSafe(F.col("group"))).select(
        F.col("id").alias(id_col), "leaf", *(F.col(f"kept_{c}").alias(c) for c in keep),
        F.concat("path", "rest").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root"))
