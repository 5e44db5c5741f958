"""Comparing the rows of buckets with each other, in blocks that fit a task.

A bucket of any size is cut into blocks, and each pair of blocks is one unit of
work.  So a bucket with a large part of all rows spreads over many tasks, and no
pair of rows is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.components import local_roots

#: Takes a unit's rows and the places of its left and right rows (the same for a whole bucket);
#: gives places i, j of linked rows, each pair once.
Compare = Callable[[pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def block_pairs(members: DataFrame, rows: int) -> DataFrame:
    """Members (``bucket``, ``id``, ...) of buckets of two or more, once for each unit of theirs.

    Adds ``unit`` and ``side``: 0 for both sides, 1 for left and 2 for right.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / rows).cast("int")
    placed = members.join(sizes, "bucket").withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return others.select(*(c for c in members.columns if c != "bucket"), side.alias("side"),
                         F.xxhash64("bucket", low, high).alias("unit"))


def unit_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A table for each unit, from batches sorted by ``unit``."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = table.column("unit").to_numpy()
        cuts = np.flatnonzero(np.diff(keys)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield table.slice(start, end - start)
        held = table.slice(cuts[-1]) if len(cuts) else table
    if held is not None and held.num_rows:
        yield held


def link_units(units: DataFrame, compare: Compare) -> DataFrame:
    """Compares each unit's rows: per linked row ``id``, its ``links`` there, and a ``root``.

    A link counts as the ``weight`` of the other row, or 1 without that column.
    ``root`` is the smallest id that the row is tied to within the unit.
    """
    def run(batches):
        out, held = [], 0
        for group in unit_tables(batches):
            if group.num_rows < 2:
                continue
            side, ids = group.column("side").to_numpy(), group.column("id").to_numpy()
            i, j = compare(group, np.flatnonzero(side < 2), np.flatnonzero(side != 1))
            if not len(i):
                continue
            weight = (group.column("weight").to_numpy() if "weight" in group.column_names
                      else np.ones(len(ids)))
            links = (np.bincount(i, weight[j], len(ids))
                     + np.bincount(j, weight[i], len(ids))).astype(np.int64)
            order = np.argsort(ids, kind="stable")
            place = np.argsort(order)
            roots = ids[order][local_roots(len(ids), place[i], place[j])][place]
            linked = links > 0
            out.append((ids[linked], links[linked], roots[linked]))
            held += int(linked.sum())
            if held > 50_000:
                yield _batch(out)
                out, held = [], 0
        if out:
            yield _batch(out)

    dealt = units.repartition("unit").sortWithinPartitions("unit")
    return dealt.mapInArrow(run, "id bigint, links bigint, root bigint")


def _batch(parts: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                      ["id", "links", "root"])
