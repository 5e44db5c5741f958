"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two unit vectors that are close fall into a window around each other on most
random lines.  Within a group of vectors, every line is sorted, every vector's
window on it is found by binary search, and collisions are counted per pair.
Pairs with enough of them are verified by their cosine in double precision.

Groups keep the work below all pairs: a vector belongs to the random axis that
it points along most.  The more vectors, the more such choices make up a group, so
groups keep their size.  This repeats with other axes; a pair counts in the first
grouping where it meets.  The count asked for and the number of groupings follow
from simulated pairs right at the similarity asked for.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.buckets import block_pairs, link_units
from lakestage.llm.components import connected_components

LINES = 20
AXES = 12
WINDOW = 1.6  # in standard deviations of a pair at the similarity asked for
MISSED = 5e-4  # of pairs at that similarity, by either cause
BLOCK_ROWS = 1_500
GROUP_ROWS = 2_000  # about as many vectors share a group


@dataclass
class Projections:
    """Lines, axes of each grouping, window half-width and collisions asked for."""

    lines: np.ndarray
    axes: np.ndarray
    window: float
    collisions: int
    choices: int  # that make up a group

    def groups(self, units: np.ndarray) -> np.ndarray:
        """The group of every vector in every grouping."""
        along = np.einsum("nd,gad->nga", units, self.axes)
        best = np.abs(along).argmax(axis=2)
        cells = 2 * best + (np.take_along_axis(along, best[:, :, None], 2)[:, :, 0] < 0)
        return cells.reshape(len(units), -1, self.choices) @ (2 * AXES) ** np.arange(self.choices)


@functools.lru_cache(maxsize=8)
def calibrate(width: int, similarity: float, choices: int = 1, seed: int = 11) -> Projections:
    """Chooses projections for vectors of ``width`` components by simulation."""
    draw = np.random.default_rng(seed)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    a = unit(draw.standard_normal((20_000, width)))
    side = draw.standard_normal(a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = similarity * a + np.sqrt(1 - similarity ** 2) * (unit(side) if width > 1 else 0)
    lines = unit(draw.standard_normal((LINES, width)))
    window = WINDOW * np.sqrt((2 - 2 * similarity) / width)
    hits = (np.abs((a - b) @ lines.T) <= window).sum(axis=1)
    every = Projections(lines, np.empty((0, AXES, width)), window, int(np.quantile(hits, MISSED)), choices)
    apart = np.ones(len(a), bool)
    while apart.mean() > MISSED:  # add groupings until the pairs meet in one
        one = replace(every, axes=unit(draw.standard_normal((choices, AXES, width))))
        apart &= (one.groups(a) != one.groups(b))[:, 0]
        every.axes = np.concatenate([every.axes, one.axes])
    return every


def _collisions(left: np.ndarray, right: np.ndarray, window: float) -> np.ndarray:
    """For every pair of rows, on how many lines (columns) the right lies in the left's window."""
    hits = np.zeros((len(left), len(right)), np.int8)
    rows = np.arange(len(left))
    for own, others in zip(left.T, right.T):
        order = np.argsort(others)
        line = others[order]
        edge = np.zeros((len(left), len(right) + 1), np.int8)
        edge[rows, np.searchsorted(line, own - window, "left")] += 1
        edge[rows, np.searchsorted(line, own + window, "right")] -= 1
        hits += np.cumsum(edge[:, :-1], axis=1, dtype=np.int8)[:, np.argsort(order)]
    return hits


def link_embeddings(vectors: DataFrame, similarity: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding", group_rows: int = GROUP_ROWS) -> DataFrame:
    """Per row ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with at least that cosine;
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    it.  Vectors that are null, empty, zero or not finite link with nothing;
    vectors of different widths do not link with each other.  Ids are whole
    numbers; rows that repeat an id are compared as rows and reported apart.
    """
    rows = vectors.select(vectors[id_col].cast("bigint").alias("id"),
                          vectors[vector_col].cast("array<double>").alias("v"))
    choices, number = 1, vectors.count()
    while (2 * AXES) ** choices * group_rows < number:
        choices += 1

    def run(batches):
        for batch in batches:
            by_width: dict[int, list] = {}
            for row, v in zip(batch.column("id").to_pylist(), batch.column("v").to_pylist()):
                if row is not None and v and None not in v:
                    by_width.setdefault(len(v), []).append((row, v))
            for width, own in by_width.items():
                v = np.array([x for _, x in own], np.float64)
                good = np.isfinite(v).all(axis=1) & (v != 0).any(axis=1)
                ids, v = np.array([i for i, _ in own])[good], v[good]
                if not len(v):
                    continue
                v /= np.abs(v).max(axis=1, keepdims=True)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                groups = calibrate(width, similarity, choices).groups(v).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array([x.tobytes() for x in v], pa.binary()),
                     pa.array(list(groups), pa.list_(pa.int32())),
                     pa.array(np.full(len(v), width), pa.int32())],
                    ["id", "unit_vector", "groups", "width"])

    grouped = rows.mapInArrow(run, "id bigint, unit_vector binary, groups array<int>, width int")
    members = grouped.select("*", F.posexplode("groups").alias("grouping", "cell")).select(
        F.xxhash64("width", "grouping", "cell").alias("bucket"), "id", "unit_vector", "groups",
        "grouping")

    def compare(group, left, right):
        v = np.frombuffer(b"".join(group.column("unit_vector").to_pylist()), np.float64)
        v = v.reshape(group.num_rows, -1)
        chosen = calibrate(v.shape[1], similarity, choices)
        on_lines = v @ chosen.lines.T
        hits = _collisions(on_lines[left], on_lines[right], chosen.window) >= chosen.collisions
        i, j = np.nonzero(hits)
        i, j = left[i], right[j]
        if len(left) == len(v):  # a whole bucket against itself
            i, j = i[i < j], j[i < j]
        before = int(group.column("grouping")[0].as_py())
        cells = np.array(group.column("groups").to_pylist())[:, :before]
        first = (cells[i] != cells[j]).all(axis=1)
        i, j = i[first], j[first]
        near = np.einsum("nd,nd->n", v[i], v[j]) >= similarity
        return i[near], j[near]

    found = link_units(block_pairs(members, BLOCK_ROWS), compare).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (rows.select("id").join(links, "id", "left")
            .join(components.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
