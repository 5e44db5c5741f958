"""Jaccard self-join of documents on their five-word shingles, by chosen paths.

Every text is drawn as a set of ``TOKENS`` minimum hashes of its shingles.  A run
splits all sets recursively: a set goes on with the tokens whose hash, together
with the path so far, is small, so similar sets share a path with known odds.
Sets at the end of a path form a bucket whose rows are compared with each other.
Runs repeat until a pair right at the similarity asked for has met with the
recall asked for.  Sets that look similar in a bucket are tied into groups, and
the shingles of each group's texts are then compared exactly.

Null texts and texts without a word link with nothing.  A text of fewer than
five words has one shingle, all its words.  Equal texts (by a 64-bit hash) are
one set, and count as links of each other.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.batches import held, spans, text_slices, texts
from lakestage.llm.buckets import block_pairs, link_units
from lakestage.llm.chunks import key_numbers, number_keys
from lakestage.llm.components import connected_components
from lakestage.plans.workspace import new_run_folder

SHINGLE_WORDS = 5
TOKENS = 128
DEPTH = 3
BRANCHES = 1.25  # tokens that a set goes on with at each step, on average
RECALL = 0.995
DOUBT = 0.11  # three standard deviations of a similarity seen over TOKENS hashes
CACHE_WORDS = 700_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def runs_needed(similarity: float, recall: float = RECALL) -> int:
    """Runs until two sets of that similarity have met with that probability.

    Shared tokens go on as a branching process with a Poisson number of
    children; ``meet`` is its chance to last for ``DEPTH`` steps.
    """
    meet = 1.0
    for _ in range(DEPTH):
        meet = 1 - math.exp(-BRANCHES * similarity * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Shingles:
    """Hashes the word shingles of texts; keeps the hashes of words it has seen."""

    def __init__(self):
        self.numbers, self.hashes = key_numbers(), np.empty(0, np.uint64)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All shingle hashes, and how many each text has."""
        if len(self.numbers) > CACHE_WORDS:
            self.__init__()
        words = [t.lower().split() for t in texts]
        rows, new = number_keys(self.numbers, [w for own in words for w in own])
        self.hashes = np.concatenate([self.hashes, np.frombuffer(b"".join(
            blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest() for w in new),
            np.uint64)])
        hashes = np.concatenate([self.hashes[rows], np.zeros(SHINGLE_WORDS, np.uint64)])
        n = np.fromiter(map(len, words), np.int64, len(words))
        first = spans(np.cumsum(n) - n, counts := np.where(n, np.maximum(n - SHINGLE_WORDS + 1, 1), 0))
        size = np.repeat(np.minimum(n, SHINGLE_WORDS), counts)
        out = np.zeros(len(first), np.uint64)
        for k in range(SHINGLE_WORDS):
            out = np.where(k < size, _mixed(out * MIX + hashes[first + k]), out)
        return out, counts


def _minimums(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``TOKENS`` minimum hashes of every (non-empty) set of shingles, 16 bits of each."""
    starts = np.cumsum(counts) - counts
    factors = np.random.default_rng(5).integers(1, 1 << 63, TOKENS, np.uint64) | np.uint64(1)
    return np.stack([(np.minimum.reduceat(shingles * f, starts) >> np.uint64(8)) & np.uint64(0xFFFF)
                     for f in factors], axis=1).astype(np.uint16)


def chosen_paths(sets: np.ndarray, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and path hashes: where each set arrives in every run."""
    tokens = _mixed(sets.astype(np.uint64) + (np.arange(TOKENS, dtype=np.uint64) << np.uint64(16)))
    limit = np.uint64(int(BRANCHES / TOKENS * 2 ** 64))
    rows = np.tile(np.arange(len(sets)), runs)
    paths = _mixed(np.repeat(np.arange(1, runs + 1, dtype=np.uint64), len(sets)) * MIX)
    for _ in range(DEPTH):
        drawn = _mixed(tokens[rows] ^ paths[:, None]) * MIX
        at, token = np.nonzero(drawn < limit)
        rows, paths = rows[at], _mixed(drawn[at, token] + paths[at])
    return rows, paths


def _sets(runs: int):
    def run(batches):
        for part in text_slices(batches, "text"):
            shingles, counts = held("shingles", Shingles).of(texts(part, "text"))
            some = np.flatnonzero(counts)
            sets = np.zeros((0, TOKENS), np.uint16)
            if len(some):
                sets = _minimums(shingles, counts[some])
            rows, paths = chosen_paths(sets, runs)
            order = np.argsort(rows, kind="stable")
            sizes = np.zeros(len(counts), np.int64)
            sizes[some] = np.bincount(rows, minlength=len(some))
            tokens: list = [None] * len(counts)
            for i, own in zip(some, sets):
                tokens[i] = own.tobytes()
            yield pa.RecordBatch.from_arrays([
                part.column("id"), part.column("key"), pa.array(tokens, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.insert(np.cumsum(sizes), 0, 0), pa.int32()),
                                         pa.array(paths[order].view(np.int64)))],
                ["id", "key", "tokens", "paths"])
    return run


def _alike(similarity: float):
    """Links sets whose tokens agree about as often as the similarity asks for."""
    def compare(group, left, right):
        sets = np.frombuffer(b"".join(group.column("tokens").to_pylist()), np.uint16)
        sets = sets.reshape(-1, TOKENS)
        same = np.zeros((len(left), len(right)), np.uint8)
        for a, b in zip(sets[left].T, sets[right].T):
            same += a[:, None] == b
        i, j = np.nonzero(same >= (similarity - DOUBT) * TOKENS)
        i, j = left[i], right[j]
        return i[i != j], j[i != j]
    return compare


def _exact(similarity: float):
    """Links texts by the exact Jaccard similarity of their shingles."""
    def compare(group, left, right):
        own = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        sizes = np.fromiter(map(len, own), np.int64)
        values, numbers, uses = np.unique(np.concatenate(own), return_inverse=True,
                                          return_counts=True)
        rows = np.repeat(np.arange(len(own)), sizes)
        shared = uses[numbers] > 1  # the others add to no intersection
        rows, numbers = rows[shared], (np.cumsum(uses > 1) - 1)[numbers[shared]]
        order = np.argsort(numbers, kind="stable")
        rows, numbers = rows[order], numbers[order]
        common = np.zeros((len(left), len(right)), np.float32)
        step = 4096
        for start in range(0, int(numbers[-1]) + 1 if len(numbers) else 0, step):
            a, b = np.searchsorted(numbers, [start, start + step])
            part = np.zeros((len(own), step), np.float32)
            part[rows[a:b], numbers[a:b] - start] = 1
            common += part[left] @ part[right].T
        union = sizes[left][:, None] + sizes[right] - common
        i, j = np.nonzero(common >= similarity * union)
        i, j = left[i], right[j]
        if len(left) == len(own):  # a whole bucket against itself
            i, j = i[i < j], j[i < j]
        return i, j
    return compare


def _shingle_sets(batches):
    for part in text_slices(batches, "text"):
        shingles, counts = held("shingles", Shingles).of(texts(part, "text"))
        own = np.split(shingles, np.cumsum(counts)[:-1])
        yield pa.RecordBatch.from_arrays(
            [part.column("bucket"), part.column("id"), pa.array([np.unique(s).tobytes() for s in own])],
            ["bucket", "id", "shingles"])


def join_similar(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text", sketch_rows: int = 1_000, text_rows: int = 400) -> DataFrame:
    """Per row ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with at least that similarity,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    it.  Ids are whole numbers; rows that repeat an id, or have none, are
    compared like any others.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"),
                       F.xxhash64(docs[text_col]).alias("key"))
    path = new_run_folder(spark, "shingles")
    rows.mapInArrow(_sets(runs_needed(similarity)),
                    "id bigint, key bigint, tokens binary, paths array<bigint>").write.parquet(
        f"{path}/documents")
    stored = spark.read.parquet(f"{path}/documents")
    stored.where("tokens is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("weight"), F.first("tokens").alias("tokens"),
        F.first("paths").alias("paths")).write.parquet(f"{path}/texts")
    sets = spark.read.parquet(f"{path}/texts")

    ends = sets.select(F.explode(F.array_distinct("paths")).alias("bucket"), F.col("key").alias("id"))
    shared = ends.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    met = ends.join(shared, "bucket").join(sets.select(F.col("key").alias("id"), "tokens"), "id")
    alike = link_units(block_pairs(met, sketch_rows), _alike(similarity))
    groups = connected_components(alike.select(F.col("id").alias("a"), F.col("root").alias("b")))

    bucket = groups.select(F.col("node").alias("key"), F.col("component").alias("bucket"))
    grouped = rows.join(bucket, "key").groupBy("bucket", "key").agg(F.first("text").alias("text"))
    shingles = grouped.select("bucket", F.col("key").alias("id"), "text").mapInArrow(
        _shingle_sets, "bucket bigint, id bigint, shingles binary")
    weighted = shingles.join(sets.select(F.col("key").alias("id"), "weight"), "id")
    exact = link_units(block_pairs(weighted, text_rows), _exact(similarity)).checkpoint()

    links = exact.groupBy(F.col("id").alias("key")).agg(F.sum("links").alias("links"))
    tied = connected_components(exact.select(F.col("id").alias("a"), F.col("root").alias("b")))
    tied = tied.select(F.col("node").alias("key"), "component")
    firsts = sets.select("key", "first", "weight").join(tied, "key", "left")
    least = firsts.where("component is not null").groupBy("component").agg(F.min("first").alias("least"))
    known = firsts.join(least, "component", "left").join(links, "key", "left").select(
        "key", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("least", "first").alias("least"))
    return (stored.select("id", "key", F.col("tokens").isNotNull().alias("some"))
            .join(known.withColumn("some", F.lit(True)), ["key", "some"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("least", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
