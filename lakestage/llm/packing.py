"""Best-fit packing of documents into token sequences of a fixed capacity.

Documents longer than a sequence are cut into full pieces and one shorter first
piece; all pieces are then packed by best-fit decreasing.  Best fit looks only
at lengths, so pieces of one length are interchangeable: the corpus is counted
by length, and a segment tree over remaining capacities finds the tightest open
sequences for each length in logarithmic time.  That plan has at most a few
runs per pair of lengths, however large the corpus.  Every piece then looks up
its place by its rank among the pieces of its length.  Ranks come from counts
per writing task, so no task sees all pieces of a common length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.batches import text_slices, texts
from lakestage.llm.chunks import library_tokens
from lakestage.llm.token_files import with_end
from lakestage.plans.workspace import new_run_folder


class OpenCapacities:
    """Segment tree over capacities 0 .. ``largest``: is a sequence with that room open?"""

    def __init__(self, largest: int):
        self.width = 1 << largest.bit_length()
        self.any = bytearray(2 * self.width)

    def set(self, capacity: int, is_open: bool) -> None:
        node = self.width + capacity
        self.any[node] = is_open
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """Smallest open capacity of at least ``length``."""
        node = self.width + length
        if self.any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.any[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.any[2 * node] else 2 * node + 1
                return node - self.width
            node //= 2
        return None


RANK = "task int, rank bigint"


@dataclass
class Run:
    """Pieces ``rank .. `` of one length: ``each`` of them go into every sequence from ``sequence``."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over the number of pieces of each length."""
    tree = OpenCapacities(capacity)
    rooms: dict[int, list[tuple[int, int]]] = {}  # room -> [(first sequence, number of them)]
    runs, sequences = [], 0

    def put(room: int, first: int, number: int) -> None:
        if room and number:
            rooms.setdefault(room, []).append((first, number))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room, per = capacity, capacity // length
                first, number = sequences, -(-left // per)
                sequences += number
            else:
                first, number = rooms[room].pop()
                if not rooms[room]:
                    tree.set(room, False)
            per = room // length  # once opened, a sequence stays the tightest until it is full
            full = min(number, left // per)
            if full:
                runs.append(Run(length, rank, first, per, capacity - room))
                put(room - per * length, first, full)
                rank, left = rank + full * per, left - full * per
            if full < number and left:
                runs.append(Run(length, rank, first + full, left, capacity - room))
                put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            put(room, first + full, number - full)
    return runs


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every whole text's ids with ``end_id`` after them.

    Columns: ``id_col``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (binary, 32-bit little-endian), and those of ``numbered``.  Null and empty
    texts give the end id alone.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def cut(batches):
        cache = library_tokens(tokenizer)
        for part in text_slices(batches, "text"):
            tokens, ends = with_end(*cache.encode_texts(texts(part, "text")), end_id)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * capacity
            start = np.where(number > 0, first[doc] + (number - 1) * capacity, 0)
            length = np.where(number > 0, capacity, first[doc])
            ids = pa.Array.from_buffers(pa.binary(), len(doc), [
                None, pa.py_buffer(np.insert(4 * np.cumsum(length), 0, 0).astype(np.int32)),
                pa.py_buffer(tokens.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(doc)), pa.array(number, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), ids],
                [id_col, "piece", "start", "length", "ids"])

    narrow = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return narrow.mapInArrow(
        lambda batches: _ranked(cut(batches)),
        f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary, {RANK}")


def numbered(pieces: DataFrame) -> DataFrame:
    """Adds each piece's ``task`` and its ``rank`` among the task's pieces of its length."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(_ranked, f"{fields}, {RANK}")


def _ranked(batches):
    task, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        counts = np.bincount(length, minlength=len(seen))
        seen = np.pad(seen, (0, len(counts) - len(seen)))
        order = np.argsort(length, kind="stable")
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(length), task), pa.int32()),
             pa.array(rank + seen[length])], [*batch.schema.names, "task", "rank"])
        seen = seen + counts


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Gives ``numbered`` pieces of a ``length`` from 1 to ``capacity`` a ``sequence_id`` and ``offset``.

    The pieces are written once to the shared work folder and read from there,
    so ranks hold even if tasks are run again.  No rows give no rows.
    """
    path = new_run_folder(pieces.sparkSession, "pieces")
    names = [c for c in pieces.columns if c not in ("task", "rank")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(names).schema)
    pieces.write.parquet(path)
    stored = pieces.sparkSession.read.parquet(path)
    by_task = stored.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    by_task = by_task.select("task", "length",
                             F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count("*").alias("n"))
              .collect()}  # at most ``capacity`` rows
    runs = plan_packing(counts, capacity)
    table = np.array([(r.length, r.rank, r.sequence, r.each, r.offset) for r in runs],
                     np.int64).reshape(-1, 5)
    keys = table[:, 0] << 48 | table[:, 1]
    order = np.argsort(keys)
    keys, table = keys[order], table[order]

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            own = table[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            turn, nth = np.divmod(rank - own[:, 1], own[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(own[:, 2] + turn),
                 pa.array(own[:, 4] + nth * length)], [*names, "sequence_id", "offset"])

    ranked = stored.join(by_task, ["task", "length"]).select(
        *names, (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")
