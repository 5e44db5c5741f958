"""Helpers for functions that run over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4_000_000
_held: dict = {}


def held(key: Hashable, make: Callable[[], object]):
    """What ``make`` gives, kept for a Python worker's next tasks.

    A worker keeps one such object; a new key takes the place of the last, so
    jobs that follow each other do not pile up their caches.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        total, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; null reads as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``start .. start + length - 1`` of every span, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.empty(0, np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])


def map_text(df: DataFrame, id_col: str, text_col: str, schema: str,
             work: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """One output row per input row: the id, and the columns that ``work`` makes of a slice.

    ``schema`` lists those columns as DDL.  Only the id and the text leave the JVM.
    """
    kind = df.select(id_col).schema[0].dataType.simpleString()

    def run(batches):
        for part in text_slices(batches, "text"):
            columns = work(part)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(v if isinstance(v, pa.Array) else pa.array(v)
                                      for v in columns.values())],
                [id_col, *columns])

    narrow = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    return narrow.mapInArrow(run, f"`{id_col}` {kind}, {schema}")
