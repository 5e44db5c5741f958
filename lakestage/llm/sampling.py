"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: Column, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a split that any tool can repeat."""
    return F.crc32(id_col.cast("string").cast("binary")) % parts


def sample_by_label(df: DataFrame, label: str, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each label, all of them where a label has fewer.

    The same ids are taken on every run.
    """
    counts = df.groupBy(label).count().collect()  # a row per label
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    taken = [(F.col(label) == r[label]) & (draw < 1_000_000 * rows / r["count"])
             for r in counts if r[label] is not None]
    return df.where(reduce(Column.__or__, taken, F.lit(False)))
