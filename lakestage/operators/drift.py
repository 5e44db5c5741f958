"""How far the values of a column moved from one extract to the next.

Every delivered file leaves one sketch of its values: a few kilobytes that tell
the share of values up to any point, with a bounded error.  Sketches of an
extract's files merge into one, so a file that arrives late is added without
reading the others again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size parameter of the sketches; shares are within 0.1 percent of the exact ones.
SKETCH_SIZE = 4096
#: Two sketches are compared by this many of their quantiles.
STEPS = 500


def range_sketches(kept: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: ``kept_lines`` and a ``sketch`` of their electric ranges."""
    return kept.groupBy(*keys).agg(F.count("*").alias("kept_lines"), F.kll_sketch_agg_bigint(
        F.col("electric_range").cast("bigint"), F.lit(SKETCH_SIZE)).alias("sketch"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per ``extract_date`` from those of its files."""
    return sketches.groupBy("extract_date").agg(
        F.sum("kept_lines").alias("kept_lines"), F.kll_merge_agg_bigint("sketch").alias("sketch"))


def range_drift(sketches: DataFrame) -> DataFrame:
    """Per ``extract_date``: ``previous_extract``, ``kept_lines`` and ``range_shift``.

    The shift is the largest difference, over all ranges, between the shares of
    the two extracts' vehicles with at most that range.  Null for the first extract.
    """
    by_date = Window.orderBy("extract_date")  # one row per extract
    middles = F.lit([(i + 0.5) / STEPS for i in range(STEPS)])
    quantiles = merged_sketches(sketches).withColumn(
        "own", F.kll_sketch_get_quantile_bigint("sketch", middles))
    pairs = quantiles.select("*", F.lag("extract_date").over(by_date).alias("previous_extract"),
                             F.lag("own").over(by_date).alias("before"))

    def share(ranges: Column, most: Column) -> Column:
        return F.size(F.filter(ranges, lambda r: r <= most)) / STEPS

    shift = F.array_max(F.transform(F.array_union("own", "before"), lambda r: F.abs(
        share(F.col("own"), r) - share(F.col("before"), r))))
    return pairs.select("extract_date", "previous_extract", "kept_lines", shift.alias("range_shift"))
