"""Approximate distinct counts with fixed-size sketches.

A sketch is built in every map task and merged after one shuffle, so memory
per group is bounded whatever the group's size.  Theta sketches, used for
groups, count small groups exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's size: 2^14 gives a relative standard error of about 0.8%
# (a 5% bound is about six standard errors), 2^16 about 0.4% (a 2% bound is
# about five).
GROUP_SKETCH_LG_K = 14
TOTAL_SKETCH_LG_K = 16


def approx_distinct_by(
    df: DataFrame, group: str, value: str, name: str, lg_k: int = GROUP_SKETCH_LG_K,
) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group``, in one aggregation.

    A theta sketch is exact until it holds more than about 2^lg_k values.
    """
    seen = F.concat(F.lit("v"), F.col(value).cast("string"))  # sketches skip empty text
    return df.groupBy(group).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(seen, lg_k)).cast("bigint").alias(name))


def approx_distinct_total(df: DataFrame, value: str, name: str, lg_k: int = TOTAL_SKETCH_LG_K) -> DataFrame:
    """One row: estimated number of distinct non-null ``value``."""
    return df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("bigint").alias(name)
    )
