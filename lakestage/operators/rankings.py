"""Top-k reports over counted groups.

Ranking happens after aggregation: the window sees one row per counted group
(a state's makes, or make and model pairs), never the registrations.  The
global top-k uses a rank threshold computed from those group counts, so ties
at the cut are all kept and no single task sorts the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.functions.text import trim_text


def count_by(df: DataFrame, keys: list[str], name: str = "vehicles") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_per_group(counts: DataFrame, group: str, k: int, value: str = "vehicles") -> DataFrame:
    """Rows whose dense rank of ``value`` (highest first) within ``group`` is at most k."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int")).filter(F.col("rank") <= k)


def top_overall(counts: DataFrame, k: int, value: str = "vehicles") -> DataFrame:
    """Rows ranked 1 + (number of rows with a strictly larger value), rank <= k.

    Only the k largest distinct values can rank within k.  They are found
    with ``orderBy().limit(k)``, which keeps a top-k per partition and merges
    those, so no task sorts all groups; ranks are then computed over those k
    rows and broadcast back to the groups.
    """
    levels = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    top_levels = levels.orderBy(F.col(value).desc()).limit(k)
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top_levels.select(
        value, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"),
    ).filter(F.col("rank") <= k)
    return counts.join(F.broadcast(ranks), value)


def top_makes_per_state(kept: DataFrame, k: int = 3) -> DataFrame:
    counts = count_by(kept, ["state", "make"])
    return top_per_group(counts, "state", k).select("state", "make", "vehicles", "rank")


def top_models_overall(kept: DataFrame, k: int = 20) -> DataFrame:
    counts = count_by(kept, ["make", "model"])
    return top_overall(counts, k).select("make", "model", "vehicles", "rank")


def top_vin_prefixes(registrations: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent VIN prefixes over all rows, with their share of counted rows."""
    vin = F.upper(trim_text("vin"))
    counted = registrations.select(vin.alias("vin")).filter(
        F.col("vin").isNotNull() & (F.col("vin") != F.lit(""))
    )
    counts = count_by(counted, ["vin"], "rows")
    total = counts.agg(F.sum("rows")).scalar()
    return top_overall(counts, k, "rows").select(
        "vin", "rows", (F.col("rows") / total).alias("share"), "rank"
    )
