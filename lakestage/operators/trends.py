"""Per-state series over model years.

Both reports aggregate first (one row per state and year), so the window
partitions hold a few dozen rows each, however large the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vehicles_by_state_year(kept: DataFrame) -> DataFrame:
    return kept.groupBy("state", "model_year").agg(F.count(F.lit(1)).alias("vehicles"))


def year_over_year(kept: DataFrame) -> DataFrame:
    """Vehicles per state and year with the change from the state's previous year."""
    w = Window.partitionBy("state").orderBy("model_year")
    counts = vehicles_by_state_year(kept)
    return counts.select(
        "state", "model_year", "vehicles",
        F.lag("model_year").over(w).alias("prev_year"),
        F.lag("vehicles").over(w).alias("prev_vehicles"),
    ).withColumn("change", F.col("vehicles") - F.col("prev_vehicles"))


def cumulative_by_year(kept: DataFrame) -> DataFrame:
    """Running total of vehicles per state by model year."""
    w = Window.partitionBy("state").orderBy("model_year").rowsBetween(Window.unboundedPreceding, 0)
    counts = vehicles_by_state_year(kept)
    return counts.withColumn("cumulative_vehicles", F.sum("vehicles").over(w))
