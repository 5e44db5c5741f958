"""What changed between two states of a table, as rows and as differences of its summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.schemas import SUMMARY_KEYS


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every different row with ``change``: how many more copies of it there are after than before.

    Rows with equally many copies are left out; nulls equal nulls.
    """
    columns = before.columns
    signed = before.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
    return signed.groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0")


def summary_changes(changes: DataFrame) -> DataFrame:
    """Per summary group what the changed rows add: vehicles and the sum of their ranges."""
    n = F.col("change")
    return changes.groupBy(*SUMMARY_KEYS).agg(
        F.sum(n).alias("total_vehicles"), F.sum(n * F.col("electric_range")).alias("range_sum"),
        F.sum(F.greatest(n, F.lit(0))).alias("rows_added"), F.sum(F.greatest(-n, F.lit(0))).alias("rows_removed"))
