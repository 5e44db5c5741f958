"""Places of rows within ordered groups, without a task that holds a whole group.

Rows are range-partitioned by group and order, so a group with a large part of
all rows spreads over many slices.  Each slice numbers its own rows; totals of
the earlier slices of a group give places in the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.plans.workspace import new_run_folder


def numbered(rows: DataFrame, group: str, order: list[str], ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``slice``, ``place`` (from 0 within the group, nulls first) and ``size`` of the group.

    ``ties`` order the few rows that are equal in ``order``; they share a slice.
    The rows are written once to the shared work folder, so places hold even if
    tasks are run again.
    """
    spark, keys = rows.sparkSession, [F.col(c).asc_nulls_first() for c in (group, *order, *ties)]
    path = new_run_folder(spark, "ordered")
    at = F.monotonically_increasing_id()  # the partition's number, then the row's number in it
    (rows.repartitionByRange(*keys[:len(order) + 1]).sortWithinPartitions(*keys).withColumn("at", at)
     .withColumn("slice", F.shiftright("at", 33)).write.parquet(path))
    stored = spark.read.parquet(path)
    slices = stored.groupBy(F.col(group).alias("_group"), F.col("slice").alias("_slice")).agg(
        F.min("at").alias("_first"), F.count("*").alias("_own"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_group", "_slice", "_first", F.sum("_own").over(whole).alias("size"),
                           F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before"))
    mine = F.col(group).eqNullSafe(F.col("_group")) & (F.col("slice") == F.col("_slice"))
    return stored.join(slices, mine).select(
        *rows.columns, "slice", (F.col("at") - F.col("_first") + F.col("_before")).alias("place"), "size")
