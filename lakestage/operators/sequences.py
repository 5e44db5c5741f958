"""Consecutive records per key without gathering a key's records in one task.

A window partitioned by the key alone sends every record of a key to one
task; a key holding a third of all rows would make that task hold a third of
the data.  Here the records are range-partitioned on (key, order columns):
sampling picks the range bounds, so a hot key is spread over several
partitions, each a contiguous slice of the global order.  Each record's
predecessor is found inside its slice by a window over (slice, key), whose
groups are bounded by the slice size.  The first record of a slice can only
continue the key that ended the previous slice; those predecessors come from
a table of one last record per slice (as many rows as partitions), which is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.plans.workspace import new_run_folder


def with_predecessor(
    df: DataFrame, key: str, order: list[str], carry: list[str], partitions: int | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Every row of ``df`` with ``prefix + c`` for each ``c`` in ``order + carry``:
    the values of the previous row of the same key in ``order``, null for a
    key's first row."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    carried = list(dict.fromkeys([*order, *carry]))
    # Stored once: slices planned twice could have different borders.
    path = new_run_folder(spark, "slices")
    df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in sort_cols]) \
        .withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    sliced = spark.read.parquet(path)

    within = Window.partitionBy("_slice", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner = sliced.select(
        "*", *[F.lag(c).over(within).alias(prefix + c) for c in carried],
        (F.row_number().over(within) == 1).alias("_first_in_slice"),
    )

    last_of_slice = (
        sliced.groupBy("_slice")
        .agg(F.max_by(F.struct(*[F.col(c) for c in [key, *carried]]),
                      F.struct(*[F.col(c) for c in sort_cols])).alias("_last"))
    )
    # Previous non-empty slice's last record, for each slice that has rows.
    boundary = last_of_slice.select(
        F.col("_slice"), F.lag("_last").over(Window.orderBy("_slice")).alias("_before")
    )
    joined = inner.join(F.broadcast(boundary), "_slice", "left")
    continues = F.col("_first_in_slice") & F.col(f"_before.{key}").eqNullSafe(F.col(key))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(continues, F.col(f"_before.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in carried],
    )
    return out
