"""Table writes that bind columns by name, never by position.

A positional insert silently rotates columns when the written frame's order
differs from the table's (the partition column is always last in a table).
Every write here first compares the column sets, fails before touching the
table when a column is missing or extra, and then issues
``INSERT OVERWRITE ... BY NAME``.  The written row count is observed during
the write itself, so no second pass over the input is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class ColumnMismatch(ValueError):
    """The frame and the target table do not have the same columns."""


def check_columns(df: DataFrame, target_columns: list[str]) -> None:
    have = {c.lower() for c in df.columns}
    want = {c.lower() for c in target_columns}
    if have != want:
        raise ColumnMismatch(
            f"columns differ from the target: missing {sorted(want - have)}, "
            f"extra {sorted(have - want)}"
        )


def write_by_name(spark: SparkSession, df: DataFrame, table: str, overwrite: bool = True) -> int:
    """Write ``df`` into ``table`` by column name; returns the rows written.

    Whether an overwrite replaces all partitions or only those present in the
    rows follows the table's own ``partitionOverwriteMode`` option.
    """
    check_columns(df, spark.table(table).columns)
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    verb = "INSERT OVERWRITE TABLE" if overwrite else "INSERT INTO"
    spark.sql(f"{verb} {table} BY NAME SELECT * FROM {{frame}}", frame=observed)
    return int(observation.get.get("rows", 0)) if observation.get else 0


def overwrite_text(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Replace all rows of a delimited text table."""
    return write_by_name(spark, df, table)


def overwrite_avro(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Replace all rows of an Avro table."""
    return write_by_name(spark, df, table)


def refresh_partitioned(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Full refresh of a partitioned table defined with static overwrite."""
    return write_by_name(spark, df, table)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Replace only the partitions present in ``df`` (table in dynamic mode).

    An empty ``df`` leaves the table unchanged.
    """
    return write_by_name(spark, df, table)
