"""A stored summary that is kept up to date from changed rows.

Each group holds its count and the sum of its ranges, so differences can be
added, and the number of the last change that it took in.  Changes are numbered
1, 2, ... in their order; one that a group has taken in already is not added
again, so a run that stopped half way can simply be repeated.  A group left
without vehicles stays behind with a count of zero for the same reason, and
readers do not see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.catalog.layers import LayerConfig, create_layer, define_parquet_table
from lakestage.operators.summary_changes import summary_changes
from lakestage.schemas import SUMMARY_COLUMNS, SUMMARY_KEYS
from lakestage.sinks.tables import write_by_name
from lakestage.sources.files import read_partitioned_parquet

TABLE = "vehicle_running_summary"
TOTALS = ["total_vehicles", "range_sum", "rows_added", "rows_removed"]
FIELDS = [("state", T.StringType()), ("electric_vehicle_type", T.StringType()),
          *((name, T.LongType()) for name in TOTALS), ("last_change", T.IntegerType()),
          ("model_year", T.IntegerType())]
SCHEMA = T.StructType([T.StructField(*f) for f in FIELDS])


def _stored(spark: SparkSession, cfg: LayerConfig) -> DataFrame:
    return read_partitioned_parquet(spark, cfg.table_location("functional", TABLE), SCHEMA)


def _write(spark: SparkSession, cfg: LayerConfig, rows: DataFrame, mode: str) -> None:
    table = cfg.table("functional", TABLE)
    define_parquet_table(spark, table, FIELDS, ["model_year"], cfg.table_location("functional", TABLE),
                         overwrite_mode=mode, replace=True)
    write_by_name(spark, rows.select(*SCHEMA.names).repartition("model_year"), table)


def start(spark: SparkSession, cfg: LayerConfig, curated: DataFrame) -> None:
    """Stores the summary of all curated rows, in place of any earlier one."""
    create_layer(spark, cfg, "functional")
    whole = summary_changes(curated.withColumn("change", F.lit(1)))
    _write(spark, cfg, whole.withColumn("rows_added", F.lit(0).cast("bigint"))
           .withColumn("last_change", F.lit(0)), "static")


def apply_changes(spark: SparkSession, cfg: LayerConfig, changes: DataFrame, number: int) -> None:
    """Adds changed rows (with ``change``, as ``row_changes`` gives them) to the stored summary.

    Only model years with a changed group are read and written.
    """
    added = summary_changes(changes)
    years = [r["model_year"] for r in added.select("model_year").distinct().collect()]
    if not years:
        return
    old = _stored(spark, cfg).where(F.col("model_year").isin(years))
    both = old.withColumn("new", F.lit(False)).unionByName(
        added.withColumn("last_change", F.lit(number)).withColumn("new", F.lit(True)))
    seen = F.max(F.when(~F.col("new"), F.col("last_change")))
    has_new = F.max("new")

    def total(name: str, which: bool):
        return F.coalesce(F.sum(F.when(F.col("new") == which, F.col(name))), F.lit(0))

    grouped = both.groupBy(*SUMMARY_KEYS).agg(
        (has_new & (F.coalesce(seen, F.lit(-1)) < number)).alias("takes"), seen.alias("seen"),
        *(total(name, which).alias(f"{name}_{which}") for name in TOTALS for which in (False, True)))
    old_and_new = lambda name: (F.col(f"{name}_False"), F.col(f"{name}_True"))
    counts = [(a + F.when(F.col("takes"), b).otherwise(0)).alias(name)
              for name in TOTALS[:2] for a, b in [old_and_new(name)]]
    rows = [F.when(F.col("takes"), b).otherwise(a).alias(name) for name in TOTALS[2:] for a, b in [old_and_new(name)]]
    _write(spark, cfg, grouped.select(*SUMMARY_KEYS, *counts, *rows, F.when(
        F.col("takes"), number).otherwise(F.col("seen")).alias("last_change")), "dynamic")


def read(spark: SparkSession, cfg: LayerConfig, since: int) -> DataFrame:
    """The summary, with the rows that each group gained and lost in the last change after ``since``."""
    recent = F.col("last_change") > since
    stored = _stored(spark, cfg).where("total_vehicles > 0")
    return stored.withColumn("avg_electric_range", F.col("range_sum") / F.col("total_vehicles")).select(
        *SUMMARY_COLUMNS, *(F.when(recent, F.col(c)).otherwise(0).alias(c) for c in TOTALS[2:]))
