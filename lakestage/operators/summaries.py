"""Grouped counts and means over kept registrations.

Each summary is one ``groupBy().agg()``: Spark computes a partial aggregate in
every map task before the single shuffle on the keys, so a hot key (one state
holds most vehicles) is collapsed to one row per task before it moves.  No
salting is needed for sums, counts and means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.functions.text import trim_text
from lakestage.schemas import SUMMARY_COLUMNS, SUMMARY_KEYS


def group_count_avg(
    df: DataFrame, keys: list[str | Column], column: str = "electric_range",
    count_name: str = "total_vehicles", avg_name: str = "avg_electric_range",
) -> DataFrame:
    """Row count and unrounded mean of ``column`` per group; null keys form groups."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.avg(column).alias(avg_name)
    )


def group_count(df: DataFrame, keys: list[str | Column], name: str = "total_vehicles") -> DataFrame:
    """Rows per group (not distinct values); null keys form groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_avg(df: DataFrame, keys: list[str | Column], column: str, name: str) -> DataFrame:
    """Unrounded mean of ``column`` per group."""
    return df.groupBy(*keys).agg(F.avg(column).alias(name))


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows (partial counts per task, then a sum)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def vehicle_summary(curated: DataFrame) -> DataFrame:
    """Vehicles and mean electric range per state, type label and model year."""
    return group_count_avg(curated, SUMMARY_KEYS).select(*SUMMARY_COLUMNS)


def known_range_summary(curated: DataFrame) -> DataFrame:
    """Summary whose mean ignores zero ranges (zero means never researched)."""
    ranged = F.when(F.col("electric_range") > 0, F.col("electric_range"))
    return curated.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("total_vehicles"),
        F.count(ranged).alias("ranged_vehicles"),
        F.avg(ranged).alias("avg_known_range"),
    )


def distinct_vehicles_summary(curated: DataFrame) -> DataFrame:
    """Rows, distinct VIN prefixes and distinct vehicle ids per summary group.

    Spark plans the two exact distinct counts with an Expand and a two-level
    aggregate: the first level is keyed by (group, value) with a map-side
    partial aggregate, so a hot VIN collapses before the shuffle.
    """
    return curated.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("vin").alias("distinct_vins"),
        F.count_distinct("dol_vehicle_id").alias("distinct_vehicle_ids"),
    )


def summary_by(curated: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Vehicles and mean range for any grouping of kept rows."""
    return group_count_avg(curated, keys)


def make_model_year_summary(curated: DataFrame) -> DataFrame:
    return curated.groupBy("make", "model", "model_year").agg(
        F.count(F.lit(1)).alias("total_vehicles"),
        F.avg("electric_range").alias("avg_electric_range"),
        F.min("electric_range").alias("min_electric_range"),
        F.max("electric_range").alias("max_electric_range"),
    )


def utility_names(field: Column) -> Column:
    """Single utilities of a multi-utility field: split at runs of '|', trim
    U+0020 spaces, drop empty pieces and repeats; a null field gives [null]."""
    pieces = F.transform(F.split(field, r"\|+", -1), lambda p: F.trim(p))
    kept = F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))
    return F.when(field.isNull(), F.array(F.lit(None).cast("string"))).otherwise(kept)


def utility_summary(curated: DataFrame) -> DataFrame:
    """Vehicles and mean range per single electric utility."""
    exploded = curated.select(
        F.explode(utility_names(F.col("electric_utility"))).alias("utility"), "electric_range"
    )
    return group_count_avg(exploded, ["utility"])


def utility_share_by_state(curated: DataFrame) -> DataFrame:
    """Vehicles per (state, single utility) and their share of the state's
    kept vehicles; a vehicle served by several utilities counts for each."""
    exploded = curated.select(
        "state", F.posexplode_outer(utility_names(F.col("electric_utility"))).alias("_pos", "utility"))
    # A vehicle's first utility, or its lack of one, counts the vehicle itself.
    grouped = exploded.groupBy("state", "utility", F.isnull("_pos").alias("_none")).agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.coalesce("_pos", F.lit(0)) == 0).alias("_own"))
    of_state = F.sum("_own").over(Window.partitionBy("state"))  # a row per utility of the state
    shared = grouped.withColumn("share", F.col("vehicles") / of_state)
    return shared.filter(~F.col("_none")).select("state", "utility", "vehicles", "share")


def postal_summary(curated: DataFrame) -> DataFrame:
    """Vehicles and mean range per five-digit postal code (leading zeros kept)."""
    postal5 = F.substring(trim_text("postal_code"), 1, 5).alias("postal5")
    return group_count_avg(curated.select(postal5, "electric_range"), ["postal5"])


def state_totals(curated: DataFrame) -> DataFrame:
    """Vehicles, mean range and share of all kept vehicles per state.

    The share divides by the sum of the states' counts, a window over one row per state.
    """
    total = F.sum("total_vehicles").over(Window.partitionBy())
    return group_count_avg(curated, ["state"]).withColumn("share", F.col("total_vehicles") / total)


def rollup_summary(curated: DataFrame) -> DataFrame:
    """Summary with subtotals per (state, type), per state and a grand total.

    ``level`` counts the grouped keys (3 down to 0), telling a subtotal row
    from a group whose key is null.
    """
    rolled = curated.rollup(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("total_vehicles"),
        F.avg("electric_range").alias("avg_electric_range"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(
        level.alias("level"), *SUMMARY_KEYS, "total_vehicles", "avg_electric_range"
    )
