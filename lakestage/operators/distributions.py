"""Distributions of electric range: quantiles, histograms, shares, distinct counts.

Exact percentiles use Spark's ``percentile`` aggregate, whose buffer holds one
count per distinct value; ranges take a few hundred distinct values, so the
buffer stays small and partial aggregation works at any row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.functions.geo import grid_cell, point_lat, point_lon
from lakestage.functions.text import is_battery_label, is_hybrid_label

QUARTILES = [0.25, 0.5, 0.75]
TYPE_YEAR = ["electric_vehicle_type", "model_year"]


def _ranged(kept: DataFrame) -> DataFrame:
    return kept.filter(F.col("electric_range") > 0)


def exact_quartiles(kept: DataFrame) -> DataFrame:
    """p25, median and p75 of positive ranges, linearly interpolated between
    neighbours at positions (n - 1) * f."""
    q = F.percentile(F.col("electric_range"), QUARTILES)
    agg = _ranged(kept).groupBy(*TYPE_YEAR).agg(F.count(F.lit(1)).alias("vehicles"), q.alias("_q"))
    return agg.select(
        *TYPE_YEAR, "vehicles",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75"),
    )


def approx_quartiles(kept: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles of positive ranges with rank error at most n / ``accuracy``.

    Each value is an actual range of the group.  The sketch has a fixed size
    per group, so memory does not grow with the group.
    """
    q = F.percentile_approx(F.col("electric_range"), QUARTILES, accuracy)
    agg = _ranged(kept).groupBy(*TYPE_YEAR).agg(F.count(F.lit(1)).alias("vehicles"), q.alias("_q"))
    return agg.select(
        *TYPE_YEAR, "vehicles",
        F.col("_q")[0].cast("int").alias("p25"), F.col("_q")[1].cast("int").alias("median"),
        F.col("_q")[2].cast("int").alias("p75"),
    )


def range_histogram(kept: DataFrame, width: int = 50) -> DataFrame:
    """Vehicles per type label and range bucket of ``width`` miles."""
    bucket = (F.floor(F.col("electric_range") / F.lit(width)) * F.lit(width)).cast("int")
    return kept.groupBy("electric_vehicle_type", bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("vehicles")
    )


def share_within(kept: DataFrame, group: str, item: str) -> DataFrame:
    """Vehicles per (group, item) and their share of the group's vehicles.

    The window runs over the aggregated (group, item) rows only.
    """
    counts = kept.groupBy(group, item).agg(F.count(F.lit(1)).alias("vehicles"))
    w = Window.partitionBy(group)
    return counts.withColumn("share", F.col("vehicles") / F.sum("vehicles").over(w))


def type_share_by_year(kept: DataFrame) -> DataFrame:
    """Battery, plug-in hybrid and other vehicles per model year."""
    bev, phev = is_battery_label("electric_vehicle_type"), is_hybrid_label("electric_vehicle_type")
    agg = kept.groupBy("model_year").agg(
        F.count_if(bev).alias("bev_vehicles"),
        F.count_if(~bev & phev).alias("phev_vehicles"),
        F.count_if(~bev & ~phev).alias("other_vehicles"),
    )
    total = F.col("bev_vehicles") + F.col("phev_vehicles") + F.col("other_vehicles")
    return agg.withColumn("bev_share", F.col("bev_vehicles") / total)


def bev_share_by_county(kept: DataFrame) -> DataFrame:
    agg = kept.groupBy("county").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(is_battery_label("electric_vehicle_type")).alias("bev_vehicles"),
    )
    return agg.withColumn("bev_share", F.col("bev_vehicles") / F.col("vehicles"))


def location_grid(kept: DataFrame, cell: float = 0.1) -> DataFrame:
    """Vehicles and mean range per grid cell of the registered location point."""
    lon, lat = point_lon(F.col("vehicle_location")), point_lat(F.col("vehicle_location"))
    cells = kept.select(
        grid_cell(lon, cell).alias("cell_lon"), grid_cell(lat, cell).alias("cell_lat"), "electric_range"
    ).filter(F.col("cell_lon").isNotNull() & F.col("cell_lat").isNotNull())
    return cells.groupBy("cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("electric_range").alias("avg_electric_range")
    )
