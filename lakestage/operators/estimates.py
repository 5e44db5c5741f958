"""Estimates for values that the registry never researched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.functions.text import upper_text


def estimate_ranges(curated: DataFrame) -> DataFrame:
    """Curated rows with ``estimated_range`` and ``range_year``, the model year it comes from.

    A range above 0 is its own estimate.  A range of 0 takes the mean of the same make,
    model and type in the nearest model year with known ranges, the earlier of two.
    Both columns are null where there is none.

    Rows are first reduced to one per model and year, so the search for the nearest year
    runs over as many rows as a model has years.
    """
    key = ["make", "model", "type", "model_year"]
    rows = curated.withColumn("type", upper_text("electric_vehicle_type"))
    years = rows.groupBy(*key).agg(F.avg(F.when(F.col("electric_range") > 0, F.col("electric_range"))).alias("mean"))
    known = F.when(F.col("mean").isNotNull(), F.struct("model_year", "mean"))
    by_year = Window.partitionBy("make", "model", "type").orderBy("model_year")
    around = years.select(
        *key, F.last(known, ignorenulls=True).over(by_year.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first(known, ignorenulls=True).over(by_year.rowsBetween(0, Window.unboundedFollowing)).alias("after"))
    later = F.col("after.model_year") - F.col("model_year") < F.col("model_year") - F.col("before.model_year")
    nearest = around.select(*key, F.when(F.col("before").isNull() | later, F.col("after"))
                            .otherwise(F.col("before")).alias("nearest"))
    researched = F.col("electric_range") > 0
    return rows.join(nearest, key, "left").select(
        *(rows[c] for c in curated.columns),
        F.when(researched, F.col("electric_range").cast("double")).otherwise(F.col("nearest.mean"))
        .alias("estimated_range"),
        F.when(researched, F.col("model_year")).otherwise(F.col("nearest.model_year")).alias("range_year"))
