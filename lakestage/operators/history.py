"""Vehicle records over time, built from successive extracts.

One record counts per vehicle and extract date, so a vehicle's history is never
longer than the list of extract dates, and a window per vehicle stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.operators.cleaning import TEXT_ID_COLUMNS, clean_column, quality_filter
from lakestage.operators.extracts import parsed_records
from lakestage.schemas import REGISTRATION_COLUMNS


def dated_records(lines: DataFrame) -> DataFrame:
    """The record that counts for each vehicle id and extract date, as struct ``record``.

    Among several it is the one that arrived last, then the one with the greatest
    file name and line number.
    """
    return parsed_records(lines).groupBy("dol_vehicle_id", "extract_date").agg(F.max_by(
        F.struct(*REGISTRATION_COLUMNS), F.struct("arrived_at", "file_name", "line_no")).alias("record"))


def record_versions(lines: DataFrame) -> DataFrame:
    """Each version of a vehicle's cleaned record, with the extract dates it was valid between.

    A version begins where any column differs from the record before; the last
    one of a vehicle has a null ``valid_to``.
    """
    by_date = Window.partitionBy("dol_vehicle_id").orderBy("extract_date")
    cleaned = dated_records(lines).select("extract_date", "record.*").select("extract_date", *(
        (F.col(c) if c in TEXT_ID_COLUMNS else clean_column(c)).alias(c) for c in REGISTRATION_COLUMNS))
    record = F.struct(*REGISTRATION_COLUMNS)
    starts = cleaned.withColumn("same", record.eqNullSafe(F.lag(record).over(by_date))).where("not same")
    return starts.select(*REGISTRATION_COLUMNS, F.col("extract_date").alias("valid_from"),
                         F.lead("extract_date").over(by_date).alias("valid_to"))


def fleet_by_date(lines: DataFrame) -> DataFrame:
    """Vehicles and mean range per state and type, as known at each extract date.

    A record counts from its extract date until the vehicle's next one.  So it adds
    to its group at the first date and is taken off at the second; running totals of
    these changes give the fleet, and no vehicle is repeated for every date.
    """
    by_date = Window.partitionBy("dol_vehicle_id").orderBy("extract_date")
    spans = dated_records(lines).withColumn("until", F.lead("extract_date").over(by_date))
    cleaned = spans.select("extract_date", "until", "record.*").select("extract_date", "until", *(
        clean_column(c).alias(c) for c in REGISTRATION_COLUMNS))
    kept = quality_filter(cleaned).select("state", "electric_vehicle_type", "electric_range", F.inline(
        F.array(F.struct(F.col("extract_date").alias("day"), F.lit(1).alias("sign")),
                F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))))
    group = ["state", "electric_vehicle_type"]
    changes = kept.where("day is not null").groupBy(*group, "day").agg(
        F.sum("sign").alias("vehicles"), F.sum(F.col("sign") * F.col("electric_range")).alias("miles"))
    in_group = Window.partitionBy(*group).orderBy("day")
    totals = changes.select(*group, "day", F.lead("day").over(in_group).alias("next"),
                            F.sum("vehicles").over(in_group).alias("total_vehicles"),
                            F.sum("miles").over(in_group).alias("miles")).where("total_vehicles > 0")
    # One value per delivery, whatever the number of vehicles.
    dates = [r[0] for r in lines.select("extract_date").distinct().sort("extract_date").collect()]
    covered = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda d: (d >= F.col("day")) & (
        F.col("next").isNull() | (d < F.col("next"))))
    return totals.select(F.explode(covered).alias("extract_date"), *group, "total_vehicles",
                         (F.col("miles") / F.col("total_vehicles")).alias("avg_electric_range"))
