"""Source-quality checks on registrations: copies, conflicting ids, column
profiles and how raw key spellings collapse into cleaned group keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import trim_text, upper_text
from lakestage.schemas import REGISTRATION_COLUMNS, REGISTRATION_FIELDS


def duplicate_rows(df: DataFrame, columns: list[str] = REGISTRATION_COLUMNS) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    Grouping treats nulls as equal; a partial aggregate in each map task
    collapses copies of a hot row before the shuffle.
    """
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def conflicting_ids(df: DataFrame, key: str = "dol_vehicle_id",
                    columns: list[str] = REGISTRATION_COLUMNS) -> DataFrame:
    """Ids that appear with at least two different records (versions)."""
    versions = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        versions.groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("rows"))
        .filter(F.col("versions") >= 2)
    )


def column_profile(df: DataFrame, fields=REGISTRATION_FIELDS) -> DataFrame:
    """Nulls, blank text and distinct non-null values of every column.

    Columns are unpivoted into (column, value) pairs, values as exact text
    (integers have one decimal spelling, so distinctness is preserved), then
    counted per (column, value) with map-side combining and summed per column.
    """
    pairs = []
    for name, dtype in fields:
        text = F.col(name).cast("string")
        blank = (trim_text(F.col(name)) == F.lit("")) if dtype.simpleString() == "string" else F.lit(False)
        pairs.append(F.struct(F.lit(name).alias("column_name"), text.alias("value"),
                              F.coalesce(blank, F.lit(False)).alias("blank")))
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("blank").alias("blanks")
    )
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum("blanks").alias("blank_rows"),
        F.count("value").alias("distinct_values"),
    )


def key_spellings(df: DataFrame) -> DataFrame:
    """Raw state and type spellings with the cleaned key each maps to."""
    out = None
    for column in ("state", "electric_vehicle_type"):
        counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        part = counts.select(
            F.lit(column).alias("column_name"), "raw_value",
            upper_text(F.col("raw_value")).alias("cleaned_value"), "rows",
        )
        out = part if out is None else out.unionByName(part)
    return out
