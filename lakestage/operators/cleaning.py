"""Cleaning and quality rules that turn landing registrations into curated rows.

Every rule is a built-in column expression evaluated over the *cleaned*
values, so Catalyst folds the projection and the filter into one code-generated
stage and pushes the plain numeric bounds (``model_year > 2000``,
``electric_range >= 0``) down into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import cast_string, trim_text, upper_text
from lakestage.schemas import CURATED_COLUMNS, REGISTRATION_COLUMNS

# How each curated column is derived from the landing columns.
UPPER_COLUMNS = ("county", "city", "state", "make", "model")
TEXT_ID_COLUMNS = ("legislative_district", "dol_vehicle_id")

# Quality rules in the order they are reported; each names the condition that
# makes a row fail.  ``vin`` is tested after trimming, so blank text passes.
RULE_ORDER = (
    "vin_null",
    "model_year_null",
    "model_year_not_after_2000",
    "electric_range_null",
    "electric_range_negative",
)


def clean_column(name: str) -> Column:
    """Cleaned value of one registration column under the curated rules."""
    if name == "vin":
        return trim_text(name)
    if name in UPPER_COLUMNS:
        return upper_text(name)
    if name in TEXT_ID_COLUMNS:
        return cast_string(name)
    return F.col(name)


def conform(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Compute, alias and order columns in one projection (the target's layout)."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])


def curated_projection() -> dict[str, Column]:
    """Curated layout: cleaned columns with the partition column last."""
    return {name: clean_column(name) for name in CURATED_COLUMNS}


def require_not_null(*columns: str) -> Column:
    out = F.lit(True)
    for c in columns:
        out = out & F.col(c).isNotNull()
    return out


def require_above(column: str, bound: int) -> Column:
    """Exclusive lower bound; null fails."""
    return F.col(column) > F.lit(bound)


def require_at_least(column: str, bound: int) -> Column:
    """Inclusive lower bound; null fails."""
    return F.col(column) >= F.lit(bound)


def curated_rules() -> Column:
    """The AND of all quality rules, over cleaned column names."""
    return (
        require_not_null("vin", "model_year")
        & require_above("model_year", 2000)
        & require_at_least("electric_range", 0)
    )


def quality_filter(df: DataFrame, rules: Column | None = None) -> DataFrame:
    """Keep rows whose rules are true; false or null discards the row."""
    return df.filter(curated_rules() if rules is None else rules)


def curate(landing: DataFrame) -> DataFrame:
    """Landing registrations cleaned and filtered into the curated layout."""
    return quality_filter(conform(landing, curated_projection()))


def clean_registrations(landing: DataFrame) -> DataFrame:
    """Kept registrations with cleaned text but raw types, for analytics.

    The same rows as :func:`curate`, with ``legislative_district`` and
    ``dol_vehicle_id`` left numeric so grouping and counting need no casts.
    """
    # A null VIN stays null after trimming; testing the stored column as well
    # lets the reader skip such rows before the text is cleaned.
    cleaned = landing.filter(F.col("vin").isNotNull()).select(
        *[(clean_column(c) if c not in TEXT_ID_COLUMNS else F.col(c)).alias(c)
          for c in REGISTRATION_COLUMNS]
    )
    return quality_filter(cleaned)


def first_broken_rule() -> Column:
    """Name of the first quality rule a raw row breaks, null when it breaks none."""
    vin = trim_text("vin")
    year, rng = F.col("model_year"), F.col("electric_range")
    return (
        F.when(vin.isNull(), F.lit("vin_null"))
        .when(year.isNull(), F.lit("model_year_null"))
        .when(year <= 2000, F.lit("model_year_not_after_2000"))
        .when(rng.isNull(), F.lit("electric_range_null"))
        .when(rng < 0, F.lit("electric_range_negative"))
    )


def rejected_rows(landing: DataFrame) -> DataFrame:
    """Raw rows the quality rules discard, unchanged, with the first broken rule."""
    return (
        landing.select(*REGISTRATION_COLUMNS, first_broken_rule().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def rule_counts(landing: DataFrame) -> DataFrame:
    """Rows breaking each rule (a row counts under every rule it breaks), plus
    blank-VIN rows that pass and rows that break nothing; one pass, no shuffle
    beyond a single-row global aggregate."""
    vin = trim_text("vin")
    year, rng = F.col("model_year"), F.col("electric_range")
    conditions = {
        "vin_null": vin.isNull(),
        "model_year_null": year.isNull(),
        "model_year_not_after_2000": year.isNotNull() & (year <= 2000),
        "electric_range_null": rng.isNull(),
        "electric_range_negative": rng.isNotNull() & (rng < 0),
        "vin_blank": vin == F.lit(""),
        "kept": first_broken_rule().isNull(),
    }
    totals = landing.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()]
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in conditions)
    return totals.select(
        F.expr(f"stack({len(conditions)}, {stack}) AS (rule, failing_rows)")
    )
