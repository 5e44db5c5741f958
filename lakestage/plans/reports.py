"""Reports over the registration table, each a job of ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``{name}.parquet``.  Every report
cleans and filters registrations with the curated rules, then aggregates;
only the columns a report needs are read (column pruning reaches the scan)
and the numeric quality bounds are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestage.operators import (
    dependencies,
    distributions,
    estimates,
    labels,
    profiling,
    rankings,
    reconciliation,
    sites,
    sketches,
    summaries,
    trends,
)
from lakestage.operators.cleaning import clean_registrations, curate, rule_counts
from lakestage.operators.extracts import data_line_ids
from lakestage.sources.files import read_table

REGISTRATIONS = "ev_registrations"
LINES = "ev_csv_lines"
STORED_SUMMARY = "ev_summary_stored"


def registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTRATIONS)


def kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations that pass the quality rules, text cleaned."""
    return clean_registrations(registrations(spark, tables_dir))


def vehicle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and mean electric range per state, type label and model year."""
    return summaries.vehicle_summary(kept(spark, tables_dir))


def summary_known_range_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle summary whose mean ignores zero (never researched) ranges."""
    return summaries.known_range_summary(kept(spark, tables_dir)).select(
        "state", "electric_vehicle_type", "model_year", "total_vehicles",
        "ranged_vehicles", "avg_known_range",
    )


def distinct_vehicles_by_state_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct VIN prefixes and distinct vehicle ids per summary group."""
    return summaries.distinct_vehicles_summary(kept(spark, tables_dir)).select(
        "state", "electric_vehicle_type", "model_year", "total_rows", "distinct_vins",
        "distinct_vehicle_ids",
    )


def summary_by_county_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.summary_by(kept(spark, tables_dir), ["county", "city"])


def summary_by_make_model_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.make_model_year_summary(kept(spark, tables_dir))


def summary_by_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and mean range per single electric utility."""
    return summaries.utility_summary(kept(spark, tables_dir))


def summary_by_legislative_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.summary_by(kept(spark, tables_dir), ["state", "legislative_district"])


def summary_by_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.postal_summary(kept(spark, tables_dir))


def state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.state_totals(kept(spark, tables_dir))


def summary_rollup_state_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.rollup_summary(kept(spark, tables_dir))


def type_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.type_share_by_year(kept(spark, tables_dir))


def bev_share_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.bev_share_by_county(kept(spark, tables_dir))


def range_histogram_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.range_histogram(kept(spark, tables_dir))


def eligibility_mix_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.share_within(kept(spark, tables_dir), "electric_vehicle_type", "cafv_eligibility")


def median_range_by_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quartiles of positive ranges per type and year."""
    return distributions.exact_quartiles(kept(spark, tables_dir))


def approx_range_quantiles_by_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of positive ranges (rank error under 1%)."""
    return distributions.approx_quartiles(kept(spark, tables_dir))


def vehicles_by_location_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.location_grid(kept(spark, tables_dir))


def top_makes_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_makes_per_state(kept(spark, tables_dir))


def top_models_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_models_overall(kept(spark, tables_dir))


def top_vin_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_vin_prefixes(registrations(spark, tables_dir))


def year_over_year_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.year_over_year(kept(spark, tables_dir))


def cumulative_vehicles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cumulative_by_year(kept(spark, tables_dir))


def approx_distinct_vins_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct VIN prefixes per state (exact for small states)."""
    return sketches.approx_distinct_by(kept(spark, tables_dir), "state", "vin", "approx_distinct_vins")


def approx_distinct_vehicle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicle ids over the registry and all extracts."""
    ids = registrations(spark, tables_dir).select("dol_vehicle_id").unionByName(
        data_line_ids(read_table(spark, tables_dir, LINES))
    )
    return sketches.approx_distinct_total(ids, "dol_vehicle_id", "approx_ids")


def quality_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_counts(registrations(spark, tables_dir))


def duplicate_registration_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_rows(registrations(spark, tables_dir))


def conflicting_vehicle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.conflicting_ids(registrations(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(registrations(spark, tables_dir))


def group_key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.key_spellings(registrations(spark, tables_dir))


def registry_extract_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicle ids in both sources, only the registry, only the extracts."""
    return reconciliation.id_reconciliation(
        registrations(spark, tables_dir).select("dol_vehicle_id"),
        data_line_ids(read_table(spark, tables_dir, LINES)),
    )


def summary_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups added, removed or changed against the stored summary."""
    return reconciliation.summary_changes(
        vehicle_summary(spark, tables_dir), read_table(spark, tables_dir, STORED_SUMMARY)
    )


def registration_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Up to ten complete registration rows, as stored."""
    return registrations(spark, tables_dir).limit(n)



def summary_year_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model year, stored against freshly computed vehicles and groups."""
    return reconciliation.summary_year_drift(
        vehicle_summary(spark, tables_dir), read_table(spark, tables_dir, STORED_SUMMARY)
    )


def utility_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each single electric utility among a state's kept vehicles."""
    return summaries.utility_share_by_state(kept(spark, tables_dir))


def missing_range_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated registrations with an estimate where the electric range was never researched."""
    return estimates.estimate_ranges(curate(registrations(spark, tables_dir)))


def misspelt_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County, city, make and model names that differ by a letter or two."""
    return labels.misspelt_labels(read_table(spark, tables_dir, REGISTRATIONS), ["county", "city", "make", "model"])


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated columns that one to three others determine, a few rows aside, and nearly constant ones."""
    return dependencies.column_dependencies(curate(registrations(spark, tables_dir)))


def charging_site_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places for charging sites, in order of the vehicles that each is the first to reach."""
    return sites.charging_sites(curate(registrations(spark, tables_dir)))
