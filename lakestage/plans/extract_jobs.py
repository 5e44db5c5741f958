"""Jobs over delivered extract lines and the stage log, each ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestage.operators import drift, extracts, history, runs
from lakestage.operators.cleaning import quality_filter
from lakestage.plans.workspace import new_run_folder
from lakestage.sources.extracts import parse_registrations
from lakestage.sources.files import read_table

LINES = "ev_csv_lines"
STAGE_LOG = "stage_runs"


def csv_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: header check, line counts by kind, arrival."""
    return extracts.file_manifest(read_table(spark, tables_dir, LINES)).select(
        "file_name", "extract_date", "arrived_at", "header_ok", "data_lines", "blank_lines",
        "malformed_lines", "crlf",
    )


def late_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived after a file of a later extract had arrived."""
    return extracts.late_files(read_table(spark, tables_dir, LINES))


def latest_vehicle_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's record from its newest extract."""
    return extracts.latest_records(read_table(spark, tables_dir, LINES))


def vehicle_address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive extract records of a vehicle with a changed state or city."""
    return extracts.address_changes(read_table(spark, tables_dir, LINES))


def stage_restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each unfinished run in the stage log, the stage to resume at."""
    return runs.restart_plan(read_table(spark, tables_dir, STAGE_LOG))


def layer_location_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database names and locations of each run's layers, unsafe names rejected."""
    return runs.layer_locations(read_table(spark, tables_dir, STAGE_LOG))


def stage_attempt_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures, stops and run times per stage, from the stage log."""
    return runs.stage_timings(read_table(spark, tables_dir, STAGE_LOG))


def extract_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines repeated within one delivered file, before they reach the raw table."""
    return extracts.repeated_lines(read_table(spark, tables_dir, LINES))


def vehicle_id_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery of each vehicle id in the extracts, and whether the
    registry already holds it."""
    return extracts.first_deliveries(
        read_table(spark, tables_dir, LINES), read_table(spark, tables_dir, "ev_registrations")
    )


def extract_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values and malformed numbers per field of each delivered file, to catch a
    supplier changing its export."""
    return extracts.field_drift(read_table(spark, tables_dir, LINES))


def vehicle_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each vehicle's record, with the extract dates it was valid between."""
    return history.record_versions(read_table(spark, tables_dir, LINES))


def fleet_by_extract_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and mean range per state and type, as known at each extract date."""
    return history.fleet_by_date(read_table(spark, tables_dir, LINES))


def extract_range_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the electric ranges moved between extracts, from one stored sketch per file."""
    kept = quality_filter(parse_registrations(read_table(spark, tables_dir, LINES), ["file_name", "extract_date"]))
    path = new_run_folder(spark, "range-sketches")
    drift.range_sketches(kept, ["extract_date", "file_name"]).write.parquet(path)
    return drift.range_drift(spark.read.parquet(path))
