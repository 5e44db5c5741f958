"""Layer load jobs over the input tables, each a job of ``(spark, tables_dir)``.

Each job gets a fresh deployment folder beneath the session's shared work
folder (see :mod:`lakestage.plans.workspace`), runs the real stage (catalog
definitions, by-name writes, Avro or Parquet or text storage) and returns
what it stored, read back.  Results are read by path so they keep their
content if a later job redefines the same catalog names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.catalog.layers import (
    LAYERS,
    LayerConfig,
    create_layer,
    define_parquet_table,
    define_text_table,
    describe_schema,
    list_partitions,
    list_tables,
)
from lakestage.operators.cleaning import curate, rejected_rows
from lakestage.operators.extracts import latest_records
from lakestage.operators.protection import hide_small_groups
from lakestage.operators.summaries import rollup_summary, vehicle_summary
from lakestage.operators.summary_changes import row_changes
from lakestage.plans import running_summary, stages
from lakestage.plans.pipeline import PipelineSettings, run_pipeline
from lakestage.plans.workspace import new_deployment, new_run_folder
from lakestage.schemas import (
    CURATED_COLUMNS,
    CURATED_FIELDS,
    CURATED_SCHEMA,
    REGISTRATION_COLUMNS,
    REGISTRATION_FIELDS,
    SUMMARY_COLUMNS,
    SUMMARY_SCHEMA,
)
from lakestage.sinks import places
from lakestage.sinks.exports import export_csv
from lakestage.sinks.tables import refresh_partitioned, write_by_name
from lakestage.sources.extracts import bind_fields, classify_lines
from lakestage.sources.files import (
    read_csv_inferred,
    read_delimited_export,
    read_partitioned_parquet,
    read_table,
)

REGISTRATIONS = "ev_registrations"
LINES = "ev_csv_lines"
STORED_SUMMARY = "ev_summary_stored"

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("electric_vehicle_type", T.StringType()),
    T.StructField("total_vehicles", T.IntegerType()),
    T.StructField("avg_electric_range", T.DoubleType()),
    T.StructField("model_year", T.IntegerType()),
])

PROTECTED_SCHEMA = T.StructType([
    T.StructField("level", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("electric_vehicle_type", T.StringType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("total_vehicles", T.LongType()),
    T.StructField("avg_electric_range", T.DoubleType()),
])


def raw_layer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV lines parsed into the raw delimited table, read back."""
    cfg = new_deployment(spark, "raw")
    result = stages.load_raw(spark, cfg, read_table(spark, tables_dir, LINES), verbose=True)
    return spark.table(result.table)


def landing_layer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations copied into the Avro landing table, read back."""
    cfg = new_deployment(spark, "landing")
    schema_file = stages.publish_record_schema(spark, cfg)
    result = stages.load_landing(spark, cfg, read_table(spark, tables_dir, REGISTRATIONS), schema_file,
                                 verbose=True)
    return spark.table(result.table)


def _curated(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[LayerConfig, stages.StageResult]:
    cfg = new_deployment(spark, purpose)
    return cfg, stages.load_curated(spark, cfg, read_table(spark, tables_dir, REGISTRATIONS))


def curated_layer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations cleaned, filtered and stored by model year, read back."""
    cfg, _ = _curated(spark, tables_dir, "curated")
    return stages.curated_frame(spark, cfg)


def curated_partition_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of the curated table after a full load."""
    _, result = _curated(spark, tables_dir, "curated-parts")
    return list_partitions(spark, result.table)


def curated_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and data files of each curated model year after a full load, to watch small
    files and skewed years."""
    cfg, _ = _curated(spark, tables_dir, "curated-sizes")
    per_file = stages.curated_frame(spark, cfg).groupBy(
        "model_year", F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("model_year").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"))


def curated_year_scan(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """One model year of the curated table; the filter prunes to its folder."""
    cfg, _ = _curated(spark, tables_dir, "curated-year")
    return stages.curated_frame(spark, cfg).filter(F.col("model_year") == F.lit(year))


def restore_summary(spark: SparkSession, cfg: LayerConfig, stored: DataFrame) -> str:
    """Put a stored summary snapshot into the summary table (full replace)."""
    table = stages.define_summary_table(spark, cfg, "static")
    refresh_partitioned(spark, stored.select(*SUMMARY_COLUMNS), table)
    return table


def _refreshed(spark: SparkSession, tables_dir: str, purpose: str, full: bool) -> tuple[LayerConfig, stages.StageResult]:
    cfg = new_deployment(spark, purpose)
    restore_summary(spark, cfg, read_table(spark, tables_dir, STORED_SUMMARY))
    curated = curate(read_table(spark, tables_dir, REGISTRATIONS))
    return cfg, stages.load_summary(spark, cfg, curated, full_refresh=full)


def summary_layer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summary after replacing only the model years the new summary has."""
    cfg, _ = _refreshed(spark, tables_dir, "summary", full=False)
    return stages.summary_frame(spark, cfg)


def summary_layer_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summary after replacing every partition."""
    cfg, _ = _refreshed(spark, tables_dir, "summary-full", full=True)
    return stages.summary_frame(spark, cfg)


def summary_partition_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary partitions after a partition-overwriting refresh, marking the
    years that came from the new summary."""
    _, result = _refreshed(spark, tables_dir, "summary-parts", full=False)
    fresh = {f"model_year={y}" for y in result.detail["years"]}
    rows = [(p, p in fresh) for p in result.detail["partitions"]]
    return spark.createDataFrame(rows, "partition STRING, from_new BOOLEAN")


def _export(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[LayerConfig, str]:
    cfg = new_deployment(spark, purpose)
    summary = vehicle_summary(curate(read_table(spark, tables_dir, REGISTRATIONS)))
    result = stages.export_summary_csv(spark, cfg, summary)
    return cfg, result.detail["path"]


def summary_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary exported as one named CSV file, read back under its schema."""
    _, path = _export(spark, tables_dir, "export")
    return read_delimited_export(spark, path, SUMMARY_SCHEMA)


def csv_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and inferred types of the exported summary CSV."""
    _, path = _export(spark, tables_dir, "export-infer")
    rows = [(pos, name, dtype) for pos, name, dtype, _ in describe_schema(read_csv_inferred(spark, path))]
    return spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING")


def summary_document_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported CSV loaded as a document collection (JSON Lines here),
    read back as rows."""
    cfg, path = _export(spark, tables_dir, "documents")
    collection = f"{cfg.root}/documents/vehicle_summary"
    stages.export_summary_documents(spark, path, collection, fmt="json", verbose=True)
    from lakestage.sinks.exports import read_documents

    return read_documents(spark, collection, DOCUMENT_SCHEMA)


def _staged(spark: SparkSession, tables_dir: str, purpose: str) -> LayerConfig:
    cfg = new_deployment(spark, purpose)
    restore_summary(spark, cfg, read_table(spark, tables_dir, STORED_SUMMARY))
    settings = PipelineSettings(documents_collection=f"{cfg.root}/documents/vehicle_summary",
                                documents_format="json", schema_file=stages.publish_record_schema(spark, cfg))
    run_pipeline(spark, cfg, read_table(spark, tables_dir, LINES), settings)
    return cfg


def staged_load_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six stages from delivered CSV lines; the stored summary afterwards."""
    cfg = _staged(spark, tables_dir, "staged")
    return stages.summary_frame(spark, cfg)


def layer_table_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of the four layer namespaces after a complete staged load."""
    cfg = _staged(spark, tables_dir, "staged-tables")
    frames = [list_tables(spark, cfg.namespace(layer)) for layer in LAYERS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_schema_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored schema of each layer table after a complete staged load."""
    cfg = _staged(spark, tables_dir, "staged-schema")
    tables = {
        "raw": cfg.table("workload", stages.VEHICLE_TABLE),
        "landing": cfg.table("landing", stages.VEHICLE_TABLE),
        "curated": cfg.table("curated", stages.VEHICLE_TABLE),
        "summary": cfg.table("functional", stages.SUMMARY_TABLE),
    }
    rows = []
    for layer, table in tables.items():
        for pos, name, dtype, nullable in describe_schema(spark.table(table)):
            rows.append((layer, pos, name.lower(), dtype, nullable))
    return spark.createDataFrame(
        rows, "layer STRING, position INT, column_name STRING, data_type STRING, nullable BOOLEAN"
    )


def text_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations stored in a delimited text table and read back through it."""
    cfg = new_deployment(spark, "text")
    create_layer(spark, cfg, "scratch")
    table = cfg.table("scratch", "round_trip")
    define_text_table(spark, table, REGISTRATION_FIELDS, cfg.table_location("scratch", "round_trip"))
    source = read_table(spark, tables_dir, REGISTRATIONS)
    write_by_name(spark, source.select(*reversed(REGISTRATION_COLUMNS)), table)
    return spark.table(table)


def _quarantine_table(spark: SparkSession, cfg: LayerConfig, name: str, fields) -> str:
    create_layer(spark, cfg, "quarantine")
    table = cfg.table("quarantine", name)
    define_parquet_table(spark, table, fields, [], cfg.table_location("quarantine", name), replace=True)
    return table


def quality_rule_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the quality rules discard, with the first broken rule, stored in a
    quarantine table next to the curated load of the kept rows."""
    cfg = new_deployment(spark, "rejections")
    source = read_table(spark, tables_dir, REGISTRATIONS)
    fields = REGISTRATION_FIELDS + [("reason", T.StringType())]
    table = _quarantine_table(spark, cfg, "rejected_registrations", fields)
    write_by_name(spark, rejected_rows(source), table)
    stages.load_curated(spark, cfg, source)
    return spark.read.parquet(cfg.table_location("quarantine", "rejected_registrations"))


def csv_malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines that do not parse cleanly, stored with their reason;
    the clean lines are loaded into the raw table.

    Lines are parsed and classified once and the result is written to the
    deployment's work folder; both tables are then written from that copy,
    each reading only the columns it needs.
    """
    cfg = new_deployment(spark, "malformed")
    lines = read_table(spark, tables_dir, LINES)
    staging = f"{cfg.root}/_classified_lines-{uuid.uuid4().hex}"
    classify_lines(lines).select(
        "file_name", "line_no", "reason", *bind_fields(F.col("tokens"))
    ).write.mode("errorifexists").parquet(staging)
    classified = spark.read.parquet(staging)
    fields = [("file_name", T.StringType()), ("line_no", T.LongType()), ("reason", T.StringType())]
    table = _quarantine_table(spark, cfg, "malformed_lines", fields)
    write_by_name(spark, classified.filter(F.col("reason").isNotNull())
                  .select("file_name", "line_no", "reason"), table)
    create_layer(spark, cfg, "workload")
    raw = cfg.table("workload", stages.VEHICLE_TABLE)
    define_text_table(spark, raw, REGISTRATION_FIELDS, cfg.table_location("workload", stages.VEHICLE_TABLE))
    write_by_name(spark, classified.filter(F.col("reason").isNull()).select(*REGISTRATION_COLUMNS), raw)
    return spark.read.parquet(cfg.table_location("quarantine", "malformed_lines"))


def layer_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per model year in the raw, landing, curated and summary layers
    after a full load of each."""
    from lakestage.operators.reconciliation import layer_counts

    cfg = new_deployment(spark, "reconcile")
    raw = read_table(spark, tables_dir, REGISTRATIONS)
    landing = stages.load_landing(spark, cfg, raw)
    stages.load_curated(spark, cfg, landing.table)
    stages.load_summary(spark, cfg, stages.curated_frame(spark, cfg), full_refresh=True)
    landing_rows = spark.table(landing.table)
    return layer_counts(raw, landing_rows, stages.curated_frame(spark, cfg), stages.summary_frame(spark, cfg))


def merge_by_vehicle_id(target: DataFrame, source: DataFrame) -> DataFrame:
    """Curated rows after an upsert keyed by ``dol_vehicle_id`` (text).

    Target rows whose id is null or absent from the source are kept with
    their repeats; every source row is added.  Null-id rows bypass the join
    (they are always kept, and would otherwise all hash to one partition);
    the rest are anti-joined on the id, with adaptive execution splitting a
    skewed id or broadcasting a small source.
    """
    key = F.col("dol_vehicle_id")
    source_ids = source.select("dol_vehicle_id").filter(key.isNotNull())
    without_id = target.filter(key.isNull())
    unmatched = target.filter(key.isNotNull()).join(source_ids, "dol_vehicle_id", "left_anti")
    return (
        without_id.select(*CURATED_COLUMNS)
        .unionByName(unmatched.select(*CURATED_COLUMNS))
        .unionByName(source.select(*CURATED_COLUMNS))
    )


def upsert_curated(spark: SparkSession, cfg: LayerConfig, records: DataFrame,
                   changes_path: str | None = None) -> int:
    """Merge raw-layout records into the stored curated table by vehicle id.

    Records are curated first and those failing the quality rules are
    ignored; the curated records are written to the deployment's work folder
    once (this also cuts their lineage).  The merged rows depend on the
    table's current content, so they are staged there too before the table
    changes.

    Only the model years that the merge changes are replaced: those of the
    incoming rows and of the stored rows they take the place of.  A year left
    without rows is replaced by nothing, which removes its files, and its
    partition is dropped; other years are neither read nor written.

    ``changes_path`` takes the rows that the merge adds and removes, with their
    numbers (:func:`lakestage.operators.summary_changes.row_changes`).
    """
    table = cfg.table("curated", stages.VEHICLE_TABLE)
    location = cfg.table_location("curated", stages.VEHICLE_TABLE)
    staging = f"{cfg.root}/_merge_staging/{stages.VEHICLE_TABLE}-{uuid.uuid4().hex}"
    curate(records).write.mode("errorifexists").parquet(f"{staging}/source")
    source = spark.read.parquet(f"{staging}/source")
    target = stages.curated_frame(spark, cfg)
    ids = source.select("dol_vehicle_id").filter(F.col("dol_vehicle_id").isNotNull())
    touched = (
        target.join(ids, "dol_vehicle_id", "left_semi").select("model_year")
        .union(source.select("model_year")).distinct()
    )
    touched_years = {r.model_year for r in touched.collect()}
    affected = target.join(F.broadcast(touched), "model_year", "left_semi")
    if changes_path:
        row_changes(affected.join(ids, "dol_vehicle_id", "left_semi"), source).write.parquet(changes_path)
    merge_by_vehicle_id(affected, source).write.mode("errorifexists").parquet(f"{staging}/touched")
    merged = spark.read.parquet(f"{staging}/touched")
    kept_years = {r.model_year for r in merged.select("model_year").distinct().collect()}
    define_parquet_table(spark, table, CURATED_FIELDS, ["model_year"], location,
                         overwrite_mode="dynamic", replace=True)
    written = write_by_name(spark, merged.hint("rebalance", "model_year"), table)
    nothing = ", ".join(f"CAST(NULL AS {t.simpleString()})" for c, t in CURATED_FIELDS if c != "model_year")
    for year in sorted(touched_years - kept_years):
        partition = f"PARTITION (model_year = {int(year)})"
        spark.sql(f"INSERT OVERWRITE TABLE {table} {partition} SELECT {nothing} WHERE false")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
    return written


def curated_upsert_by_vehicle_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated registrations merged with each vehicle's newest extract record."""
    cfg, _ = _curated(spark, tables_dir, "upsert")
    latest = latest_records(read_table(spark, tables_dir, LINES)).select(*REGISTRATION_COLUMNS)
    upsert_curated(spark, cfg, latest)
    return stages.curated_frame(spark, cfg)


def summary_incremental_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summary after an upsert, brought up to date from the changed rows alone."""
    cfg, _ = _curated(spark, tables_dir, "running-summary")
    running_summary.start(spark, cfg, stages.curated_frame(spark, cfg))
    latest = latest_records(read_table(spark, tables_dir, LINES)).select(*REGISTRATION_COLUMNS)
    changes = f"{cfg.root}/_changes/1"
    upsert_curated(spark, cfg, latest, changes)
    running_summary.apply_changes(spark, cfg, spark.read.parquet(changes), number=1)
    return running_summary.read(spark, cfg, since=0)


def curated_location_layout(spark: SparkSession, tables_dir: str, rows_per_file: int = 10_000) -> DataFrame:
    """Curated rows stored by place: for every cell of one degree, how many files hold its vehicles."""
    cfg, _ = _curated(spark, tables_dir, "places")
    folder = new_run_folder(spark, "by-place")
    places.store_by_place(stages.curated_frame(spark, cfg), "vehicle_location", folder, rows_per_file)
    return places.files_per_cell(spark, folder, "vehicle_location")


def protected_summary_export(spark: SparkSession, tables_dir: str, least: int = 10) -> DataFrame:
    """The summary with its subtotals as one CSV file for publication, small groups hidden; read back."""
    cfg = new_deployment(spark, "protected")
    groups = rollup_summary(curate(read_table(spark, tables_dir, REGISTRATIONS)))
    path = export_csv(hide_small_groups(groups, least), f"{cfg.root}/published/{stages.SUMMARY_TABLE}",
                      "vehicle_summary_protected.csv")
    return read_delimited_export(spark, path, PROTECTED_SCHEMA)
