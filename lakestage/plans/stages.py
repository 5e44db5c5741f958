"""The stages of the layered load, each a plain function on the caller's session.

    delivered CSV lines -> raw text table -> landing Avro table
        -> curated Parquet table (by model year) -> summary Parquet table
        -> one CSV file -> document collection

Every stage validates its source before it touches its target, binds columns
by name on write, observes its row count during the write, and returns a
:class:`StageResult`.  No stage stops the session.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakestage.catalog.layers import (
    LayerConfig,
    create_layer,
    define_avro_table,
    define_parquet_table,
    define_text_table,
    list_partitions,
    list_tables,
    reset_layer,
)
from lakestage.operators.cleaning import curate
from lakestage.operators.summaries import vehicle_summary
from lakestage.schemas import (
    CURATED_FIELDS,
    CURATED_SCHEMA,
    REGISTRATION_COLUMNS,
    REGISTRATION_FIELDS,
    SUMMARY_FIELDS,
    SUMMARY_SCHEMA,
    avro_record_schema,
)
from lakestage.sinks.exports import export_csv, export_documents
from lakestage.sinks.files import read_text_file, write_text_file
from lakestage.sinks.tables import (
    overwrite_avro,
    overwrite_partitions,
    overwrite_text,
    refresh_partitioned,
)
from lakestage.sources.extracts import parse_registrations, read_csv
from lakestage.sources.files import SourceMissing, read_csv_inferred, read_partitioned_parquet

log = logging.getLogger(__name__)

VEHICLE_TABLE = "electric_vehicle"
SUMMARY_TABLE = "vehicle_resumen_estatal"
PARTITION_COLUMN = "model_year"


@dataclass
class StageResult:
    stage: str
    table: str | None = None
    rows: int | None = None
    detail: dict = field(default_factory=dict)


def _source(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Resolve a stage's input before any target is touched."""
    if isinstance(source, DataFrame):
        return source
    if not spark.catalog.tableExists(source):
        raise SourceMissing(f"source table {source} does not exist")
    return spark.table(source)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows, complete; which rows is up to Spark (no sort, no shuffle)."""
    return df.limit(n)


def _show(df: DataFrame, n: int, verbose: bool) -> None:
    if verbose:
        df.show(n, truncate=False)


def load_raw(
    spark: SparkSession, cfg: LayerConfig, source: str | DataFrame, verbose: bool = False,
) -> StageResult:
    """Load CSV files (a path), or a table of delivered lines, into the raw delimited
    table (full replace).  A path without a file raises ``SourceMissing``."""
    if isinstance(source, str):
        parsed = read_csv(spark, source)
    else:
        parsed = parse_registrations(source)
    create_layer(spark, cfg, "workload")
    table = cfg.table("workload", VEHICLE_TABLE)
    define_text_table(spark, table, REGISTRATION_FIELDS, cfg.table_location("workload", VEHICLE_TABLE))
    rows = overwrite_text(spark, parsed, table)
    _show(spark.table(table), 10, verbose)
    return StageResult("workload", table, rows)


def publish_record_schema(spark: SparkSession, cfg: LayerConfig) -> str:
    """Write the landing record schema (``.avsc``) under the deployment root
    and return its path, for stages and tools that read the schema file."""
    path = f"{cfg.root}/schema/{VEHICLE_TABLE}.avsc"
    write_text_file(spark, path, avro_record_schema())
    return path


def load_landing(
    spark: SparkSession, cfg: LayerConfig, source: str | DataFrame,
    schema_file: str | None = None, verbose: bool = False,
) -> StageResult:
    """Copy the raw table into the Avro landing table under the record schema.

    ``schema_file`` is an Avro record schema (``.avsc``) on any file system;
    without it the built-in 16-field record schema is used.
    """
    src = _source(spark, source)
    record_schema = read_text_file(spark, schema_file) if schema_file else avro_record_schema()
    reset_layer(spark, cfg, "landing")
    table = cfg.table("landing", VEHICLE_TABLE)
    define_avro_table(spark, table, record_schema, cfg.table_location("landing", VEHICLE_TABLE))
    rows = overwrite_avro(spark, src.select(*REGISTRATION_COLUMNS), table)
    _show(spark.table(table), 10, verbose)
    return StageResult("landing", table, rows)


def load_curated(spark: SparkSession, cfg: LayerConfig, source: str | DataFrame, verbose: bool = False) -> StageResult:
    """Clean and filter landing rows into the curated table, replacing it whole.

    The write is rebalanced on the partition column: adaptive execution splits
    a large year across tasks and merges small ones, so each year gets a few
    well-sized files instead of one file per task and year.
    """
    src = _source(spark, source)
    reset_layer(spark, cfg, "curated")
    table = cfg.table("curated", VEHICLE_TABLE)
    define_parquet_table(
        spark, table, CURATED_FIELDS, [PARTITION_COLUMN],
        cfg.table_location("curated", VEHICLE_TABLE), overwrite_mode="static", replace=True,
    )
    curated = curate(src).hint("rebalance", PARTITION_COLUMN)
    rows = refresh_partitioned(spark, curated, table)
    log.info("curated rows after the quality rules: %s", rows)
    tables = [r.table_name for r in list_tables(spark, cfg.namespace("curated")).collect()]
    if verbose:
        print(f"curated rows: {rows}; tables: {tables}")
    return StageResult("curated", table, rows, {"tables": tables})


def curated_frame(spark: SparkSession, cfg: LayerConfig) -> DataFrame:
    """The stored curated table, read by path under its schema."""
    return read_partitioned_parquet(spark, cfg.table_location("curated", VEHICLE_TABLE), CURATED_SCHEMA)


def define_summary_table(spark: SparkSession, cfg: LayerConfig, overwrite_mode: str) -> str:
    """(Re)define the summary table in the given overwrite mode; stored
    partitions stay and are registered again."""
    create_layer(spark, cfg, "functional")
    table = cfg.table("functional", SUMMARY_TABLE)
    define_parquet_table(
        spark, table, SUMMARY_FIELDS, [PARTITION_COLUMN],
        cfg.table_location("functional", SUMMARY_TABLE), overwrite_mode=overwrite_mode, replace=True,
    )
    return table


def load_summary(
    spark: SparkSession, cfg: LayerConfig, source: str | DataFrame,
    full_refresh: bool = False, verbose: bool = False,
) -> StageResult:
    """Store the grouped summary of curated rows.

    By default only the model-year partitions present in the new summary are
    replaced and other stored years survive; ``full_refresh`` replaces every
    partition.  An empty summary leaves a partition-overwriting refresh a no-op.
    """
    src = _source(spark, source)
    table = define_summary_table(spark, cfg, "static" if full_refresh else "dynamic")
    written = Observation()
    summary = vehicle_summary(src).observe(written, F.collect_set(PARTITION_COLUMN).alias("years"))
    groups = (refresh_partitioned if full_refresh else overwrite_partitions)(spark, summary, table)
    partitions = [r.partition for r in list_partitions(spark, table).collect()]
    years = sorted(written.get.get("years") or []) if written.get else []
    if verbose:
        print(f"summary groups: {groups}; partitions: {partitions}")
    return StageResult("functional", table, groups, {"partitions": partitions, "years": years})


def summary_frame(spark: SparkSession, cfg: LayerConfig) -> DataFrame:
    """The stored summary table, read by path under its schema."""
    return read_partitioned_parquet(spark, cfg.table_location("functional", SUMMARY_TABLE), SUMMARY_SCHEMA)


def load_from_csv(spark: SparkSession, cfg: LayerConfig, path: str, verbose: bool = True) -> DataFrame:
    """Takes CSV files, given by a file's or folder's path, through all four layers.

    Layers that do not exist yet are created; a path without a file fails before
    any table is touched.  Returns the stored summary.
    """
    raw = load_raw(spark, cfg, path, verbose=verbose)
    landing = load_landing(spark, cfg, raw.table, verbose=verbose)
    curated = load_curated(spark, cfg, landing.table, verbose=verbose)
    load_summary(spark, cfg, curated.table, full_refresh=True, verbose=verbose)
    return summary_frame(spark, cfg)


def export_folder(cfg: LayerConfig) -> str:
    """The one configured location the CSV export writes and the document load reads."""
    return f"{cfg.root}/exports/{SUMMARY_TABLE}"


EXPORT_FILE = "vehicle_summary.csv"


def export_summary_csv(
    spark: SparkSession, cfg: LayerConfig, source: str | DataFrame,
    folder: str | None = None, file_name: str = EXPORT_FILE,
) -> StageResult:
    """Write the summary as one CSV file with a header under a stable name."""
    src = _source(spark, source)
    path = export_csv(src, folder or export_folder(cfg), file_name)
    return StageResult("export_csv", None, None, {"path": path})


def export_summary_documents(
    spark: SparkSession, csv_path: str, collection: str, fmt: str = "mongodb",
    database: str | None = None, uri: str | None = None, verbose: bool = False,
) -> StageResult:
    """Load the exported CSV (schema inferred) into a document collection."""
    docs = read_csv_inferred(spark, csv_path)
    if verbose:
        docs.printSchema()
        docs.show(5)
    export_documents(docs, collection, database=database, uri=uri, fmt=fmt)
    return StageResult("export_documents", None, None, {"collection": collection})
