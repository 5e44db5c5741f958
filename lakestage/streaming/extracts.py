"""Streaming ingest of delivered extract files.

Delivered files land in an inbox folder as files of the lines table
(``file_name, line_no, line, extract_date, arrived_at``); every file holds
whole delivered files.  Structured Streaming picks new inbox files up in
arrival (modification-time) order, parses their data lines exactly as the
batch raw load does, and

* appends the parsed rows to the raw table through the file sink, whose
  commit log together with the checkpoint makes every inbox file count
  exactly once across stops and restarts, or
* keeps the state, type and model-year summary current in a stateful
  aggregation whose state (one count and sum per group) lives in the
  checkpoint; each micro-batch rewrites the complete summary, an idempotent
  write, so a replayed batch after a failure changes nothing, or
* keeps each vehicle's newest record in keyed state and writes the records that a
  micro-batch changed into a folder of its own; a replayed batch replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestage.catalog.layers import LayerConfig, create_layer, define_parquet_table
from lakestage.operators.cleaning import clean_registrations
from lakestage.schemas import (
    LINES_SCHEMA,
    REGISTRATION_COLUMNS,
    REGISTRATION_FIELDS,
    SUMMARY_COLUMNS,
    SUMMARY_KEYS,
)
from lakestage.sources.extracts import parse_registrations

INGEST_TAGS = ["file_name", "line_no"]
INGEST_TABLE = "electric_vehicle_stream"


def delivered_lines(spark: SparkSession, inbox: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of delivered lines, oldest files first; a micro-batch takes all inbox
    files that have arrived, or at most ``files_per_batch``."""
    stream = spark.readStream.schema(LINES_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(inbox)


def define_ingest_table(spark: SparkSession, cfg: LayerConfig) -> tuple[str, str]:
    """The raw table that takes streamed rows, and its location for ``start_ingest``.

    It holds the registration columns after each row's file and line number.
    Rows that are already stored there stay.
    """
    create_layer(spark, cfg, "workload")
    table, location = (f("workload", INGEST_TABLE) for f in (cfg.table, cfg.table_location))
    fields = [(name, LINES_SCHEMA[name].dataType) for name in INGEST_TAGS] + REGISTRATION_FIELDS
    define_parquet_table(spark, table, fields, [], location, replace=True)
    return table, location


def start_ingest(
    spark: SparkSession, inbox: str, table_path: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each delivered data line, parsed and tagged with its file and
    line number, to the raw table at ``table_path``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and picks up files as they arrive.
    """
    rows = parse_registrations(delivered_lines(spark, inbox, files_per_batch), INGEST_TAGS)
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_summary(
    spark: SparkSession, inbox: str, summary_path: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the vehicle summary of all delivered lines current at ``summary_path``.

    Lines are parsed and cleaned with the batch rules; the grouped counts and
    sums are streaming state (bounded by the number of groups, not rows).
    """
    kept = clean_registrations(
        parse_registrations(delivered_lines(spark, inbox, files_per_batch))
    )
    summary = kept.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("total_vehicles"), F.avg("electric_range").alias("avg_electric_range")
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.select(*SUMMARY_COLUMNS).repartition(1).write.mode("overwrite").parquet(summary_path)

    writer = (
        summary.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


#: What makes a record newer than another one of the same vehicle, most important first.
NEWEST = ["extract_date", "arrived_at", "file_name", "line_no"]


def start_latest_records(
    spark: SparkSession, inbox: str, records_path: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the newest record of every vehicle of all delivered lines at ``records_path``.

    The state holds one record per vehicle, however late a file arrives; for very
    many vehicles choose the RocksDB state store.  ``latest_records`` reads the
    result at any time.
    """
    parsed = parse_registrations(delivered_lines(spark, inbox, files_per_batch), NEWEST)
    record = F.struct(*REGISTRATION_COLUMNS, "extract_date").alias("record")
    newest = parsed.where("dol_vehicle_id is not null").groupBy(F.col("dol_vehicle_id").alias("vehicle")).agg(
        F.max(F.struct(*NEWEST, record)).alias("newest"))

    def publish(batch: DataFrame, number: int) -> None:
        batch.select("newest").write.mode("overwrite").parquet(f"{records_path}/batch={number}")

    writer = newest.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_records(spark: SparkSession, records_path: str) -> DataFrame:
    """Every vehicle's newest record so far: its columns and ``extract_date``."""
    changed = spark.read.parquet(records_path)
    newest = changed.groupBy("newest.record.dol_vehicle_id").agg(F.max("newest").alias("newest"))
    return newest.select("newest.record.*")
