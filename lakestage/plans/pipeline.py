"""Run every stage in order under one configuration, resuming after a stop.

Each attempt of a stage is logged (run id, stage, attempt, times, outcome,
rows).  A new call first looks for an unfinished run in that log and resumes
it at the first stage without a successful attempt, so completed stages are
not run again; otherwise it starts a new run at the first stage.  The first
failing stage stops the run and leaves earlier tables as they are.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakestage.catalog.layers import LayerConfig
from lakestage.operators.runs import STAGE_ORDER, restart_plan
from lakestage.plans.stages import (
    EXPORT_FILE,
    SUMMARY_TABLE,
    VEHICLE_TABLE,
    StageResult,
    export_folder,
    export_summary_csv,
    export_summary_documents,
    load_curated,
    load_landing,
    load_raw,
    load_summary,
)
from lakestage.sinks.files import exists, write_text_file

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("env", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("base_path", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("rows_out", T.LongType()),
])


@dataclass
class PipelineSettings:
    """Targets of the two exports; the CSV folder is the one location both use."""

    documents_collection: str
    documents_format: str = "mongodb"
    documents_database: str | None = None
    documents_uri: str | None = None
    csv_folder: str | None = None
    csv_file_name: str = EXPORT_FILE
    schema_file: str | None = None


def log_location(cfg: LayerConfig) -> str:
    return f"{cfg.root}/_stage_log"


def read_log(spark: SparkSession, cfg: LayerConfig) -> DataFrame:
    """Every logged attempt of the deployment, one row per attempt record."""
    path = log_location(cfg)
    if not exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).json(path)


def _append_log(spark: SparkSession, cfg: LayerConfig, row: tuple) -> None:
    """Record one attempt as its own small JSON file.

    The record is written when the attempt starts (no finish time, no
    outcome) and replaced when it ends, so a run killed mid-stage leaves a
    stopped attempt on storage.  Writing through the file system avoids a
    Spark job per log line.
    """
    record = dict(zip(LOG_SCHEMA.fieldNames(), row))
    for key in ("started_at", "finished_at"):
        if record[key] is not None:
            record[key] = record[key].isoformat()
    name = f"{record['run_id']:012d}-{record['stage']}-{record['attempt']:04d}.json"
    write_text_file(spark, f"{log_location(cfg)}/{name}", json.dumps(record) + "\n")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _resume_point(spark: SparkSession, cfg: LayerConfig) -> tuple[int, int, int]:
    """(run id, index of the stage to start at, its next attempt number)."""
    if not exists(spark, log_location(cfg)):
        return 1, 0, 1
    log = read_log(spark, cfg)
    pending = restart_plan(log).orderBy("run_id", ascending=False).take(1)
    if pending:
        p = pending[0]
        return p.run_id, STAGE_ORDER.index(p.next_stage), p.attempts_so_far + 1
    last = log.agg({"run_id": "max"}).first()[0]
    return (0 if last is None else last) + 1, 0, 1


def run_pipeline(
    spark: SparkSession, cfg: LayerConfig, source: str | DataFrame, settings: PipelineSettings,
    verbose: bool = False,
) -> list[StageResult]:
    """Run (or resume) the six stages; returns the results of the stages run."""
    ns = cfg.namespace
    csv_folder = settings.csv_folder or export_folder(cfg)
    csv_path = f"{csv_folder}/{settings.csv_file_name}"
    raw, landing, curated = (f"{ns(x)}.{VEHICLE_TABLE}" for x in ("workload", "landing", "curated"))
    steps: dict[str, Callable[[], StageResult]] = {
        "workload": lambda: load_raw(spark, cfg, source, verbose=verbose),
        "landing": lambda: load_landing(spark, cfg, raw, settings.schema_file, verbose=verbose),
        "curated": lambda: load_curated(spark, cfg, landing, verbose=verbose),
        "functional": lambda: load_summary(spark, cfg, curated, verbose=verbose),
        "export_csv": lambda: export_summary_csv(
            spark, cfg, f"{ns('functional')}.{SUMMARY_TABLE}", csv_folder, settings.csv_file_name),
        "export_documents": lambda: export_summary_documents(
            spark, csv_path, settings.documents_collection, settings.documents_format,
            settings.documents_database, settings.documents_uri, verbose=verbose),
    }
    run_id, start, attempt = _resume_point(spark, cfg)
    results = []
    for idx in range(start, len(STAGE_ORDER)):
        stage = STAGE_ORDER[idx]
        this_attempt = attempt if idx == start else 1
        started = _now()
        base = (run_id, stage, this_attempt, cfg.env, cfg.username, cfg.base_path, started)
        _append_log(spark, cfg, base + (None, None, None))
        try:
            result = steps[stage]()
        except Exception:
            _append_log(spark, cfg, base + (_now(), "failed", None))
            raise
        _append_log(spark, cfg, base + (_now(), "succeeded", result.rows))
        results.append(result)
    return results
