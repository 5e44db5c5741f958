"""Run the layered load from the command line.

    spark-submit lakestage/__main__.py run --csv PATH | --lines PATH [--env evlake] [--username hadoop]
                 [--base-path /user] [--documents-format mongodb] ...
    spark-submit lakestage/__main__.py stage curated --source evlake_landing.electric_vehicle ...

(``python -m lakestage ...`` works the same with a locally configured session.)

``run`` executes (or resumes) all six stages; ``stage`` runs one stage.  The
session comes from the launcher's configuration and is not stopped here.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lakestage.catalog.layers import LayerConfig
from lakestage.plans import stages
from lakestage.plans.pipeline import PipelineSettings, run_pipeline


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakestage")
    p.add_argument("--env", default="evlake")
    p.add_argument("--username", default="hadoop")
    p.add_argument("--base-path", default="/user")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run or resume all stages")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="CSV file or folder of registrations, with a header")
    source.add_argument("--lines", help="Parquet folder of delivered lines")
    stage = sub.add_parser("stage", help="run one stage")
    stage.add_argument("name", choices=["workload", "landing", "curated", "functional",
                                        "export_csv", "export_documents"])
    stage.add_argument("--csv", help="CSV file or folder of registrations (workload)")
    stage.add_argument("--lines", help="Parquet folder of delivered lines (workload)")
    stage.add_argument("--source", help="source table, or the CSV file for export_documents")
    stage.add_argument("--full-refresh", action="store_true")
    for sp in (run, stage):
        sp.add_argument("--schema-file", help="Avro record schema for the landing table")
        sp.add_argument("--documents-format", default="mongodb")
        sp.add_argument("--documents-uri")
        sp.add_argument("--documents-database")
        sp.add_argument("--documents-collection", default="vehicle_summary")
        sp.add_argument("--csv-folder")
        sp.add_argument("--csv-file-name", default=stages.EXPORT_FILE)
        sp.add_argument("--verbose", action="store_true")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    cfg = LayerConfig(env=args.env, username=args.username, base_path=args.base_path)
    if args.command == "run":
        settings = PipelineSettings(
            documents_collection=args.documents_collection, documents_format=args.documents_format,
            documents_database=args.documents_database, documents_uri=args.documents_uri,
            csv_folder=args.csv_folder, csv_file_name=args.csv_file_name, schema_file=args.schema_file,
        )
        for result in run_pipeline(spark, cfg, args.csv or spark.read.parquet(args.lines), settings, verbose=args.verbose):
            print(f"{result.stage}: table={result.table} rows={result.rows} {result.detail}")
        return
    name = args.name
    if name == "workload":
        result = stages.load_raw(spark, cfg, args.csv or spark.read.parquet(args.lines), verbose=args.verbose)
    elif name == "landing":
        result = stages.load_landing(spark, cfg, args.source, args.schema_file, verbose=args.verbose)
    elif name == "curated":
        result = stages.load_curated(spark, cfg, args.source, verbose=args.verbose)
    elif name == "functional":
        result = stages.load_summary(spark, cfg, args.source, args.full_refresh, verbose=args.verbose)
    elif name == "export_csv":
        result = stages.export_summary_csv(spark, cfg, args.source, args.csv_folder, args.csv_file_name)
    else:
        result = stages.export_summary_documents(
            spark, args.source, args.documents_collection, args.documents_format,
            args.documents_database, args.documents_uri, verbose=args.verbose)
    print(f"{result.stage}: table={result.table} rows={result.rows} {result.detail}")


if __name__ == "__main__":
    main()
