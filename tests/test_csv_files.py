"""All stages from CSV files on disk; the rows are made up for the test."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from lakestage.catalog.layers import define_text_table, list_partitions
from lakestage.functions.csvline import parse_fields
from lakestage.plans import stages
from lakestage.plans.layer_jobs import upsert_curated
from lakestage.plans.pipeline import PipelineSettings, run_pipeline
from lakestage.plans.workspace import new_deployment
from lakestage.schemas import RAW_SCHEMA, REGISTRATION_COLUMNS, REGISTRATION_FIELDS
from lakestage.sinks.tables import overwrite_text
from lakestage.sources.extracts import classify_lines, parse_registrations, read_csv

from .brute import parse

ROW = "5YJ3E1EA{n},King,{city},{state},98101,{year},TESLA,MODEL 3,BEV,Eligible,{reach},37,{n},POINT (1 2),PSE,530330"


def line(n: int, year: int = 2020, state: str = "WA", reach: int = 200, city: str = "Seattle") -> str:
    return ROW.format(n=n, year=year, state=state, reach=reach, city=city)


def test_stages_from_csv_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    header = ",".join(REGISTRATION_COLUMNS)
    with open(f"{scratch}/in/a.csv", "w") as f:
        f.write("\n".join([header, line(1), line(2, reach=100), line(3, year=1999)]) + "\n")
    with open(f"{scratch}/in/b.csv", "w") as f:
        f.write("\n".join([header, line(4, state='""'), line(5, state="")]) + "\n")
    cfg = new_deployment(spark, "csv-files")
    settings = PipelineSettings(documents_collection=f"{scratch}/out", documents_format="json")
    run_pipeline(spark, cfg, f"{scratch}/in", settings)
    got = stages.summary_frame(spark, cfg).select(
        "state", "model_year", "total_vehicles", "avg_electric_range").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("WA", 2020, 2, 150.0), ("", 2020, 1, 200.0), (None, 2020, 1, 200.0)], key=str)
    documents = pd.concat(pd.read_json(f"{scratch}/out/{name}", lines=True)
                          for name in os.listdir(f"{scratch}/out") if name.endswith(".json"))
    assert len(documents) == 3 and (documents["state"] == "").sum() == 1


def test_files_are_read_by_the_rules_of_delivered_lines(spark, scratch):
    texts = [line(1, city='"Sea"ttle'), line(2).replace(",2020,", ",+2020,"), "   ", "", "\r",
             line(3) + "\r", line(4).replace("5YJ3E1EA4", '""'), "c1,c2,c3"]
    for name, header in (("a.csv", "\ufeffVIN,County"), ("b.csv", ""), ("c.csv", texts[0])):
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write("\n".join([header, *texts]) + "\n")
    frame = spark.createDataFrame([(name, i + 2, t) for name in "abc" for i, t in enumerate(texts)],
                                  "file_name string, line_no bigint, line string")
    expected = parse_registrations(frame)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (previous, "100"):  # whole files, then files cut between tasks
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_csv(spark, scratch)
            assert got.count() == expected.count() == 18
            assert got.exceptAll(expected).count() == 0
            assert read_csv(spark, f"{scratch}/b.csv").count() == 6
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_first_load_and_paths_without_files(spark, scratch, capsys):
    os.makedirs(f"{scratch}/in/more")
    os.makedirs(f"{scratch}/empty")
    for name in ("a.csv", "more/b.csv"):
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write("\n".join(["header", line(1), line(2, reach=0), line(3, year=2000)]) + "\n")
    cfg = new_deployment(spark, "first", env="first")
    for _ in range(2):
        got = stages.load_from_csv(spark, cfg, f"{scratch}/in").collect()
        assert [tuple(r) for r in got] == [("WA", "BEV", 4, 100.0, 2020)]
    assert capsys.readouterr().out.count("POINT (1 2)") == 2 * 2 * 6  # all rows of raw and landing, twice
    for path in (f"{scratch}/empty", f"{scratch}/missing"):
        with pytest.raises(stages.SourceMissing):
            stages.load_from_csv(spark, cfg, path)
    assert spark.table(cfg.table("workload", stages.VEHICLE_TABLE)).count() == 6


def test_stray_quotes_lose_no_text(spark):
    texts = ['Sea"ttle', '"Sea"ttle', '"a ""b"" c"d"e', '"open, to the end', '"""', '""']
    lines = [line(i, city=t) for i, t in enumerate(texts)] + [line(9).replace(",2020,", ',2021"x,'),
                                                             line(8).replace(",2020,", ",2021\r,")]
    frame = spark.createDataFrame([("f", i + 2, t) for i, t in enumerate(lines)],
                                  "file_name string, line_no bigint, line string")
    got = parse_registrations(frame, ["line_no"]).orderBy("line_no").select(
        *REGISTRATION_COLUMNS).collect()
    reasons = classify_lines(frame).orderBy("line_no").select("reason").collect()
    for text, row, reason in zip(lines, got, reasons):
        assert (row.asDict(), reason["reason"]) == parse(text)
    assert spark.createDataFrame([('a"b,"c"d,',)], "x string").select(
        parse_fields("x").alias("x")).first()["x"] == ['a"b', "cd", None]


def test_text_table_keeps_every_value(spark):
    cfg = new_deployment(spark, "text-values", env="texts")
    values = ["a\nb", "a\r\nb", "\\N", "", " ", None, 'say "x"', "a,b", "\\"]
    rows = [(v, *[None] * 15) for v in values]
    frame = spark.createDataFrame(rows, RAW_SCHEMA)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {cfg.namespace('workload')}")
    table = cfg.table("workload", "text_values")
    define_text_table(spark, table, REGISTRATION_FIELDS, f"{cfg.root}/text_values")
    overwrite_text(spark, frame, table)
    assert sorted((r["vin"] for r in spark.table(table).collect()), key=str) == sorted(values, key=str)


def test_upsert_drops_an_emptied_year_and_leaves_others(spark):
    cfg = new_deployment(spark, "upsert-years", env="years")
    parsed = lambda *lines: parse_registrations(spark.createDataFrame(
        [("f", i + 2, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string"))
    stages.load_curated(spark, cfg, parsed(line(1, 2019), line(2, 2020), line(3, 2021)))
    table = cfg.table("curated", stages.VEHICLE_TABLE)
    files = lambda year: {f for f in stages.curated_frame(spark, cfg).inputFiles() if f"={year}/" in f}
    untouched = files(2021)
    upsert_curated(spark, cfg, parsed(line(1, 2020, state="OR")))
    got = stages.curated_frame(spark, cfg).select("dol_vehicle_id", "state", "model_year").collect()
    assert sorted(map(tuple, got)) == [("1", "OR", 2020), ("2", "WA", 2020), ("3", "WA", 2021)]
    assert files(2021) == untouched and not files(2019)
    assert {r["partition"] for r in list_partitions(spark, table).collect()} == {
        "model_year=2020", "model_year=2021"}
