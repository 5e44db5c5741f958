"""Table writes, layer loads and round trips on small made-up inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from lakestage.catalog.layers import LayerConfig, define_parquet_table, define_text_table
from lakestage.operators.cleaning import curate
from lakestage.operators.summaries import vehicle_summary
from lakestage.plans import stages
from lakestage.plans.workspace import new_deployment
from lakestage.schemas import RAW_SCHEMA, REGISTRATION_FIELDS
from lakestage.sinks.tables import ColumnMismatch, write_by_name
from lakestage.sources.extracts import read_csv

from .compare import assert_same_rows

# Invented rows; the header deliberately differs from the schema to show
# that fields bind by position.
EDGE_CSV = """c1,c2,c3,c4,c5,c6,c7,c8,c9,c10,c11,c12,c13,c14,c15,c16
V01,North,Alder,WA,00501,2020,Acme,One,BEV,Yes,200,7,1,P1,U1,053
 v02 , north , alder , wa ,00501,2020, acme , one ,BEV,Yes,101,7,5000000002,P2,U1,053
V01,North,Alder,WA,00501,2020,Acme,One,BEV,Yes,0,,3,P3,U1,053
V04,South,"Port, North",CA,90001,2001,Bolt,Two,PHEV,No,25,8,4,P4,"U2, Inc",060
V05,South,Birch,CA,90001,2000,Bolt,Two,PHEV,No,25,8,5,P5,U2,060
,South,Birch,CA,90001,2021,Bolt,Two,PHEV,No,25,8,6,P6,U2,060
V07,South,Birch,CA,90001,,Bolt,Two,PHEV,No,25,8,7,P7,U2,060
V08,South,Birch,CA,90001,20x1,Bolt,Two,PHEV,No,25,8,8,P8,U2,060
V09,South,Birch,CA,90001,2021,Bolt,Two,PHEV,No,-1,8,9,P9,U2,060
V10,South,Birch,CA,90001,2021,Bolt,Two,PHEV,No,,8,10,P10,U2,060
   ,South,Birch,CA,90001,2001,Bolt,Two,PHEV,No,30,8,11,P11,U2,060
V12,East,Cedar,,97001,2022,Core,Three,BEV,Yes,50,9,12,P12,U3,041
V13,North,Alder,WA,00501,2020,Acme,One,bev,Yes,10,7,13,P13,U1,053
V14,East,Cedar,OR,97001,2022,Core,Three,BEV,Yes,70,9,14
"""


@pytest.fixture()
def cfg(spark):
    # Its own environment prefix keeps these tables out of other deployments' namespaces.
    return new_deployment(spark, "test", env="scenario")


def test_edge_case_csv(spark, scratch):
    path = os.path.join(scratch, "edge.csv")
    with open(path, "w") as f:
        f.write(EDGE_CSV)
    raw = read_csv(spark, path)
    assert raw.count() == 14
    curated = curate(raw)
    rows = curated.collect()
    assert len(rows) == 8
    assert {r.vin for r in rows} >= {"v02", ""}
    assert [r for r in rows if r.dol_vehicle_id == "4"][0].city == "PORT, NORTH"
    summary = {(r.state, r.electric_vehicle_type, r.model_year): (r.total_vehicles, round(r.avg_electric_range, 6))
               for r in vehicle_summary(curated).collect()}
    assert summary == {
        ("CA", "PHEV", 2001): (2, 27.5),
        ("WA", "BEV", 2020): (3, 100.333333),
        ("WA", "bev", 2020): (1, 10.0),
        (None, "BEV", 2022): (1, 50.0),
        ("OR", "BEV", 2022): (1, 70.0),
    }


def _table(spark, cfg, mode):
    table = cfg.table("functional", f"t_{mode}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {cfg.namespace('functional')}")
    define_parquet_table(spark, table, [("k", RAW_SCHEMA["vin"].dataType), ("n", RAW_SCHEMA["dol_vehicle_id"].dataType),
                                        ("p", RAW_SCHEMA["model_year"].dataType)],
                         ["p"], cfg.table_location("functional", f"t_{mode}"), overwrite_mode=mode, replace=True)
    write_by_name(spark, spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], "k string, n bigint, p int"), table)
    return table


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


def test_dynamic_overwrite_scenarios(spark, cfg):
    table = _table(spark, cfg, "dynamic")
    write_by_name(spark, spark.createDataFrame([("z", 9, 2)], "k string, n bigint, p int"), table)
    assert _rows(spark, table) == [("a", 1, 1), ("z", 9, 2)]
    write_by_name(spark, spark.createDataFrame([(2, 9, "z")], "p int, n bigint, k string"), table)
    assert _rows(spark, table) == [("a", 1, 1), ("z", 9, 2)]
    write_by_name(spark, spark.createDataFrame([], "k string, n bigint, p int"), table)
    assert _rows(spark, table) == [("a", 1, 1), ("z", 9, 2)]


def test_full_refresh_and_column_checks(spark, cfg):
    table = _table(spark, cfg, "static")
    with pytest.raises(ColumnMismatch):
        write_by_name(spark, spark.createDataFrame([("z", 2)], "k string, p int"), table)
    with pytest.raises(ColumnMismatch):
        write_by_name(spark, spark.createDataFrame([("z", 9, 2, 0)], "k string, n bigint, p int, x int"), table)
    assert _rows(spark, table) == [("a", 1, 1), ("b", 2, 2)]
    write_by_name(spark, spark.createDataFrame([("z", 9, 2)], "k string, n bigint, p int"), table)
    assert _rows(spark, table) == [("z", 9, 2)]


def test_text_table_keeps_awkward_values(spark, cfg):
    table = cfg.table("scratch", "awkward")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {cfg.namespace('scratch')}")
    fields = [("a", RAW_SCHEMA["vin"].dataType), ("b", RAW_SCHEMA["vin"].dataType),
              ("c", RAW_SCHEMA["vin"].dataType), ("d", RAW_SCHEMA["vin"].dataType)]
    define_text_table(spark, table, fields, cfg.table_location("scratch", "awkward"))
    # Made-up values: outer spaces, empty text, null, a comma, a quote, a tab.
    rows = [(" a ", "", None, "x,y"), ('q"z', "   ", "\t", "")]
    write_by_name(spark, spark.createDataFrame(rows, "a string, b string, c string, d string")
                  .select("d", "c", "b", "a"), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == sorted(rows)


def test_missing_source_leaves_target(spark, cfg):
    raw = spark.createDataFrame([Row(**{n: None for n, _ in REGISTRATION_FIELDS})], RAW_SCHEMA)
    stages.load_curated(spark, cfg, raw.na.fill({"vin": "V", "model_year": 2020, "electric_range": 5}))
    before = stages.curated_frame(spark, cfg).count()
    with pytest.raises(stages.SourceMissing):
        stages.load_curated(spark, cfg, f"{cfg.namespace('landing')}.does_not_exist")
    assert stages.curated_frame(spark, cfg).count() == before == 1


def test_unsafe_identifiers_are_rejected():
    with pytest.raises(ValueError):
        LayerConfig("ev;drop", "user", "/base")
    with pytest.raises(ValueError):
        LayerConfig("ev", "us er", "/base")
    assert LayerConfig(" EvLake ", "Hadoop", "/user//").location("curated") == "/user/hadoop/datalake/evlake_curated"


def test_staged_load_resumes_after_a_failure(spark, sf01, cfg):
    from lakestage.plans.pipeline import PipelineSettings, read_log, run_pipeline
    from lakestage.sources.files import read_table

    lines = read_table(spark, sf01, "ev_csv_lines")
    broken = PipelineSettings(documents_collection=f"{cfg.root}/docs", documents_format="no_such_format")
    with pytest.raises(Exception):
        run_pipeline(spark, cfg, lines, broken)
    log = read_log(spark, cfg)
    assert {r.stage for r in log.filter("outcome = 'succeeded'").collect()} == {
        "workload", "landing", "curated", "functional", "export_csv"}
    fixed = PipelineSettings(documents_collection=f"{cfg.root}/docs", documents_format="json")
    results = run_pipeline(spark, cfg, lines, fixed)
    assert [r.stage for r in results] == ["export_documents"]
    attempts = read_log(spark, cfg).filter("stage = 'export_documents'").select("attempt").collect()
    assert sorted(r.attempt for r in attempts) == [1, 2]
    summary = [tuple(r) for r in stages.summary_frame(spark, cfg).collect()]
    again = run_pipeline(spark, cfg, lines, fixed)
    assert len(again) == 6
    assert_same_rows([tuple(r) for r in stages.summary_frame(spark, cfg).collect()], summary)


def test_stopped_attempt_is_resumed(spark, sf01):
    import datetime as dt

    from lakestage.plans.pipeline import PipelineSettings, _append_log, read_log, run_pipeline
    from lakestage.sources.files import read_table

    cfg = new_deployment(spark, "stopped", env="stopped")
    lines = read_table(spark, sf01, "ev_csv_lines")
    settings = PipelineSettings(documents_collection=f"{cfg.root}/docs", documents_format="json")
    run_pipeline(spark, cfg, lines, settings)
    # A later run whose first stage was killed before it finished.
    started = dt.datetime(2030, 1, 1)
    _append_log(spark, cfg, (2, "workload", 1, cfg.env, cfg.username, cfg.base_path, started, None, None, None))
    results = run_pipeline(spark, cfg, lines, settings)
    assert [r.stage for r in results][0] == "workload" and len(results) == 6
    attempts = read_log(spark, cfg).filter("run_id = 2 AND stage = 'workload'").collect()
    assert sorted((r.attempt, r.outcome) for r in attempts) == [(1, None), (2, "succeeded")]


def _raw_rows(spark, rows):
    base = {n: None for n, _ in REGISTRATION_FIELDS}
    return spark.createDataFrame([Row(**dict(base, **r)) for r in rows], RAW_SCHEMA)


def test_upsert_rewrites_only_touched_years(spark):
    from lakestage.plans.layer_jobs import upsert_curated

    cfg = new_deployment(spark, "upsert", env="upsert")
    # Made-up vehicles: ids 1 and 2 in 2020, id 3 in 2021.
    stored = [dict(vin="A", model_year=2020, electric_range=10, dol_vehicle_id=1),
              dict(vin="B", model_year=2020, electric_range=20, dol_vehicle_id=2),
              dict(vin="C", model_year=2021, electric_range=30, dol_vehicle_id=3)]
    stages.load_curated(spark, cfg, _raw_rows(spark, stored))
    before_2021 = sorted(spark.read.parquet(
        cfg.table_location("curated", "electric_vehicle") + "/model_year=2021").inputFiles())

    upsert_curated(spark, cfg, _raw_rows(spark, [dict(vin="B2", model_year=2020, electric_range=25, dol_vehicle_id=2)]))
    rows = sorted((r.dol_vehicle_id, r.vin, r.model_year) for r in stages.curated_frame(spark, cfg).collect())
    assert rows == [("1", "A", 2020), ("2", "B2", 2020), ("3", "C", 2021)]
    after_2021 = sorted(spark.read.parquet(
        cfg.table_location("curated", "electric_vehicle") + "/model_year=2021").inputFiles())
    assert after_2021 == before_2021

    # Vehicle 3 moves to 2022, leaving 2021 empty: that year must disappear.
    upsert_curated(spark, cfg, _raw_rows(spark, [dict(vin="C", model_year=2022, electric_range=30, dol_vehicle_id=3)]))
    rows = sorted((r.dol_vehicle_id, r.model_year) for r in stages.curated_frame(spark, cfg).collect())
    assert rows == [("1", 2020), ("2", 2020), ("3", 2022)]
    parts = {r.partition for r in spark.sql(f"SHOW PARTITIONS {cfg.table('curated', 'electric_vehicle')}").collect()}
    assert parts == {"model_year=2020", "model_year=2022"}
