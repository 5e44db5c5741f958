"""Delivered-line parsing and the extract jobs, checked against plain Python."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from lakestage.functions.csvline import parse_fields
from lakestage.plans import extract_jobs, layer_jobs, reports
from lakestage.sources.extracts import parse_registrations, quarantined_lines

from . import brute
from .compare import assert_same_rows


@pytest.fixture(scope="module")
def lines_pdf(spark, odd):
    return spark.read.parquet(f"{odd}/ev_csv_lines.parquet").toPandas()


def test_quoted_fields(spark):
    # Made-up lines covering quoting rules.
    samples = ['a,"b,c",d', '"x ""y""",,""', 'p,"open, rest', ' s , t ', '', ',']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r.f for r in df.select(parse_fields(F.col("line")).alias("f")).collect()]
    assert got == [
        ["a", "b,c", "d"], ['x "y"', None, ""], ["p", "open, rest"], [" s ", " t "], [None], [None, None],
    ]


def test_parse_matches_plain_python(spark, odd, lines_pdf):
    lines = spark.read.parquet(f"{odd}/ev_csv_lines.parquet")
    got = parse_registrations(lines, ["file_name", "line_no"]).collect()
    expected = []
    for row, text in brute.data_lines(lines_pdf):
        rec, _ = brute.parse(text)
        expected.append((row.file_name, row.line_no, *[rec[c] for c in brute.COLUMNS]))
    assert_same_rows([tuple(r) for r in got], expected)


def test_quarantine_matches_plain_python(spark, odd, lines_pdf):
    lines = spark.read.parquet(f"{odd}/ev_csv_lines.parquet")
    got = quarantined_lines(lines).collect()
    expected = []
    for row, text in brute.data_lines(lines_pdf):
        _, reason = brute.parse(text)
        if reason:
            expected.append((row.file_name, row.line_no, reason))
    assert expected, "the odd lines include malformed ones"
    assert_same_rows([tuple(r) for r in got], expected)
    stored = layer_jobs.csv_malformed_line_quarantine(spark, odd).collect()
    assert_same_rows([tuple(r) for r in stored], expected)
    clean = []
    for row, text in brute.data_lines(lines_pdf):
        rec, reason = brute.parse(text)
        if reason is None:
            clean.append(tuple(rec[c] for c in brute.COLUMNS))
    raw = spark.sql("SHOW TABLES IN evlake_workload").filter("tableName = 'electric_vehicle'")
    assert raw.count() == 1
    loaded = spark.table("evlake_workload.electric_vehicle").collect()
    assert_same_rows([tuple(r) for r in loaded], clean)


def test_raw_layer_load_round_trips_parsed_rows(spark, odd, lines_pdf):
    got = layer_jobs.raw_layer_load(spark, odd).collect()
    expected = []
    for _, text in brute.data_lines(lines_pdf):
        rec, _ = brute.parse(text)
        expected.append(tuple(rec[c] for c in brute.COLUMNS))
    assert_same_rows([tuple(r) for r in got], expected)


def test_manifest(spark, odd, lines_pdf):
    got = {r.file_name: r for r in extract_jobs.csv_file_manifest(spark, odd).collect()}
    header = ",".join(brute.COLUMNS)
    for name, g in lines_pdf.groupby("file_name"):
        first = g[g.line_no == 1].line.iloc[0]
        first = first[:-1] if first.endswith("\r") else first
        data = blank = bad = 0
        for _, row in g[g.line_no > 1].iterrows():
            text = row.line[:-1] if row.line.endswith("\r") else row.line
            if not text:
                blank += 1
                continue
            data += 1
            bad += brute.parse(text)[1] is not None
        r = got[name]
        assert r.header_ok == (first.lstrip("﻿").lower() == header)
        assert (r.data_lines, r.blank_lines, r.malformed_lines) == (data, blank, bad)
        assert r.crlf == bool(g.line.str.endswith("\r").all())


def _records(lines_pdf):
    out = []
    for row, text in brute.data_lines(lines_pdf):
        rec, _ = brute.parse(text)
        if rec["dol_vehicle_id"] is not None:
            out.append((row, rec))
    return out


def test_latest_vehicle_record(spark, odd, lines_pdf):
    best = {}
    for row, rec in _records(lines_pdf):
        key = (row.extract_date, row.arrived_at, row.file_name, row.line_no)
        cur = best.get(rec["dol_vehicle_id"])
        if cur is None or key > cur[0]:
            best[rec["dol_vehicle_id"]] = (key, rec, row.extract_date)
    expected = [tuple(rec[c] for c in brute.COLUMNS) + (d,) for _, rec, d in best.values()]
    got = extract_jobs.latest_vehicle_record(spark, odd).collect()
    assert_same_rows([tuple(r) for r in got], expected)


def test_vehicle_address_changes(spark, odd, lines_pdf):
    def clean(v):
        return None if v is None else v.strip(" ").upper()

    per_id = collections.defaultdict(list)
    for row, rec in _records(lines_pdf):
        per_id[rec["dol_vehicle_id"]].append(
            ((row.extract_date, row.arrived_at, row.file_name, row.line_no), clean(rec["state"]), clean(rec["city"]))
        )
    expected = []
    for vid, recs in per_id.items():
        recs.sort(key=lambda x: x[0])
        for a, b in zip(recs, recs[1:]):
            if (a[1], a[2]) != (b[1], b[2]):
                expected.append((vid, a[0][0], b[0][0], a[1], b[1], a[2], b[2]))
    got = extract_jobs.vehicle_address_changes(spark, odd).collect()
    assert_same_rows([tuple(r) for r in got], expected)


def test_registry_extract_reconciliation(spark, odd, lines_pdf):
    registry = set(spark.read.parquet(f"{odd}/ev_registrations.parquet")
                   .filter("dol_vehicle_id IS NOT NULL").toPandas().dol_vehicle_id.astype(int))
    extract = {rec["dol_vehicle_id"] for _, rec in _records(lines_pdf)}
    expected = [("both", len(registry & extract)), ("registry_only", len(registry - extract)),
                ("extract_only", len(extract - registry))]
    rows = reports.registry_extract_reconciliation(spark, odd).collect()
    assert_same_rows([tuple(r) for r in rows], expected)


def test_vehicle_id_first_seen(spark, odd, lines_pdf):
    registry = set(spark.read.parquet(f"{odd}/ev_registrations.parquet")
                   .filter("dol_vehicle_id IS NOT NULL").toPandas().dol_vehicle_id.astype(int))
    first = {}
    for row, rec in _records(lines_pdf):
        key = (row.arrived_at, row.file_name, row.line_no)
        vid = rec["dol_vehicle_id"]
        if vid not in first or key < first[vid][0]:
            first[vid] = (key, row.extract_date, row.arrived_at, row.file_name)
    expected = [(vid, d, a, f, vid in registry) for vid, (_, d, a, f) in first.items()]
    got = extract_jobs.vehicle_id_first_seen(spark, odd).collect()
    assert_same_rows([tuple(r) for r in got], expected)
