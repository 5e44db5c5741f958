"""The upsert and the staged load, checked against plain Python on the odd tables."""

from __future__ import annotations

import collections

import pytest

from lakestage.plans import layer_jobs

from . import brute
from .compare import assert_same_rows

CURATED = ["vin", "county", "city", "state", "postal_code", "make", "model", "electric_vehicle_type",
           "cafv_eligibility", "electric_range", "legislative_district", "dol_vehicle_id",
           "vehicle_location", "electric_utility", "census_tract_2020", "model_year"]
UPPER = {"county", "city", "state", "make", "model"}


def curate(rec: dict):
    """Curated row of a raw record, or None when a quality rule drops it."""
    vin = None if rec["vin"] is None else rec["vin"].strip(" ")
    if vin is None or rec["model_year"] is None or rec["model_year"] <= 2000:
        return None
    if rec["electric_range"] is None or rec["electric_range"] < 0:
        return None
    out = dict(rec, vin=vin)
    for c in UPPER:
        out[c] = None if rec[c] is None else rec[c].strip(" ").upper()
    for c in ("legislative_district", "dol_vehicle_id"):
        out[c] = None if rec[c] is None else str(int(rec[c]))
    return tuple(out[c] for c in CURATED)


def registrations(spark, tables):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/ev_registrations.parquet").collect()]


def parsed_lines(spark, tables):
    pdf = spark.read.parquet(f"{tables}/ev_csv_lines.parquet").toPandas()
    return [(row, brute.parse(text)[0]) for row, text in brute.data_lines(pdf)]


@pytest.fixture(scope="module")
def odd_inputs(spark, odd):
    return registrations(spark, odd), parsed_lines(spark, odd)


def test_curated_upsert(spark, odd, odd_inputs):
    regs, lines = odd_inputs
    latest = {}
    for row, rec in lines:
        if rec["dol_vehicle_id"] is None:
            continue
        key = (row.extract_date, row.arrived_at, row.file_name, row.line_no)
        if rec["dol_vehicle_id"] not in latest or key > latest[rec["dol_vehicle_id"]][0]:
            latest[rec["dol_vehicle_id"]] = (key, rec)
    source = [c for c in (curate(rec) for _, rec in latest.values()) if c is not None]
    source_ids = {r[CURATED.index("dol_vehicle_id")] for r in source}
    target = [c for c in (curate(r) for r in regs) if c is not None]
    kept = [r for r in target if r[CURATED.index("dol_vehicle_id")] is None
            or r[CURATED.index("dol_vehicle_id")] not in source_ids]
    got = layer_jobs.curated_upsert_by_vehicle_id(spark, odd)
    assert got.columns == CURATED
    assert_same_rows([tuple(r) for r in got.collect()], kept + source)


def test_staged_load(spark, odd, odd_inputs):
    _, lines = odd_inputs
    groups = collections.defaultdict(list)
    for _, rec in lines:
        c = curate(rec)
        if c is not None:
            groups[(c[CURATED.index("state")], c[CURATED.index("electric_vehicle_type")],
                    c[CURATED.index("model_year")])].append(c[CURATED.index("electric_range")])
    fresh = [(s, t, len(v), sum(v) / len(v), y) for (s, t, y), v in groups.items()]
    years = {y for *_, y in fresh}
    stored = spark.read.parquet(f"{odd}/ev_summary_stored.parquet").collect()
    survivors = [tuple(r[c] for c in ("state", "electric_vehicle_type", "total_vehicles",
                                       "avg_electric_range", "model_year"))
                 for r in stored if r.model_year not in years]
    got = layer_jobs.staged_load_from_csv(spark, odd)
    assert_same_rows([tuple(r) for r in got.collect()], fresh + survivors)
