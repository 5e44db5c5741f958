"""Streaming ingest and summary over an inbox of delivered line files."""

from __future__ import annotations

import datetime as dt
import os

from lakestage.operators.cleaning import clean_registrations
from lakestage.operators.summaries import vehicle_summary
from lakestage.schemas import LINES_SCHEMA, SUMMARY_SCHEMA
from lakestage.sources.extracts import parse_registrations
from lakestage.operators.extracts import latest_records as latest_of_batch
from lakestage.streaming.extracts import latest_records, start_ingest, start_latest_records, start_summary

from .compare import assert_same_rows

HEADER = ("vin,county,city,state,postal_code,model_year,make,model,electric_vehicle_type,"
          "cafv_eligibility,electric_range,legislative_district,dol_vehicle_id,vehicle_location,"
          "electric_utility,census_tract_2020")


def delivery(name: str, extract: dt.date, arrived: dt.datetime, records: list[str]):
    # Made-up delivered file: a header, the records, and a blank line.
    lines = [HEADER, *records, ""]
    return [(name, i + 1, text, extract, arrived) for i, text in enumerate(lines)]


def deliver(spark, inbox: str, rows) -> None:
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def test_ingest_and_summary_survive_restarts(spark, scratch):
    inbox, raw, summary = (os.path.join(scratch, p) for p in ("inbox", "raw", "summary"))
    ck_raw, ck_sum = os.path.join(scratch, "ck_raw"), os.path.join(scratch, "ck_sum")
    first = delivery("f1.csv", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), [
        'V1,King,Seattle, wa ,98101,2020,Acme,One,BEV,Eligible,100,1,11,"POINT (-122 47)",U1,530',
        'V2,King,"Kent, South",WA,98032,2021,Acme,Two,BEV,Eligible,0,2,12,,U2,531',
        'V3,King,Kent,WA,98032,1999,Acme,Two,BEV,Eligible,10,2,13,,U2,531',
    ])
    second = delivery("f2.csv", dt.date(2024, 2, 1), dt.datetime(2024, 2, 2), [
        'V4,Pierce,Tacoma,WA,98402,2021,Bolt,Three,BEV,Eligible,50,3,14,,U3,532',
        'V5,Pierce,Tacoma,OR,97001,2022,Bolt,Three,PHEV,No,20,,15,,U3,533',
    ])
    late = delivery("f0.csv", dt.date(2023, 12, 1), dt.datetime(2024, 2, 3), [
        'V6,King,Seattle,WA,98101,2020,Acme,One,BEV,Eligible,300,1,16,,U1,530',
        'OLD,King,Seattle,WA,98101,1999,Acme,One,BEV,Eligible,300,1,11,,U1,530',
    ])
    for batch in (first, second + late, []):
        if batch:
            deliver(spark, inbox, batch)
        start_ingest(spark, inbox, raw, ck_raw).awaitTermination()
        start_summary(spark, inbox, summary, ck_sum).awaitTermination()
        start_latest_records(spark, inbox, f"{scratch}/latest", f"{scratch}/ck_latest").awaitTermination()

    lines = spark.createDataFrame(first + second + late, LINES_SCHEMA)
    expected = parse_registrations(lines, ["file_name", "line_no"])
    got = spark.read.parquet(raw)
    assert got.count() == 7
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])

    expected_summary = vehicle_summary(clean_registrations(parse_registrations(lines)))
    got_summary = spark.read.schema(SUMMARY_SCHEMA).parquet(summary)
    assert_same_rows([tuple(r) for r in got_summary.collect()], [tuple(r) for r in expected_summary.collect()])

    newest, expected_newest = latest_records(spark, f"{scratch}/latest"), latest_of_batch(lines)
    assert newest.where("dol_vehicle_id = 11").first()["vin"] == "V1"  # the late, older record does not win
    assert_same_rows([tuple(r) for r in newest.select(expected_newest.columns).collect()],
                     [tuple(r) for r in expected_newest.collect()])
