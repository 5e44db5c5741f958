"""Record versions and the fleet per extract date, against plain Python on the odd tables."""

from __future__ import annotations

import collections

import pytest

from lakestage.plans import extract_jobs

from . import brute
from .compare import assert_same_rows
from .test_jobs_brute import UPPER, curate, parsed_lines


@pytest.fixture(scope="module")
def dated(spark, odd):
    """Per vehicle id, the record that counts at each extract date."""
    best = {}
    for row, rec in parsed_lines(spark, odd):
        key = (rec["dol_vehicle_id"], row.extract_date)
        order = (row.arrived_at, row.file_name, row.line_no)
        if key[0] is not None and (key not in best or order > best[key][0]):
            best[key] = order, rec
    out = collections.defaultdict(list)
    for (vehicle, day), (_, rec) in sorted(best.items(), key=lambda x: x[0]):
        out[vehicle].append((day, rec))
    return out


def cleaned(rec):
    text = {c: rec[c] and rec[c].strip(" ") for c in {"vin", *UPPER}}
    return tuple((text[c] and text[c].upper()) if c in UPPER else text.get(c, rec[c])
                 for c in brute.COLUMNS)


def test_record_versions(spark, odd, dated):
    expected = []
    for records in dated.values():
        starts = []
        for i, (day, rec) in enumerate(records):
            if i == 0 or cleaned(rec) != cleaned(records[i - 1][1]):
                starts.append((day, cleaned(rec)))
        ends = [day for day, _ in starts[1:]] + [None]
        expected += [(*rec, day, end) for (day, rec), end in zip(starts, ends)]
    got = extract_jobs.vehicle_record_history(spark, odd)
    assert got.columns == [*brute.COLUMNS, "valid_from", "valid_to"]
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_fleet_by_extract_date(spark, odd, dated):
    days = [r[0] for r in spark.read.parquet(f"{odd}/ev_csv_lines.parquet")
            .select("extract_date").distinct().collect()]
    groups = collections.defaultdict(list)
    for day in days:
        for records in dated.values():
            known = [rec for d, rec in records if d <= day]
            row = curate(known[-1]) if known else None
            if row is not None:
                groups[day, row[3], row[7]].append(row[9])
    expected = [(*key, len(v), sum(v) / len(v)) for key, v in groups.items()]
    got = extract_jobs.fleet_by_extract_date(spark, odd)
    assert_same_rows([tuple(r) for r in got.collect()], expected)
