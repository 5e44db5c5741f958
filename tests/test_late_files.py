"""Late-file detection on made-up arrivals, including ties and same-day arrivals."""

from __future__ import annotations

import datetime as dt

from lakestage.operators.extracts import late_files


def test_late_files(spark):
    d = dt.date
    t = dt.datetime
    # Made-up deliveries: (file, extract date, arrival).
    files = [
        ("a", d(2024, 1, 1), t(2024, 1, 3, 9)),
        ("b", d(2024, 2, 1), t(2024, 2, 2, 9)),
        ("c", d(2024, 1, 1), t(2024, 2, 2, 9)),    # same instant as b: not late
        ("d", d(2024, 1, 1), t(2024, 2, 2, 10)),   # same day, after b: late
        ("e", d(2024, 3, 1), t(2024, 3, 2, 8)),
        ("f", d(2024, 2, 1), t(2024, 5, 9, 8)),    # after e, days later: late
        ("g", d(2024, 3, 1), t(2024, 5, 9, 9)),    # newest extract seen so far: not late
    ]
    rows = [(name, line_no, "x", ed, at) for name, ed, at in files for line_no in (1, 2)]
    lines = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string, extract_date date, arrived_at timestamp_ntz")
    got = {r.file_name: r.newer_extract_date for r in late_files(lines).collect()}
    assert got == {"d": d(2024, 2, 1), "f": d(2024, 3, 1)}
