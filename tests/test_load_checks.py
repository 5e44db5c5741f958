"""Checks of delivered fields and of curated partitions against plain counts."""

from __future__ import annotations

import collections

from lakestage.plans import extract_jobs, layer_jobs

from .brute import COLUMNS, INT_BITS, data_lines, split_line, to_int


def test_field_drift_equals_a_plain_count(spark, odd):
    lines = spark.read.parquet(f"{odd}/ev_csv_lines.parquet").toPandas()
    lines = lines[lines["line"].notna() & lines["file_name"].notna()]
    total, missing, bad = collections.Counter(), collections.Counter(), collections.Counter()
    for row, text in data_lines(lines):
        total[row.file_name] += 1
        fields = split_line(text)[0]
        for i, name in enumerate(COLUMNS):
            value, quoted = fields[i] if i < len(fields) else ("", False)
            number = name in INT_BITS
            missing[row.file_name, name] += value == "" and (number or not quoted)
            bad[row.file_name, name] += number and value != "" and to_int(value, INT_BITS[name]) is None
    got = [r for r in extract_jobs.extract_field_drift(spark, odd).collect() if r["file_name"]]
    assert len(got) == 16 * lines["file_name"].nunique()
    for r in got:
        n, key = total[r["file_name"]], (r["file_name"], r["column_name"])
        assert r["data_lines"] == n
        assert (r["null_share"], r["bad_number_share"]) == (
            (missing[key] / n, bad[key] / n) if n else (None, None))


def test_partition_sizes_sum_to_the_kept_rows(spark, odd):
    sizes = layer_jobs.curated_partition_sizes(spark, odd).collect()
    kept = collections.Counter(
        r["model_year"] for r in layer_jobs.curated_layer_load(spark, odd).select("model_year").collect())
    assert {r["model_year"]: r["rows"] for r in sizes} == kept
    assert all(1 <= r["files"] <= r["rows"] for r in sizes)
