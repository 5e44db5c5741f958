"""Small building blocks: scans by table name, preview, counts, casts."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestage.functions import cast_int, is_blank
from lakestage.operators.summaries import group_avg, group_count, row_count
from lakestage.plans import stages
from lakestage.plans.workspace import new_deployment
from lakestage.sources.files import read_table, scan_table


def test_scans_counts_and_preview(spark, odd):
    cfg = new_deployment(spark, "blocks", env="blocks")
    raw = read_table(spark, odd, "ev_registrations")
    landing = stages.load_landing(spark, cfg, raw)
    curated = stages.load_curated(spark, cfg, landing.table)
    assert scan_table(spark, landing.table).count() == raw.count() == landing.rows
    stored = scan_table(spark, curated.table)
    assert stored.columns[-1] == "model_year"
    assert row_count(stored).first().rows == curated.rows
    counts = {r.model_year: r.total_vehicles for r in group_count(stored, ["model_year"]).collect()}
    assert sum(counts.values()) == curated.rows
    means = group_avg(stored, ["model_year"], "electric_range", "avg_range").collect()
    assert {r.model_year for r in means} == set(counts)
    shown = stages.preview(stored, 10).collect()
    assert len(shown) == 10


def test_casts_and_blanks(spark):
    # Made-up values covering numbers in text, overflow and blank text.
    df = spark.createDataFrame([("12",), ("99999999999",), ("x",), ("  ",), (None,)], "v string")
    got = df.select(cast_int("v").alias("n"), is_blank("v").alias("b")).collect()
    assert [(r.n, r.b) for r in got] == [(12, False), (None, False), (None, False), (None, True), (None, None)]
    assert df.select(F.sum(cast_int("v"))).first()[0] == 12
