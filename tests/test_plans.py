"""Physical plans: pruned scans, pushed filters, one exchange, no Python."""

from __future__ import annotations

from lakestage.plans import layer_jobs, reports


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_summary_plan(spark, sf01):
    df = reports.vehicle_summary(spark, sf01)
    text = plan_text(df)
    assert text.count("hashpartitioning(") == 1
    assert "Python" not in text and "ArrowEval" not in text
    assert "ReadSchema: struct<vin:string,state:string,model_year:int,electric_vehicle_type:string,electric_range:int>" in text
    assert "GreaterThan(model_year,2000)" in text and "GreaterThanOrEqual(electric_range,0)" in text


def test_tables_are_read_once(spark, sf01):
    for job in (reports.state_totals, reports.utility_share_by_state):
        assert plan_text(job(spark, sf01)).count("PushedFilters") == 1, job.__name__


def test_year_scan_prunes_partitions(spark, sf01):
    df = layer_jobs.curated_year_scan(spark, sf01)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(model_year" in text and "= 2023)]" in text


def test_reports_stay_in_the_jvm(spark, sf01):
    for name in ("summary_by_utility", "top_makes_per_state", "column_profile", "vehicles_by_location_grid"):
        text = plan_text(getattr(reports, name)(spark, sf01))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_preview_is_a_sub_multiset(spark, odd):
    rows = [tuple(r) for r in reports.registration_preview(spark, odd).collect()]
    assert len(rows) == 10
    from collections import Counter

    source = Counter(tuple(r) for r in reports.registrations(spark, odd).collect())
    for row, n in Counter(rows).items():
        assert source[row] >= n
