"""Sketch-based estimates stay within their stated error of exact answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestage.plans import reports


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_distinct_vins_per_state(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = {r.state: r.n for r in reports.kept(spark, tables_dir).groupBy("state")
             .agg(F.count_distinct("vin").alias("n")).collect()}
    got = {r.state: r.approx_distinct_vins for r in reports.approx_distinct_vins_by_state(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        if n < 100:
            assert got[state] == n, state
        else:
            assert abs(got[state] - n) <= 0.05 * n, state


def test_distinct_vehicle_ids(spark, sf01):
    from lakestage.operators.extracts import data_line_ids
    from lakestage.sources.files import read_table

    ids = reports.registrations(spark, sf01).select("dol_vehicle_id").unionByName(
        data_line_ids(read_table(spark, sf01, "ev_csv_lines")))
    exact = ids.filter("dol_vehicle_id IS NOT NULL").distinct().count()
    got = reports.approx_distinct_vehicle_ids(spark, sf01).first().approx_ids
    assert abs(got - exact) <= 0.02 * exact


def test_range_quartile_ranks(spark, sf01):
    kept = reports.kept(spark, sf01).filter("electric_range > 0").toPandas()
    got = reports.approx_range_quantiles_by_type_year(spark, sf01).toPandas()
    for row in got.itertuples():
        mask = (kept.model_year == row.model_year) & (
            kept.electric_vehicle_type.isna() if row.electric_vehicle_type is None
            else kept.electric_vehicle_type == row.electric_vehicle_type)
        values = np.sort(kept[mask].electric_range.to_numpy())
        n = len(values)
        assert row.vehicles == n
        for frac, value in ((0.25, row.p25), (0.5, row.median), (0.75, row.p75)):
            ranks = np.nonzero(values == value)[0]
            assert len(ranks) > 0
            target = frac * n
            assert np.min(np.abs(ranks + 1 - target)) <= 0.01 * n + 1
