"""A running summary after changes equals one made anew; repeated changes alter nothing."""

from __future__ import annotations

import random

from lakestage.operators.summaries import vehicle_summary
from lakestage.operators.summary_changes import row_changes
from lakestage.plans import running_summary
from lakestage.plans.workspace import new_deployment
from lakestage.schemas import CURATED_COLUMNS, CURATED_SCHEMA


def curated(spark, rows):
    """Made-up curated rows of (id, state, type, range, year)."""
    values = [{**dict.fromkeys(CURATED_COLUMNS), "vin": "v", "dol_vehicle_id": str(i), "state": state,
               "electric_vehicle_type": kind, "electric_range": reach, "model_year": year}
              for i, state, kind, reach, year in rows]
    return spark.createDataFrame([tuple(v[c] for c in CURATED_COLUMNS) for v in values], CURATED_SCHEMA)


def test_changes_equal_a_full_rebuild(spark):
    draw = random.Random(7)
    new = lambda i: (i, draw.choice(["WA", None, ""]), draw.choice(["B", None]), draw.randint(0, 300),
                     draw.choice([2020, 2021, 2022]))
    cfg = new_deployment(spark, "running", env="running")
    rows = [new(i % 40) for i in range(60)] + [(99, "OR", "B", 7, 2019)]
    rows += rows[:5]
    running_summary.start(spark, cfg, curated(spark, rows))
    for number in (1, 2, 3):
        after = [r for r in rows if r[0] % 5 != number] + [new(100 + i) for i in range(4)]
        if number == 2:  # a group and its year vanish; only one year changes
            after = [r for r in rows if r[4] != 2019]
        changes = row_changes(curated(spark, rows), curated(spark, after))
        files = set(spark.read.parquet(cfg.table_location("functional", running_summary.TABLE)).inputFiles())
        for _ in range(2):
            running_summary.apply_changes(spark, cfg, changes, number)
            got = running_summary.read(spark, cfg, since=number - 1)
            expected = vehicle_summary(curated(spark, after))
            assert sorted(map(str, got.select(expected.columns).collect())) == sorted(map(str, expected.collect()))
            kept = got.groupBy().sum("rows_added", "rows_removed").first()
            assert kept[0] == (0 if number == 2 else 4)
        left = set(spark.read.parquet(cfg.table_location("functional", running_summary.TABLE)).inputFiles())
        if number == 2:
            assert {f for f in files if "=2019" not in f} == {f for f in left if "=2019" not in f}
        rows = after
    running_summary.apply_changes(spark, cfg, row_changes(curated(spark, rows), curated(spark, rows)), 4)
    assert running_summary.read(spark, cfg, since=3).where("rows_added + rows_removed > 0").count() == 0
