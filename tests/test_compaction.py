"""Merging small files of a partitioned table: same rows, fewer files, and then nothing to do."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import types as T

from lakestage.catalog.layers import create_layer, define_parquet_table
from lakestage.plans.workspace import new_deployment
from lakestage.sinks import compaction
from lakestage.sinks.compaction import compact_partitions, plan_merges
from lakestage.sinks.tables import write_by_name

FIELDS = [("name", T.StringType()), ("year", T.IntegerType())]


@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 300)), max_size=40))
def test_plans_merge_what_fits_together(sizes):
    files = [(year, str(i), size) for i, (year, size) in enumerate(sizes)]
    merges = plan_merges(files, target=100)
    for year in {f[0] for f in files}:
        own = [f for f in files if f[0] == year]
        new = {merges[path] for _, path, _ in own if path in merges}
        assert len({path in merges for _, path, _ in own}) == 1  # a partition is rewritten whole
        if len(own) > 1 and sum(f[2] for f in own) < 100:
            assert len(new) == 1
        assert not new or len(new) < len(own)


def test_compaction_keeps_rows_and_settles(spark):
    cfg = new_deployment(spark, "merge", env="merge")
    create_layer(spark, cfg, "curated")
    table, location = cfg.table("curated", "small"), cfg.table_location("curated", "small")
    define_parquet_table(spark, table, FIELDS, ["year"], location)
    rows = [("a", 2020), ("a", 2020), (None, 2020), ("b", None), ("c", 2021), ("d", None)]
    for start in (0, 2, 3, 5):
        part = spark.createDataFrame(rows[start:start + 2], "name string, year int")
        write_by_name(spark, part.repartition(2), table, overwrite=False)
    stored = sorted(map(tuple, spark.table(table).collect()), key=str)
    files = set(spark.read.parquet(location).inputFiles())
    got = {r["year"]: r for r in compact_partitions(spark, table, location, FIELDS, "year").collect()}
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == stored
    assert {year: r["rows"] for year, r in got.items()} == {
        year: sum(r[1] == year for r in stored) for year in (2020, None, 2021)}
    assert got[2020]["files_before"] > 1 and all(r["files_after"] == 1 for r in got.values())
    after = set(spark.read.parquet(location).inputFiles())
    alone = {f for f in files if "year=2021" in f}
    assert len(alone) > 1 or alone <= after
    again = compact_partitions(spark, table, location, FIELDS, "year").collect()
    assert all(r["files_before"] == r["files_after"] == 1 for r in again)
    assert set(spark.read.parquet(location).inputFiles()) == after
    # With a small target, the large partition keeps a few files.
    write_by_name(spark, spark.range(4000).selectExpr("uuid() name", "2020 year").repartition(40), table,
                  overwrite=False)
    got = {r["year"]: r for r in compact_partitions(spark, table, location, FIELDS, "year", 20_000).collect()}
    assert 1 < got[2020]["files_after"] < got[2020]["files_before"] == 41 and got[2020]["rows"] == 4003


def test_merged_rows_are_not_sorted(spark, monkeypatch):
    cfg, plans = new_deployment(spark, "merge", env="unsorted"), []
    create_layer(spark, cfg, "curated")
    table, location = cfg.table("curated", "small"), cfg.table_location("curated", "small")
    define_parquet_table(spark, table, FIELDS, ["year"], location)
    for _ in range(2):
        write_by_name(spark, spark.range(20).selectExpr("uuid() name", "cast(id % 3 as int) year"), table,
                      overwrite=False)

    def explained(spark, rows, table):
        plans.append(spark.sql(f"EXPLAIN INSERT OVERWRITE TABLE {table} BY NAME SELECT * FROM {{rows}}",
                               rows=rows).first()[0])
        return write_by_name(spark, rows, table)

    monkeypatch.setattr(compaction, "write_by_name", explained)
    before = spark.conf.get(compaction.OPEN_FILES)
    got = compact_partitions(spark, table, location, FIELDS, "year").collect()
    assert all(r["files_after"] == 1 for r in got) and sum(r["rows"] for r in got) == 40
    assert plans and not any("Sort" in plan for plan in plans)
    assert spark.conf.get(compaction.OPEN_FILES) == before
