"""A table sorted by place: same rows, bounded files, and areas read from few of them."""

from __future__ import annotations

import random

from lakestage.sinks.places import files_per_cell, read_area, store_by_place


def test_areas_are_read_from_few_files(spark, scratch):
    draw = random.Random(2)
    points = [(round(draw.uniform(-125, -115), 3), round(draw.uniform(40, 50), 3)) for _ in range(3000)]
    points += [(-122.3, 47.6)] * 1500 + [(170.0, -60.5), (-300.0, 95.0)]  # one place holds a third of the rows
    rows = [(i, f"POINT ({x} {y})") for i, (x, y) in enumerate(points)] + [(-1, None), (-2, "POINT (1"), (-2, "POINT (1")]
    frame = spark.createDataFrame(rows, "id bigint, place string")
    store_by_place(frame, "place", scratch, 100)
    stored = spark.read.parquet(f"{scratch}/rows")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)
    files = stored.selectExpr("_metadata.file_path f").groupBy("f").count().collect()
    assert max(r["count"] for r in files) <= 100 and len(files) <= 2 * -(-len(rows) // 100) + 1

    area = read_area(spark, scratch, "place", -121, 44, -120, 45)
    assert len(area.inputFiles()) <= len(files) // 4
    assert {r["id"] for r in area.collect()} == {
        i for i, (x, y) in enumerate(points) if -121 <= x <= -120 and 44 <= y <= 45}
    assert read_area(spark, scratch, "place", 0, 0, 1, 1).count() == 0

    cells = files_per_cell(spark, scratch, "place").collect()
    expected = {(int(x // 1), int(y // 1)) for x, y in points}
    assert {(r["cell_lon"], r["cell_lat"]) for r in cells} == expected
    assert sum(r["vehicles"] for r in cells) == len(points)
    assert all(1 <= r["files_read"] <= r["files_total"] == len(files) for r in cells)
    assert sum(r["files_read"] for r in cells) / len(cells) <= len(files) / 4
