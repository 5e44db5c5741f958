"""Misspelt labels against all pairs, and range drift against exact shares; the rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np

from lakestage.operators.drift import range_drift, range_sketches
from lakestage.operators.labels import misspelt_labels


def distance(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_misspelt_labels_equal_all_pairs(spark):
    draw = random.Random(3)
    long = "NORTH OF THE OLD HARBOUR TOWN"
    labels = ["", " ", "a", "B", "ab", "É", "e", long, long[1:], long[:-2], "X" + long, long.replace("H", ""), "\tab"]
    for _ in range(120):
        labels.append("".join(draw.choices("ABÉ ", k=draw.randint(1, 7))))
        labels.append("".join(draw.choice([c, c, c, c, "", "Q"]) for c in long))
    rows = [(draw.choice(labels), None) for _ in range(600)] + [(None, "A"), (None, "B")]
    counts = {"city": Counter(r[0].strip(" ").upper() for r in rows if r[0] is not None), "make": Counter("AB")}
    del counts["city"][""]
    expected = set()
    for column, found in counts.items():
        for a, b in itertools.combinations(found, 2):
            rare, common = sorted((a, b), key=lambda x: (found[x], x))
            if distance(a, b) <= 2:
                expected.add((column, rare, common, found[rare], found[common], distance(a, b)))
    got = [tuple(r) for r in misspelt_labels(spark.createDataFrame(rows, "city string, make string"),
                                             ["city", "make"]).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_range_drift_is_within_its_error(spark, scratch):
    draw = np.random.default_rng(5)
    files = [("a", 1, draw.integers(0, 300, 9000)), ("b", 2, draw.normal(150, 40, 7000).clip(0).astype(int)),
             ("c", 3, np.full(50, 200)), ("late", 1, draw.integers(200, 260, 4000))]
    for name, month, ranges in files:  # each file's sketch is stored by itself
        frame = spark.createDataFrame([(name, dt.date(2024, month, 1), int(r)) for r in ranges],
                                      "file_name string, extract_date date, electric_range int")
        range_sketches(frame, ["extract_date", "file_name"]).write.mode("append").parquet(f"{scratch}/s")
    got = range_drift(spark.read.parquet(f"{scratch}/s")).orderBy("extract_date").collect()
    ranges = {m: np.sort(np.concatenate([r for _, month, r in files if month == m])) for m in (1, 2, 3)}
    assert [r["kept_lines"] for r in got] == [13000, 7000, 50] and got[0]["range_shift"] is None
    for row, (a, b) in zip(got[1:], ((1, 2), (2, 3))):
        every = np.union1d(ranges[a], ranges[b])
        shares = [np.searchsorted(ranges[m], every, "right") / len(ranges[m]) for m in (a, b)]
        assert abs(np.abs(shares[0] - shares[1]).max() - row["range_shift"]) <= 0.005
        assert row["previous_extract"] == dt.date(2024, a, 1)
