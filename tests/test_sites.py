"""Charging sites against a plain greedy choice; the places are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

from lakestage.operators.sites import charging_sites


def distance(a, b):
    (x, y), (v, w) = a, b
    half = (math.sin(math.radians(w - y) / 2) ** 2
            + math.cos(math.radians(y)) * math.cos(math.radians(w)) * math.sin(math.radians(v - x) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(half))


def greedy(places, sites, radius):
    left, total, plan = Counter(places), len(places), []
    every = sorted(left)
    while len(plan) < sites and left:
        reach = {p: sum(n for q, n in left.items() if distance(p, q) <= radius) for p in every}
        best = max(every, key=lambda p: (reach[p], -p[0], -p[1]))
        left = Counter({q: n for q, n in left.items() if distance(best, q) > radius})
        plan.append((len(plan) + 1, *best, reach[best], 1 - sum(left.values()) / total))
    return plan


def table(spark, places):
    return spark.createDataFrame([(p,) for p in places], "vehicle_location string")


def test_sites_equal_a_plain_greedy_choice(spark):
    draw = random.Random(11)
    places = []
    # A town, the date line and a pole, where degrees of longitude are short.
    for lon, lat, spread, n in ((-122.3, 47.6, 0.3, 150), (180, -17, 0.1, 40), (0, 89.95, 0.04, 30)):
        for _ in range(n):
            x = lon + draw.uniform(-1, 1) * (180 if lat > 89 else spread)
            x = round(x - 360 if x > 180 else x, 3)
            places += [(x, round(lat + draw.uniform(-spread, spread), 3))] * draw.choice([1, 1, 2, 5])
    texts = [f"POINT ({x:.3f} {y:.3f})" for x, y in places]
    odd = [None, "", "POINT (200 10)", "POINT (10 95)", "POINT(1 2)", "nowhere"]
    got = [tuple(r) for r in charging_sites(table(spark, texts + odd), sites=6).collect()]
    expected = greedy(places, 6, 10)
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert all(abs(a[4] - b[4]) < 1e-12 for a, b in zip(got, expected))


def test_plan_ends_when_all_are_covered_and_ties_go_west(spark):
    got = charging_sites(table(spark, ["POINT (5 1)", "POINT (-5 1)", "POINT (-5 0)"])).collect()
    assert [tuple(r) for r in got] == [(1, -5.0, 0.0, 1, 1 / 3), (2, -5.0, 1.0, 1, 2 / 3), (3, 5.0, 1.0, 1, 1.0)]
    assert charging_sites(table(spark, [None])).collect() == []
