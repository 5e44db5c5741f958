"""The trie of shared turns against one built in plain Python, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from lakestage.llm.conversation_trie import centroid_totals, share_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(rows: list[tuple], ids: list[int]) -> set[tuple]:
    turns = {c: [(role or "", text or "") for _, _, role, text, _ in sorted(
        (r for r in rows if r[0] == c), key=lambda r: (r[1] is not None, r[1] or 0))] for c in ids}
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(turns):
        for depth in range(len(turns[c]) + 1):
            members[tuple(turns[c][:depth])].append(c)
    for start in members:
        if start:
            children[start[:-1]].add(start)
    leaves, saved, out = {}, {}, set()
    for start in sorted(members, key=len, reverse=True):
        own = members[start]
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        saved[start] = sum(saved[c] for c in children[start]) + (
            (len(own) - 1) * len(start[-1][1].encode()) if start else 0)
        ends = ",".join(str(c) for c in own if len(turns[c]) == len(start))
        out.add((own[0], len(start), members[start[:-1]][0] if start else None, len(own),
                 len(children[start]), leaves[start], saved[start],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("large", [3, 100_000])
def test_trie_equals_plain_python(spark, large):
    draw = random.Random(4)
    rows = []
    for c in range(60):  # made-up turns, many of them alike; one conversation is long
        for turn in range(draw.choice([0, 1, 2, 3, 5]) if c else 80):
            rows.append((c, turn, draw.choice(["user", "tool"]), draw.choice(["a", "é", None, ""]), "x"))
    rows += [(70, None, None, None, "x"), (71, None, "", "", "x")]
    rows += [(c, t, "user", "copy", "x") for c in range(80, 95) for t in range(12)]
    ids = [*range(60), 70, 71, *range(80, 95)]
    got = share_turns(spark.createDataFrame(rows, SCHEMA),
                      spark.createDataFrame([(c,) for c in ids + [5, None]], "conv_id bigint"), large)
    found = [tuple(r) for r in got.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "ends_sha256").collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(rows, ids)


def test_no_conversations(spark):
    assert share_turns(spark.createDataFrame([], SCHEMA)).count() == 0


def test_centroid_totals_of_random_chain_and_star():
    draw = np.random.default_rng(1)
    n = 3000
    for parents in ([-1, *(int(draw.integers(0, i)) for i in range(1, n))], [*range(-1, n - 1)],
                    [-1] + [0] * (n - 1), [-1] * n):
        values = draw.integers(0, 9, (n, 2))
        expected = values.copy()
        for node in range(n - 1, -1, -1):
            if parents[node] >= 0:
                expected[parents[node]] += expected[node]
        assert (centroid_totals(parents, values) == expected).all()
