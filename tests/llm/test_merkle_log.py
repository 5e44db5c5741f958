"""Hash-tree manifests against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestage.llm.merkle_log import (
    FAN_OUT, append_nodes, folded, leaf_digest, path_digest, position, prove_rows)

SCHEMA = "doc_id bigint, lang string, text string, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves: list[str]) -> list[list[str]]:
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + FAN_OUT]) for i in range(0, len(out[-1]), FAN_OUT)])
    return out


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 511, 512])
def test_positions_in_the_log(leaves):
    tree = levels([str(i) for i in range(leaves)])
    log = append_nodes(tree[0], len(tree) - 1)
    assert len(log) == sum(map(len, tree))
    for level, nodes in enumerate(tree):
        at = position(level, np.arange(len(nodes)), leaves, len(tree) - 1)
        assert [log[i] for i in at] == nodes


def test_proofs_lead_to_the_root(spark):
    rows = [(i, None if i % 3 == 0 else "en", f"text {i}", "x") for i in range(1700)]
    rows += [(None, "dé", None, "x"), (7, "dé", "", "x"), (7, "dé", "", "x"), (7, "dé", "b", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn(
        "leaf", leaf_digest(F.col("doc_id"), F.col("text")))
    got = prove_rows(docs, "lang", "doc_id", "leaf", keep=("lang",)).select(
        "*", folded(F.col("leaf"), F.col("path")).alias("top"),
        folded(F.lit("0"), F.col("path")).alias("other"), path_digest(F.col("path")).alias("proof")).collect()

    def leaf(r):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])))

    groups = [levels([x for _, x in sorted((-1 if r[0] is None else r[0], leaf(r)) for r in rows if r[1] == lang)])
              for lang in (None, "dé", "en")]
    top = levels([g[-1][0] for g in groups])
    subroots = dict(zip((None, "dé", "en"), top[0]))
    assert len(got) == len(rows) and {r["root"] for r in got} == {top[-1][0]}
    assert all(r["subroot"] == subroots[r["lang"]] and r["top"] == r["root"] != r["other"] for r in got)
    last = max((r for r in got if r["lang"] == "en"), key=lambda r: r["doc_id"])
    siblings, tree = [], groups[2]
    for nodes in tree[:-1]:
        siblings += nodes[(len(nodes) - 1) // FAN_OUT * FAN_OUT:-1]
    assert last["proof"] == digest(*siblings, *top[0][:2])


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("0"))
    assert prove_rows(docs, "lang", "doc_id", "leaf").count() == 0
