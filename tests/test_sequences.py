"""Predecessor lookup stays exact when one key spans many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakestage.operators.sequences import with_predecessor


def test_hot_key_split_across_slices(spark):
    rng = random.Random(7)
    # Made-up rows: key "hot" holds most rows, a few small keys around it.
    rows = [("hot", i, rng.choice("abc")) for i in range(3000)]
    rows += [(f"k{j}", i, rng.choice("abc")) for j in range(20) for i in range(rng.randint(1, 5))]
    rows += [(None, 1, "z"), (None, 2, "y")]
    df = spark.createDataFrame(rows, "key string, seq int, v string").repartition(5)
    got = with_predecessor(df, "key", ["seq"], ["v"], partitions=8)
    expected = {}
    by_key = {}
    for k, seq, v in sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1])):
        prev = by_key.get(k)
        expected[(k, seq)] = (prev[0], prev[1]) if prev else (None, None)
        by_key[k] = (seq, v)
    result = {(r.key, r.seq): (r.prev_seq, r.prev_v) for r in got.collect()}
    assert result == expected
    slices = (df.repartitionByRange(8, "key", "seq").withColumn("s", F.spark_partition_id())
              .filter("key = 'hot'").select("s").distinct().count())
    assert slices > 1
