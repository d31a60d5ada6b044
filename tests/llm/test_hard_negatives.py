"""Mined negatives equal brute force, also over several blocks and groups of anchors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from logweave.llm.hard_negatives import hard_negatives


def brute_force(rows, asks, k=5):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (anchor, label) in whole.items():
        if asks(a):
            scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i) for i, (v, _) in whole.items() if i != a and len(v) == len(anchor))
            for s, p in [x for x in scored if whole[x[1]][1] == label][:k]:
                near = [x for x in scored if whole[x[1]][1] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:k]
                found |= {(a, p, r, n, -s, -t) for r, (t, n) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"block_vectors": 60, "block_anchors": 7}])
def test_negatives_equal_brute_force(spark, sizes):
    rng = random.Random(5)
    common = [rng.gauss(0, 1) for _ in range(7)]
    rows = [(i, common if i % 4 == 0 else [rng.gauss(0, 1) for _ in range(7)], i % 3) for i in range(400)]
    odd = [None, [], [None] * 7, [float("nan")] * 7, [float("inf")] * 7, [0.0] * 7, [1.0], [1.0] * 3]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, common, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, **sizes).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_an_empty_table_has_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, F.lit(True)).isEmpty()
