"""Gap-free numbering equals the rank in a plain sort."""

import random

from logweave.functions.sequence import number_by_position, number_in_order


def test_number_by_position_is_the_sorted_rank(spark):
    rng = random.Random(13)
    keys = {(f"/f{rng.randint(0, 9)}", rng.randint(0, 5_000_000)) for _ in range(3000)}
    df = spark.createDataFrame(sorted(keys), "file string, pos long").repartition(7)
    got = {(r.file, r.pos): r.n for r in number_by_position(df, "file", "pos", "n", start=5,
                                                            bucket_size=1 << 18).collect()}
    want = {k: i + 5 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_number_in_order_is_the_sorted_rank(spark):
    rng = random.Random(17)
    rows = {(rng.randint(-3, 3), f"p{rng.randint(0, 10_000):05d}") for _ in range(2000)}
    df = spark.createDataFrame(sorted(rows), "g long, path string").repartition(5)
    got = {(r.g, r.path): r.n for r in number_in_order(df, "g", ["path"], "n").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(rows))}
