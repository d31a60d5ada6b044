"""Uniformly shuffled shards of exactly equal size.

A random permutation of all rows is drawn in three steps that never sort them
as a whole. How many rows each input block sends to each shard is drawn first,
with exactly the odds that a full shuffle would give (a matrix with
hypergeometric entries whose row and column sums are the block and shard
sizes). Each block then deals its rows, in random order, to the shards, and
each shard puts what it receives in random order again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders, about; the blocks are hash ranges of the keys, 2,048 at most.
BLOCK_ROWS = 200_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without return, are among the ``good`` ones.

    Inversion over the values around the mode; what lies more than 12 standard
    deviations away is less likely than the rounding of a double. Any population size works.
    """
    low, high, total = max(0, drawn - bad), min(drawn, good), good + bad
    if low == high:
        return low
    mode = (drawn + 1) * (good + 1) // (total + 2)
    spread = int(12 * (drawn * (good / total) * (bad / total)) ** 0.5) + 12
    low, high = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    odds = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(odds, rng.random() * odds[-1], "right"))


def communication_matrix(block_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard, as in a uniform shuffle of all rows."""
    rng, room, matrix = np.random.default_rng(seed), list(shard_sizes), []
    for size in block_sizes:
        row, rest = [], sum(room)
        for free in room:
            rest -= free
            row.append(hypergeometric(rng, free, rest, size))
            size -= row[-1]
        room = [free - sent for free, sent in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffled_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there, gapless from 0.

    Shard sizes differ by one row at most, whatever the sizes, keys and values
    of the rows. ``keys`` order the rows before the shuffle and should tell them
    apart; the same rows, keys and seed give the same shards. Nulls in keys and
    repeated rows are allowed: each copy takes a place of its own. An empty table
    gives an empty one. Columns of ``df`` named ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    total = df.count()
    blocks = min(2048, max(64, total // BLOCK_ROWS))
    random = {k: F.xxhash64(F.lit(f"{seed} {k}"), *keys) for k in ("block", "deal", "mix")}
    dealt = df.withColumn("_block", F.pmod(random["block"], F.lit(blocks)).cast("int"))
    sizes = {r["_block"]: r["count"] for r in dealt.groupBy("_block").count().collect()}  # one row a block
    each = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], each, seed)
    ends = json.dumps([{"_block": b, "_ends": np.cumsum(row).tolist()} for b, row in enumerate(matrix)])
    table = df.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(ends), "array<struct<_block: int, _ends: array<bigint>>>")))

    place = F.row_number().over(Window.partitionBy("_block").orderBy(random["deal"], *keys))
    sent = (dealt.withColumn("_place", place).join(F.broadcast(table), "_block")
            .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
            .withColumn("_cell", F.pmod(random["mix"], F.lit(-(-blocks // shards) * 2)).cast("int"))
            .drop("_block", "_ends", "_place"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sent.groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    order = Window.partitionBy("shard", "_cell").orderBy(random["mix"], *keys)
    return (sent.withColumn("_order", F.row_number().over(order)).join(F.broadcast(starts), ["shard", "_cell"])
            .withColumn("slot", F.col("_start") + F.col("_order") - 1)
            .select(*df.columns, "shard", "slot"))
