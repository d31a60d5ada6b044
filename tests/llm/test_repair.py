"""Cheapest repairs against a search over all edit sequences, on made-up chat turns."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm import repair


def searched(rows):
    """The first of all edit sequences by cost and letters that gives a well-formed conversation."""
    seen, faults = set(), []
    for role, text in rows:
        solid = re.sub("[ \t-\r]", "", text or "")
        faults.append("b" if not solid else "d" if (role, text) in seen else "" if solid[-1] in ".!?" else "t")
        seen.add((role, text))
    heap = [(0, "", 0, ())]
    while True:
        cost, edits, at, out = heapq.heappop(heap)
        roles = "".join(r[0] for r, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(), faults
        options = [("I", 3, at, (r, "")) for r in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            options.append(("D", 4, at + 1, None))
            if faults[at] not in ("b", "d"):
                extra = 3 * (faults[at] == "t")
                options += [("K", extra, at + 1, (role or " ", text))]
                options += [("R", 3 + extra, at + 1, (r, text)) for r in ("user", "assistant")]
        for letter, more, to, turn in options:
            found = out + (turn,) if turn else out
            if re.fullmatch("s?(ua)*u?", "".join(r[0] for r, _ in found)):
                heapq.heappush(heap, (cost + more, edits + letter, to, found))


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "why", "well \n", "", None, " \t", "So? "]
    return {c: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(texts) or rng.choice(texts))
                for _ in range(rng.randrange(1, 7))] for c in range(150)}


@pytest.mark.parametrize("part_bits", [8, 1, 0])
def test_repairs_equal_a_full_search(spark, chats, part_bits):
    rows = [(c, k, *turn, "x") for c, turns in chats.items() for k, turn in enumerate(turns)]
    given = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, part string").drop("part")
    turns = repair.ordered(given, part_bits=part_bits)
    edits = repair.repairs(turns)
    hashes = {r.conv_id: r.sha256 for r in repair.digests(repair.repaired(turns, edits)).collect()}
    found = repair.summaries(edits).collect()
    assert len(found) == len(chats)
    for r in found:
        cost, audit, digest, faults = searched(chats[r.conv_id])
        assert (r.cost, r.audit, hashes[r.conv_id]) == (cost, audit, digest)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, "bdt"))


def test_a_long_conversation_is_repaired_in_parts(spark):
    turns = spark.range(5000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                     F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                     F.concat(F.col("id").cast("string"), F.lit(".")).alias("text")).filter("turn != 2500")
    ordered = repair.ordered(turns)
    edits = repair.repairs(ordered)
    assert edits.count() > 10
    found = repair.summaries(edits).first()
    assert (found.cost, found.illegal) == (3, 1) and found.audit == "K" * 2500 + "I" + "K" * 2499
    assert repair.gaps(ordered).first().gaps == 1


def test_no_turns_give_no_repairs(spark):
    turns = repair.ordered(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert repair.summaries(repair.repairs(turns)).isEmpty()
