"""Repairing the turn structure of conversations at least cost.

A well-formed conversation is empty or has an optional system turn, then pairs
of a user and an assistant turn. Turns can be kept, given another role, deleted
or inserted, each at an integer cost, so the cheapest repair is a shortest path
through a lattice: a node is a place between turns and what the repaired
conversation ends with there, an arc is an edit.

The path is found by auction. Nodes have prices; a path grows from its last node
along the cheapest arc while that arc is tight, and otherwise raises the node's
price and shrinks. Converged prices are distances to the end, arcs on cheapest
paths are those that stay tight, and of these the smallest edit letter is taken
at every node.

A long conversation is cut into parts of bounded size. A part is
solved for each way it can be entered and left, and only those small tables of
all its parts meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import written

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: A part's turns: two to this power at most.
PART_BITS = 8
#: What the repaired conversation ends with: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The user or assistant turn that may follow each ending, and the endings' roles.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")
FAR = 1 << 40
#: What it costs to stop at each ending when no turn is left.
STOP = (0, FAR, FAR, 0)

Node = tuple[int, int]


def _arcs(turns: str, at: int, end: int, last: bool) -> list[tuple[str, int, Node]]:
    """``letter, cost, next node`` of every edit at a node, in letter order.

    A turn is two characters: its role's initial, and its fault, which is ``b``
    for blank, ``d`` duplicate, ``t`` truncated or ``-`` none. What is inserted
    after a part's last turn belongs to the next part, if there is one.
    """
    following = NEXT[end]
    insert = ("I", INSERT, (at, following))
    if 2 * at == len(turns):
        return [insert] if last else []
    initial, fault = turns[2 * at:2 * at + 2]
    arcs = [("D", DELETE, (at + 1, end)), insert]
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        if initial == ROLES[following][0]:
            arcs.append(("K", extra, (at + 1, following)))
        elif initial == "s" and end == NOTHING:
            arcs.append(("K", extra, (at + 1, SYSTEM)))
        arcs.append(("R", RELABEL + extra, (at + 1, following)))
    return arcs


def prices(turns: str, leaving: tuple[int, ...] = STOP, last: bool = True) -> np.ndarray:
    """The converged price of every node: what the way from it to the end costs.

    ``leaving`` prices the endings after the last turn. Paths start at the last
    turns first and stop where prices have converged.
    """
    n = len(turns) // 2
    price, settled = np.zeros((n + 1, 4), np.int64), np.zeros((n + 1, 4), bool)
    for at in range(n, -1, -1):
        if at < n:
            # No edit lowers a price below the least one of the endings it can lead to.
            after = price[at + 1]
            price[at] = after.min(), after[1:].min(), after[2:].min(), after[2:].min()
        for end in range(4):
            path: list[Node] = [(at, end)]
            while not settled[path[-1]]:
                node = path[-1]
                options = [(cost + price[to], to) for _, cost, to in _arcs(turns, *node, last)]
                if node[0] == n:
                    options.append((leaving[node[1]], node))
                least, to = min(options)
                if price[node] < least:
                    price[node] = least
                    if len(path) > 1:
                        path.pop()
                elif to == node:
                    break
                else:
                    path.append(to)
            for node in path:
                settled[node] = True
    return price


def trace(turns: str, price: np.ndarray, end: int, leaving: tuple[int, ...] = STOP, last: bool = True) -> tuple[str, int]:
    """Of the cheapest ways from ``end`` the one whose letters come first, and the ending it leads to."""
    edits, node, n = "", (0, end), len(turns) // 2
    while node[0] < n or price[node] != leaving[node[1]]:
        letter, node = next((letter, to) for letter, cost, to in _arcs(turns, *node, last) if price[node] == cost + price[to])
        edits += letter
    return edits, node[1]


def edited(edits: str, end: int, initials: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the repaired part the row it comes from, if any, and its new role, if it gets one."""
    rows, roles, at = [], [], 0
    for letter in edits:
        if letter != "D":
            end = SYSTEM if letter == "K" and initials[at] == "s" else NEXT[end]
            rows.append(None if letter == "I" else at)
            roles.append(None if letter == "K" else ROLES[end])
        at += letter != "I"
    return rows, roles


def _mapped(df: DataFrame, step: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """``df`` with each row replaced by those that ``step`` makes of its values."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for values in batch.itertuples(index=False) for row in step(*values)], columns=names, dtype=object)

    return df.mapInPandas(run, schema)


def _ways_through(conv, part, turns):
    """What it costs to pass a part of a long conversation, for each ending before and after it."""
    columns = [prices(turns, tuple(0 if e == end else FAR for e in range(4)), False)[0] for end in range(4)]
    return [(conv, part, [int(c[e]) for e in range(4) for c in columns])]


def _costs_to_leave(conv, parts):
    """The price of each ending after every part of a long conversation, and whether it is the last part."""
    found, leaving = [], None
    for part in reversed(parts):
        if leaving is None:
            # The last part is left at the conversation's end, after any insertion.
            closing = prices("")[0]
            found.append((conv, part["part"], list(STOP), True))
        else:
            closing = leaving - leaving.min()
            found.append((conv, part["part"], np.minimum(closing, FAR).tolist(), False))
        leaving = (np.array(part["table"], np.int64).reshape(4, 4) + closing).min(axis=1)
    return found


def _traced(conv, part, turns, first, leaving, last):
    """For each ending before a part: its edits, the ending after it and what the way from there to the end costs."""
    leaving = tuple(map(int, leaving))
    price = prices(turns, leaving, last)
    starts = [NOTHING] if first else range(4)
    return [(conv, part, turns, [dict(zip(("edits", "end"), trace(turns, price, s, leaving, last)))
                                 if price[0, s] < FAR else {"edits": "", "end": s} for s in starts])]


def _chained(conv, parts):
    """The edits of every part, each entered as the one before it is left, and what the part held and cost."""
    found, end, before = [], NOTHING, ""
    for part in parts:
        way, turns = part["ways"][end], part["turns"]
        edits, initials, faults = way["edits"], turns[::2], turns[1::2]
        rows, roles = edited(edits, end, initials)
        cut_off = sum(f == "t" and e != "D" for f, e in zip(faults, edits.replace("I", "")))
        cost = DELETE * edits.count("D") + INSERT * edits.count("I") + RELABEL * edits.count("R") + CUT_OFF * cut_off
        seen = before + initials
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(seen, seen[1:]))
        found.append((conv, part["part"], faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits, rows, roles))
        end, before = way["end"], seen[-1:]
    return found


def ordered(turns: DataFrame, conv_col: str = "conv_id", order: list[Column | str] = ("turn",),
            part_bits: int = PART_BITS) -> DataFrame:
    """``turns`` in order, written: ``_at`` numbers them upwards within a conversation, ``_part`` cuts long ones.

    Rows are dealt by ranges of conversation and order, so that many tasks share a
    long conversation. Turns without a number come first if ``order`` is the number,
    rows without a conversation make one together, and other columns stay.
    """
    by = [F.col(conv_col), *order]
    return written(turns.repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("_at", F.monotonically_increasing_id())
                   .withColumn("_part", F.shiftright("_at", part_bits)), "turns")


def faults(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``_at``, ``_part`` and ``code`` of every ordered turn: its role's initial and its first fault."""
    text, same = F.coalesce("text", F.lit("")), F.md5(F.to_json(F.struct("role", "text")))
    own = F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "b").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-")
    first = turns.groupBy(conv_col, same.alias("_same")).agg(F.min("_at").alias("_at")).select("_at", F.lit(True).alias("_first"))
    initial = F.rpad(F.substring(F.coalesce("role", F.lit(" ")), 1, 1), 1, " ")
    rows = turns.select(conv_col, "_at", "_part", initial.alias("_initial"), own.alias("_own")).join(first, "_at", "left")
    fault = F.when((F.col("_own") == "b") | F.col("_first"), F.col("_own")).otherwise("d")
    return rows.select(conv_col, "_at", "_part", F.concat("_initial", fault).alias("code"))


def repairs(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The cheapest edits of every part of all conversations in ``turns``, as ``ordered`` gives them.

    Returns the conversation, ``part``, how many of its turns are ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (may not follow the turn before),
    the ``cost`` and letters of its ``edits`` (``D``elete, ``I``nsert, ``K``eep and
    ``R``elabel) and, for each turn of the repaired part, ``rows`` (its place among
    the part's turns) and ``roles`` (null where the role stays). Of equally cheap
    repairs, the one whose letters come first is taken.

    A null role is a role that nothing may follow, a null text is blank. Roles count
    by their initial. Repeated rows are duplicates, an empty table gives an empty one.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    listed = F.sort_array(F.collect_list(F.struct("_at", "code")))
    parts = written(faults(turns, conv_col).groupBy(F.col(conv_col).alias("conv"), F.col("_part").alias("part"))
                    .agg(F.array_join(listed["code"], "").alias("turns")), "parts")

    def together(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", *columns))).alias("parts"))

    ends = parts.groupBy("conv").agg(F.min("part").alias("_first"), F.max("part").alias("_last"))
    parts = parts.join(ends, "conv")
    long = parts.filter("_first < _last").select("conv", "part", "turns")
    tables = _mapped(long, _ways_through, f"conv {kind}, part long, table array<long>")
    leaving = _mapped(together(tables, "table"), _costs_to_leave, f"conv {kind}, part long, leaving array<long>, last boolean")
    stop = F.array(*map(F.lit, STOP)).cast("array<long>")
    known = parts.join(leaving, ["conv", "part"], "left").select(
        "conv", "part", "turns", (F.col("part") == F.col("_first")).alias("first"),
        F.coalesce("leaving", stop).alias("leaving"), F.coalesce("last", F.lit(True)).alias("last"))
    traced = _mapped(known, _traced, f"conv {kind}, part long, turns string, ways array<struct<edits:string,end:int>>")
    chained = _mapped(together(traced, "turns", "ways"), _chained,
                      f"conv {kind}, part long, blank long, duplicate long, truncated long, illegal long, cost long, "
                      "edits string, rows array<int>, roles array<string>")
    return written(chained.withColumnRenamed("conv", conv_col), "repairs")


def summaries(edits: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation how many turns have each fault or follow one they may not, the ``cost`` and the ``audit`` of all edits."""
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    audit = F.sort_array(F.collect_list(F.struct("part", "edits")))["edits"]
    return edits.groupBy(conv_col).agg(*(F.sum(c).alias(c) for c in counts), F.array_join(audit, "").alias("audit"))


def gaps(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Per conversation how many turn numbers between its first and last are missing."""
    missing = F.max(turn_col) - F.min(turn_col) + 1 - F.count_distinct(turn_col)
    return turns.groupBy(conv_col).agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))


def repaired(turns: DataFrame, edits: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: each part's ``turns``, a list of ``role`` and ``text``."""
    listed = F.sort_array(F.collect_list(F.struct("_at", "role", "text")))
    lines = turns.groupBy(conv_col, F.col("_part").alias("part")).agg(listed.alias("_lines"))

    def turn(row: Column, k: Column) -> Column:
        line = F.get("_lines", row)
        return F.struct(F.coalesce(F.get("roles", k), line["role"]).alias("role"), F.coalesce(line["text"], F.lit("")).alias("text"))

    return lines.join(edits.select(conv_col, "part", "rows", "roles"), [conv_col, "part"]).select(
        conv_col, "part", F.transform("rows", turn).alias("turns"))


def digests(parts: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``sha256`` of each whole repaired conversation: its turns as ``role:text``, joined by newlines.

    A conversation's parts are read in order and hashed one after the other, so
    none is held as a whole.
    """
    kind = parts.schema[conv_col].dataType.simpleString()
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = (parts.select(F.col(conv_col).alias("conv"), "part", F.when(F.size("turns") > 0, text).alias("text"))
            .repartition("conv").sortWithinPartitions("conv", "part"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state, begun = None, None, False
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if state is None or row.conv != conv:
                    if state is not None:
                        done.append((conv, state.hexdigest()))
                    conv, state, begun = row.conv, hashlib.sha256(), False
                if row.text is not None:
                    state.update(("\n" * begun + row.text).encode())
                    begun = True
            yield pd.DataFrame(done, columns=["conv", "sha256"])
        if state is not None:
            yield pd.DataFrame([(conv, state.hexdigest())], columns=["conv", "sha256"])

    return rows.mapInPandas(run, f"conv {kind}, sha256 string").withColumnRenamed("conv", conv_col)
