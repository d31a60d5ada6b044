"""Parsing raw lines into events: grammar, cleanup, assembly, partition independence."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logweave.operators.events import HEADER_PATTERN, clean_lines, header_extract, parse_events, parse_rejects
from logweave.sources.tables import read_table

T = "2026-05-18 03:20:00.123+0000"

# Made-up log lines for the test: preamble, CRLF, BOM, blank continuations,
# header-like lines that are not headers, an impossible date.
ROWS = [
    ("/a.log", 1, "\ufeff" + T + " [id=1]\tINFO\tx.Boot#run: started"),
    ("/a.log", 2, "  \t "),
    ("/a.log", 3, "java.lang.IllegalStateException: bad\r"),
    ("/a.log", 4, "\tat x.Boot.run(Boot.java:1)"),
    ("/a.log", 5, ""),
    ("/a.log", 6, "2026-02-30 10:00:00.000+0100 [id=2]\tSEVERE\tx.Run: impossible date"),
    ("/a.log", 7, "2026-05-18 03:20:00 [id=3]\tINFO\tx.Run#go: no fraction"),
    ("/a.log", 8, T + " [id=4]\tINFO\tx.Run#lambda$run$0: dollar method"),
    ("/a.log", 9, T + " [id=5]\tWARNING\tx.Run$Inner#go:"),
    ("/a.log", 10, "2026-05-18 03:20:60.000+0000 [id=7]\tINFO\tx.Run: leap second"),
    ("/a.log", 11, "2026-05-18 24:00:00.000+0000 [id=8]\tINFO\tx.Run: hour 24"),
    ("/b.log", 1, "preamble line"),
    ("/b.log", 2, "2026-05-18 05:00:00.500-0230 [id=6]\tERROR\tb.C#m:  spaced message  \r"),
    ("/c.log", 1, "no header at all"),
]

@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(ROWS, "source_file string, line_no long, line string")


def test_events_of_every_edge_case(lines):
    got = {(r.source_file, r.line_start, r.line_end, r.level, r.logger, r.method, r.message) for r in parse_events(lines).collect()}
    assert got == {
        ("/a.log", 1, 5, "INFO", "x.Boot", "run", "started"), ("/a.log", 6, 8, "SEVERE", "x.Run", None, "impossible date"),
        ("/a.log", 9, 9, "WARNING", "x.Run$Inner", "go", ""), ("/a.log", 10, 10, "INFO", "x.Run", None, "leap second"),
        ("/a.log", 11, 11, "INFO", "x.Run", None, "hour 24"), ("/b.log", 2, 2, "ERROR", "b.C", "m", "spaced message")}


def test_specific_fields(lines):
    ev = {(r.source_file, r.line_start): r for r in parse_events(lines).collect()}
    first = ev[("/a.log", 1)]
    assert first.line_end == 5 and first.method == "run"
    assert first.stack_trace == "java.lang.IllegalStateException: bad\n\tat x.Boot.run(Boot.java:1)"
    assert ev[("/a.log", 6)].timestamp is None
    assert ("/a.log", 7) not in ev and ("/a.log", 8) not in ev
    assert ev[("/a.log", 6)].line_end == 8
    assert ev[("/a.log", 9)].message == "" and ev[("/a.log", 9)].logger == "x.Run$Inner"
    b = ev[("/b.log", 2)]
    assert b.message == "spaced message"
    assert b.timestamp == datetime(2026, 5, 18, 7, 30, 0, 500000)
    assert not any(k[0] == "/c.log" for k in ev)


def test_rejects(lines):
    got = {(r.source_file, r.line_no, r.reason) for r in parse_rejects(lines).collect()}
    assert got == {("/a.log", 6, "bad_time"), ("/a.log", 10, "bad_time"), ("/a.log", 11, "bad_time"),
                   ("/b.log", 1, "preamble"), ("/c.log", 1, "preamble")}


def test_header_extract_only_headers(lines):
    got = {(r.source_file, r.line_no) for r in header_extract(lines).collect()}
    assert got == {("/a.log", 1), ("/a.log", 6), ("/a.log", 9), ("/a.log", 10), ("/a.log", 11), ("/b.log", 2)}


@pytest.mark.parametrize("chunk", [1, 2, 3, 7, 1 << 16])
def test_same_events_for_any_chunking(spark, tiny_root, chunk):
    lines = read_table(spark, tiny_root, "log_lines")
    base = parse_events(lines)
    other = parse_events(lines.repartition(5), chunk_lines=chunk)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_events_give_back_each_file_from_its_first_header_on(spark, odd_root):
    table = read_table(spark, odd_root, "log_lines")
    texts, first = {}, {r.source_file: r.n for r in header_extract(table).groupBy("source_file").agg(F.min("line_no").alias("n")).collect()}
    for r in clean_lines(table).orderBy("line_no").collect():
        if r.line_no >= first.get(r.source_file, r.line_no + 1):
            texts.setdefault(r.source_file, []).append(r.line)
    found, ends = {}, {}
    for r in parse_events(table, chunk_lines=50).orderBy("source_file", "line_start").collect():
        assert r.line_start == ends.get(r.source_file, first[r.source_file] - 1) + 1
        ends[r.source_file] = r.line_end
        found.setdefault(r.source_file, []).extend(r.raw.split("\n"))
        kept = [x for x in r.raw.split("\n")[1:] if x.strip()]
        assert r.stack_trace == ("\n".join(kept) if kept else None)
    assert found == texts


def test_lines_are_scanned_and_shuffled_once(spark, tiny_root):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    try:
        for name in names:
            spark.conf.set(name, "-1")
        events = parse_events(read_table(spark, tiny_root, "log_lines"), chunk_lines=100)
        assert events.collect()
        plan = events._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for name in names:
            spark.conf.unset(name)
    assert plan.count("FileScan") == 1
    assert sum("REPARTITION_BY_COL" in x and "ReusedExchange" not in x for x in plan.splitlines()) == 1


def test_no_leak_between_files(spark):
    rows = [("/x", 1, T + " [id=1]\tINFO\tl: a"), ("/y", 1, "continuation of nothing"),
            ("/y", 2, T + " [id=1]\tINFO\tl: b"), ("/x", 2, "tail of x")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {(r.source_file, r.line_start, r.line_end) for r in parse_events(df, chunk_lines=1).collect()}
    assert got == {("/x", 1, 2), ("/y", 2, 2)}
    assert parse_events(df).where(F.col("source_file") == "/y").first().stack_trace is None


def test_header_pattern_is_a_parameter(spark):
    # A made-up grammar that also accepts '$' in the method name.
    pattern = HEADER_PATTERN.replace(r"(?:#(\w+))?", r"(?:#([\w$]+))?")
    rows = [("/f", 1, T + " [id=1]\tINFO\tx.Run#lambda$run$0: kept"), ("/f", 2, "tail")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    assert parse_events(df).count() == 0
    got = parse_events(df, pattern=pattern).first()
    assert (got.method, got.message, got.line_end) == ("lambda$run$0", "kept", 2)


def test_rejects_from_events_equal_parse_rejects(spark, odd_root, lines):
    from logweave.operators.events import rejects_from_events
    for df in (lines, read_table(spark, odd_root, "log_lines")):
        want = parse_rejects(df)
        got = rejects_from_events(df, parse_events(df))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
