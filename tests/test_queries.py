"""Listings, filters, joins, captures, sinks and sketches on small hand-made tables."""

import json
import warnings
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from logweave.operators import aggregates, approx, files, joins, listings
from logweave.plans import sinks
from logweave.schema import EVENTS
from logweave.sources.syslog import syslog_scan
from logweave.sources.tables import read_table


def ts(text):
    return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)


def event(f, n, t, level="INFO", logger="a.B", msg="m", stack=None, tid=1, tags=(), ignored=False):
    return (f, n, n, ts(t) if t else None, t or "x", "1", level, logger, None, msg, stack, tid, list(tags), ignored)


# Made-up stored events for the test, with ties, ignored rows and a null time.
EVENT_ROWS = [
    event("/l/a.log", 1, "2026-05-18T03:00:00+00:00", "SEVERE", "x.SSHLauncher", tags=["ssh", "ssh"]),
    event("/l/a.log", 2, "2026-05-18T04:00:00+00:00", "INFO", "x.Context\\Handler", ignored=True, tid=2),
    event("/l/a.log", 3, None, "ERROR", "x.Run", stack="", tid=None, tags=["ssh-failure"]),
    event("/l/b.log", 1, "2026-05-18T05:00:00+00:00", "Error", "y.Ssh_Launcher", tags=["ünï"], tid=1),
    event("/l/b.log", 1, "2026-05-18T05:00:00+00:00", "Error", "y.Ssh_Launcher", tags=["ünï"], tid=1),
    event("/l/c.log", 7, "2026-05-18T06:00:00+00:00", "FATAL", "z.Q", tid=3, ignored=True),
]


@pytest.fixture(scope="module")
def ev(spark):
    return spark.createDataFrame(EVENT_ROWS, EVENTS)


def keys(df):
    return [(r.source_file, r.line_start) for r in df.collect()]


def test_scope_values_are_literals(ev):
    assert keys(listings.active_events(ev, "x' OR '1'='1")) == []
    assert keys(listings.active_events(ev, [])) == []
    assert sorted(keys(listings.active_events(ev, ["/l/a.log"]))) == [("/l/a.log", 1), ("/l/a.log", 3)]


def test_listing_filters(ev):
    assert keys(listings.fatal_events(ev)) == [("/l/a.log", 1), ("/l/a.log", 3)]
    assert keys(listings.stack_traces(ev)) == [("/l/a.log", 3)]
    assert keys(listings.by_level(ev, "error")) == [("/l/a.log", 3)]
    assert keys(listings.by_logger(ev, "ssh_launcher")) == [("/l/b.log", 1), ("/l/b.log", 1)]
    assert keys(listings.by_logger(ev, "ssh%er")) == [("/l/a.log", 1), ("/l/b.log", 1), ("/l/b.log", 1)]
    assert keys(listings.by_tag(ev, "ssh")) == [("/l/a.log", 1)]
    assert keys(listings.by_tag(ev, "ünï")) == [("/l/b.log", 1), ("/l/b.log", 1)]
    assert keys(listings.event_listing(ev))[-1] == ("/l/a.log", 3)


def test_backslash_in_logger_pattern_is_literal(spark):
    rows = [event("/f", 1, "2026-05-18T03:00:00+00:00", logger="x.Context\\Handler")]
    df = spark.createDataFrame(rows, EVENTS)
    assert keys(listings.by_logger(df, "t\\h")) == [("/f", 1)]
    assert keys(listings.by_logger(df, "t\\x")) == []


def test_time_filter_bounds_rules(ev):
    latest = datetime(2026, 5, 18, 6, 0, tzinfo=timezone.utc)
    earliest = datetime(2026, 5, 18, 3, 0, tzinfo=timezone.utc)
    assert listings.time_bounds(ev) == (latest - timedelta(hours=12), latest)
    assert listings.time_bounds(ev, hours=1.5) == (latest - timedelta(hours=1.5), latest)
    hi = "2026-05-18 05:00:00.000+0000"
    assert listings.time_bounds(ev, hi=hi) == (earliest, datetime(2026, 5, 18, 5, tzinfo=timezone.utc))
    assert listings.time_bounds(ev, lo="2026-05-18T04:00:00", hi=hi)[0] == datetime(2026, 5, 18, 4,
                                                                                    tzinfo=timezone.utc)
    # The window is anchored on the latest event even though it is ignored.
    assert keys(listings.time_filter(ev, hours=1.0)) == [("/l/b.log", 1), ("/l/b.log", 1)]
    assert keys(listings.time_filter(ev, hours=0.5)) == []
    row = listings.time_filter_bounds(ev, hours=3.0).first()
    assert row.events == 3 and row.hi_bound == ts("2026-05-18T06:00:00+00:00")
    empty = listings.time_filter_bounds(ev, scope=[]).first()
    assert (empty.lo_bound, empty.hi_bound, empty.events) == (None, None, 0)


def test_in_window_is_closed_and_includes_ignored(ev):
    got = keys(listings.in_window(ev, "2026-05-18 04:00:00.000+0000", timedelta(hours=1), timedelta(hours=1)))
    assert got == [("/l/a.log", 1), ("/l/a.log", 2), ("/l/b.log", 1), ("/l/b.log", 1)]
    with pytest.raises(ValueError):
        listings.in_window(ev, "not a time", timedelta(0), timedelta(0))


def test_tag_summary_and_comparison(spark, ev):
    got = [(r["kind"], r["tag"], r["count"]) for r in aggregates.tag_summary(ev).collect()]
    assert got == [("ignored", None, 2), ("tag", "ssh", 2), ("tag", "ünï", 2), ("tag", "ssh-failure", 1)]
    templates = spark.createDataFrame([(1, "T1", ts("2026-01-01T00:00:00+00:00"))], "template_id long, "
                                      "template string, updated_at timestamp")
    cmp = [tuple(r) for r in joins.file_comparison(ev, templates, "/l/a.log", "/l/a.log").collect()]
    assert cmp == [("shared", 1, "T1", 1, 1, 0)]
    cmp = [tuple(r) for r in joins.file_comparison(ev, templates, "/l/a.log", "/l/b.log").collect()]
    assert cmp == [("shared", 1, "T1", 1, 2, 1)]


SYSLOG = [
    ("/h", 1, "2026-05-18T03:40:01.123456+00:00 node1 sshd[811]: Accepted key"),
    ("/h", 2, "2026-05-18T03:40:02.5+02:00 node1 kernel: [1.0] no pid"),
    ("/h", 3, "2026-05-18T03:40:03.000001-01:30 node1 app[]: empty pid [x]: tail"),
    ("/h", 4, "2026-05-18T03:40:04.1Z node1 sshd[1]: zulu"),
    ("/h", 5, "2026-05-18T03:40:05+00:00 node1 sshd[1]: no fraction"),
    ("/h", 6, "2026-02-30T03:40:06.1+00:00 node1 sshd[1]: no such day"),
    ("/h", 7, "2026-05-18T03:40:07.1234567+00:00 a b[12]: c [3]: d"),
    ("/h", 8, "Jun  5 10:00:00 node1 sshd[1]: old style"),
    ("/h", 9, "2026-05-18T03:40:09.1+00:00 node1 sshd[ab]: letters"),
]


def test_syslog_scan(spark):
    df = spark.createDataFrame(SYSLOG, "source_file string, line_no long, line string")
    got = {r.line_no: (r.timestamp, r.system, r.message) for r in syslog_scan(df).collect()}
    assert set(got) == {1, 3, 7}
    assert got[1] == (datetime(2026, 5, 18, 3, 40, 1, 123456), "node1 sshd[811]", "Accepted key")
    assert got[3] == (datetime(2026, 5, 18, 5, 10, 3, 1), "node1 app[]", "empty pid [x]: tail")
    assert got[7] == (datetime(2026, 5, 18, 3, 40, 7, 123456), "a b[12]: c [3]", "d")


def test_range_join_equals_all_pairs(spark, tiny_root):
    events = read_table(spark, tiny_root, "log_events")
    sys_rows = syslog_scan(read_table(spark, tiny_root, "syslog_lines"))
    for d in (0.0, -1.0, 1.5, 600.0, 86400.0):
        got = sorted(tuple(r) for r in joins.fatal_syslog_correlate(events, sys_rows, d).collect())
        anchors = joins.fatal_anchors(events).collect()
        lines = sys_rows.select("source_file", "line_no", F.unix_micros("timestamp").alias("us")).collect()
        want = []
        for a in anchors:
            au = int((a.timestamp - datetime(1970, 1, 1)).total_seconds() * 1e6 + 0.5)
            for s in lines:
                if abs(s.us - au) < round(d * 1e6):
                    want.append((a.source_file, a.line_start, s.source_file, s.line_no, (s.us - au) / 1e6))
        assert got == sorted(want)


def test_syslog_near_is_strict(spark):
    df = syslog_scan(spark.createDataFrame(SYSLOG[:1], "source_file string, line_no long, line string"))
    anchor = "2026-05-18T03:40:00.123456+00:00"
    assert joins.syslog_near(df, anchor, 1.0).count() == 0
    assert joins.syslog_near(df, anchor, 1.000001).first().delay == 1.0
    assert joins.syslog_near(df, anchor, 0).count() == 0


def snap(log, minute, body, rotated=False):
    return (log, datetime(2026, 3, 1, 0, minute), rotated, body)


def test_duplicate_files(spark):
    rows = [(f, n, line) for f in ("/a", "/b", "/c") for n, line in ((1, "x"), (2, "y\r"))]
    rows += [("/d", 1, "x"), ("/d", 2, "y"), ("/e", 1, "x")]
    got = sorted(tuple(r) for r in files.duplicate_log_files(
        spark.createDataFrame(rows, "source_file string, line_no long, line string")).collect())
    assert got == [("/a", "/a", 2, 3), ("/b", "/a", 2, 3), ("/c", "/a", 2, 3)]


def test_approx_within_bounds(spark, odd_root):
    events = read_table(spark, odd_root, "log_events")
    active = events.where(~F.col("ignored") & F.col("template_id").isNotNull())
    n = active.count()
    exact = {r[0]: r[1] for r in active.groupBy("template_id").count().collect()}
    got = {r.template_id: r.approx_count for r in approx.approx_top_templates(events, 5, counters=3).collect()}
    nth = sorted(exact.values(), reverse=True)[min(4, len(exact) - 1)]
    assert all(abs(got[t] - exact[t]) <= n / 4 for t in got)
    assert all(t in got for t, c in exact.items() if c > nth + n / 2)
    files_exact = {r[0]: r[1] for r in active.groupBy("template_id").agg(F.count_distinct("source_file"))
                   .collect()}
    files_got = {r[0]: r[1] for r in approx.approx_template_file_counts(events).collect()}
    assert files_got.keys() == files_exact.keys()
    assert all(abs(files_got[t] - v) <= max(1, 0.05 * v) for t, v in files_exact.items())


def test_sinks_render_exact_text(spark, ev, tmp_path):
    templates = spark.createDataFrame([(1, "T1", ts("2026-01-01T00:00:00+00:00"))],
                                      "template_id long, template string, updated_at timestamp")
    out = str(tmp_path / "json")
    rows = [json.loads(r.json) for r in sinks.events_json(ev, templates, out).collect()]
    assert list(rows[0]) == sinks.JSON_KEYS
    first = next(r for r in rows if r["line_start"] == 1 and r["source_file"] == "/l/a.log")
    assert first["timestamp"] == "2026-05-18T03:00:00.000000+00:00" and first["method"] is None
    assert first["template"] == "T1" and first["tags"] == ["ssh", "ssh"]
    assert spark.read.text(out).count() == len(EVENT_ROWS)
    assert any('"ünï"' in r.json for r in sinks.events_json(ev, templates).collect())
    fatal = [r.text for r in sinks.fatal_report(ev, str(tmp_path / "fatal")).orderBy("line_no").collect()]
    assert fatal == ["  line 1 at 2026-05-18 03:00:00.000000+00:00 ,SEVERE: m", "  line 3 at None ,ERROR: m"]
    assert [r.value for r in spark.read.text(str(tmp_path / "fatal")).collect()] == fatal
    top = [r.text for r in sinks.top_templates_report(ev, templates, 5).orderBy("line_no").collect()]
    assert top == ["  [#1: 1] x3  T1"]
    df = syslog_scan(spark.createDataFrame(SYSLOG, "source_file string, line_no long, line string"))
    rep = [r.text for r in sinks.syslog_report(df, "2026-05-18T03:40:01.123446+00:00", 3.0).orderBy("line_no")
           .collect()]
    assert rep == ["[delay: 1e-05] " + SYSLOG[0][2]]


def test_report_times_ignore_the_session_time_zone(spark):
    # 2026-11-01 08:30 UTC is 01:30 on the Pacific clock's repeated hour.
    rows = [event("/f", 1, "2026-11-01T08:30:00.000001+00:00", "SEVERE"),
            event("/f", 2, "1969-12-31T23:59:59.5+00:00", "FATAL")]
    df = spark.createDataFrame(rows, EVENTS)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.text for r in sinks.fatal_report(df).orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["  line 1 at 2026-11-01 08:30:00.000001+00:00 ,SEVERE: m",
                   "  line 2 at 1969-12-31 23:59:59.500000+00:00 ,FATAL: m"]
