"""Questions about nearby times on made-up events that sit on the edges of windows and slots."""

from datetime import datetime, timedelta

import pytest

from logweave.operators import incidents

START = datetime(2026, 3, 1)


def at(seconds):
    return START + timedelta(seconds=seconds)


def events(spark, rows):
    """Rows of seconds, template and level, all in one log."""
    return spark.createDataFrame([(f"/srv/agents/n1/{f}.log", i, at(t), k, level, False) for i, (f, t, k, level) in enumerate(rows, 1)],
                                 "source_file string, line_start long, timestamp timestamp, template_id long, level string, ignored boolean")


def test_precursors_lie_within_the_window_and_count_once(spark):
    rows = [("a", 0, 1, "INFO"), ("a", 5, 1, "INFO"), ("a", 10, 2, "ERROR"), ("a", 15, 2, "ERROR"), ("a", 15.000001, 2, "ERROR"),
            ("a", 15.000001, 1, "INFO"), ("b", 12, 1, "INFO")]
    found = {(r.template_id, r.precursor_id): (r.fatal_events, r.preceded, round(r.base_share, 6))
             for r in incidents.failure_precursors(events(spark, rows), 10).collect()}
    assert found == {(2, 1): (3, 2, round(3 / 7, 6)), (2, 2): (3, 2, round(3 / 7, 6))}


def test_incidents_and_gaps_break_just_beyond_the_threshold(spark):
    rows = [("a", 0, 1, "ERROR"), ("b", 600, 1, "FATAL"), ("a", 1200.000001, 1, "ERROR"), ("a", 1300, 1, "INFO")]
    syslog = spark.createDataFrame([("/srv/hosts/n1/syslog", i, f"{at(t).isoformat()}.000000+00:00 n1 x[1]: m") for i, t in
                                    enumerate([-61, -60, 0, 0, 660, 661, 1261])], "source_file string, line_no long, line string")
    found = incidents.host_incidents(events(spark, rows), syslog).orderBy("started_at").collect()
    assert [(r.host, r.events, r.files, r.first_line_start, r.syslog_lines) for r in found] == [("n1", 2, 2, 1, 4), ("n1", 1, 1, 3, 0)]
    gaps = incidents.file_gaps(events(spark, rows), 1200).collect()
    assert [(r.gap_seconds, r.line_before, r.line_after) for r in gaps] == [(1200.000001, 1, 3)]


def test_alerts_count_repeated_failures_on_all_hosts(spark):
    # Made-up sign-ins.
    def line(host, seconds, message):
        return (host, seconds, f"{at(seconds).isoformat()}.000000+00:00 {host} sshd[7]: {message}")

    failed = "Failed password for invalid user a from b from 10.0.0.1 port 1 ssh2"
    rows = [line("h1", 0, failed), line("h2", 1, f"message repeated 3 times: [ {failed}]"), line("h1", 500, failed),
            line("h3", 600, "Accepted password for x from 10.0.0.1 port 9 ssh2"),
            line("h3", 601, "Accepted password for  from 10.0.0.1 port 9 ssh2"),
            line("h3", 602, "Accepted password for y from 10.0.0.2 port 9 ssh2")]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    found = incidents.security_alerts(lines, least_failures=4).orderBy("line_no").collect()
    assert [(r.line_no, r.user_name, r.failures, r.hosts) for r in found] == [(600, "x", 5, 2), (601, "", 4, 2)]


def test_a_span_of_no_time_is_refused(spark):
    with pytest.raises(ValueError):
        incidents.file_gaps(events(spark, [("a", 0, 1, "INFO")]), 0)
