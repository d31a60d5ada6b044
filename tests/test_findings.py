"""Findings, issue ranking, ad-hoc SQL and independence from the partition count."""

from datetime import datetime, timedelta

import pytest

from logweave.operators.anomalies import detect_anomalies, prioritize_issues
from logweave.plans import jobs
from logweave.plans.sql import run_sql
from logweave.schema import EVENTS
from tests.compare import sort_key, spark_rows


def made_up_events(spark):
    """Made-up events: template 1 steady, then a burst; template 2 appears only at the end."""
    start = datetime(2026, 5, 1)
    rows, n = [], 0
    for hour in range(48):
        count = 40 if hour == 30 else 2
        for i in range(count):
            n += 1
            rows.append(("/f.log", n, n, start + timedelta(hours=hour, seconds=i), "t", "1", "INFO", "a.B", None,
                         "m", None, 1, [], False))
    for i in range(3):
        n += 1
        rows.append(("/g.log", n, n, start + timedelta(hours=47, minutes=i), "t", "1", "SEVERE", "c.D", None,
                     "boom", None, 2, [], False))
    return spark.createDataFrame(rows, EVENTS)


def test_bursts_and_new_templates_are_flagged(spark):
    events = made_up_events(spark)
    syslog = spark.createDataFrame([], "source_file string, line_no long, timestamp timestamp, system string, "
                                       "message string, line string")
    found = detect_anomalies(events, syslog).collect()
    bursts = [(r.subject, r.window_start) for r in found if r.kind == "template_burst"]
    assert bursts == [("1", datetime(2026, 5, 2, 6))]
    assert [r.subject for r in found if r.kind == "new_template"] == ["2"]


@pytest.mark.parametrize("active_hours", [1, 3, 10])
def test_a_burst_is_found_however_few_hours_are_active(spark, active_hours):
    # Made-up counts: one event in every other active hour, then 500 in one.
    start = datetime(2026, 5, 1)
    hours = [h for h in range(active_hours - 1)] + [40] * 500
    rows = [("/f.log", n, n, start + timedelta(hours=h), "t", "1", "INFO", "a.B", None, "m", None, 1, [], False)
            for n, h in enumerate(hours)]
    rows += [("/f.log", 900 + h, 1, start + timedelta(hours=h), "t", "1", "INFO", "a.B", None, "m", None, 2, [], False)
             for h in range(48)]
    syslog = spark.createDataFrame([], "source_file string, timestamp timestamp")
    found = detect_anomalies(spark.createDataFrame(rows, EVENTS), syslog).filter("kind = 'template_burst'").collect()
    assert [(r.subject, r.window_start, r["count"]) for r in found] == [("1", start + timedelta(hours=40), 500)]


def test_severe_issues_rank_first(spark):
    events = made_up_events(spark)
    templates = spark.createDataFrame([(1, "m", datetime(2026, 1, 1)), (2, "boom", datetime(2026, 1, 1))],
                                      "template_id long, template string, updated_at timestamp")
    ranked = prioritize_issues(events, templates).collect()
    assert [(r["rank"], r.template_id, r.worst_level) for r in ranked] == [(1, 2, "SEVERE"), (2, 1, "INFO")]


def test_adhoc_sql_binds_parameters(spark, tiny_root):
    from logweave.sources.tables import read_table
    events, templates = read_table(spark, tiny_root, "log_events"), read_table(spark, tiny_root, "log_templates")
    got = run_sql(spark, events, templates, "SELECT count(*) AS n FROM log_events WHERE level = :lv",
                  {"lv": "x' OR '1'='1"}).first().n
    assert got == 0
    assert run_sql(spark, events, templates).count() > 0


@pytest.mark.parametrize("name", ["parse_events", "mask_messages", "mine_templates", "cross_file_templates",
                                  "top_templates_per_file", "duplicate_log_files"])
def test_results_do_not_depend_on_partition_count(spark, tiny_root, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(spark_rows(getattr(jobs, name)(spark, tiny_root)), key=sort_key)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(spark_rows(getattr(jobs, name)(spark, tiny_root)), key=sort_key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == seven


def test_command_line_runs_a_job(spark, tiny_root, tmp_path):
    from logweave.cli import main
    out = tmp_path / "levels"
    assert main(["level_counts", tiny_root, "--param", "include_ignored=true", "--out", str(out)]) == 0
    got = {r.level: r["count"] for r in spark.read.parquet(str(out)).collect()}
    want = {r.level: r["count"] for r in jobs.level_counts(spark, tiny_root, include_ignored=True).collect()}
    assert got == want


def test_adhoc_sql_leaves_no_views_behind(spark, tiny_root):
    from logweave.sources.tables import read_table
    events, templates = read_table(spark, tiny_root, "log_events"), read_table(spark, tiny_root, "log_templates")
    df = run_sql(spark, events, templates, "SELECT count(*) AS n FROM log_events")
    assert "log_events" not in {t.name for t in spark.catalog.listTables()}
    assert df.first().n == events.count()
