"""Every job with reference SQL returns exactly the SQL's rows, in its order where it has one."""

import pytest

from logweave.plans import jobs
from logweave.plans import reference_sql as ref
from tests.compare import duck_rows, sort_key, spark_rows

# Columns that the order is defined on: time, then file and line.
LISTING_KEYS = (2, 0, 1)

CASES = {
    "distinct_files": (ref.DISTINCT_FILES_SQL, (0,)),
    "list_files": (ref.LIST_FILES_SQL, (4, 0)),
    "level_counts": (ref.LEVEL_COUNTS_SQL, (1, 0)),
    "file_level_counts": (ref.FILE_LEVEL_COUNTS_SQL, None),
    "top_templates": (ref.TOP_TEMPLATES_SQL, (0, 1)),
    "top_template_examples": (ref.TOP_TEMPLATE_EXAMPLES_SQL, (0,)),
    "tag_summary": (ref.TAG_SUMMARY_SQL, (0, 1, 2)),
    "template_file_breakdown": (ref.TEMPLATE_FILE_BREAKDOWN_SQL, (0,)),
    "cross_file_templates": (ref.CROSS_FILE_TEMPLATES_SQL, (0,)),
    "template_summary": (ref.TEMPLATE_SUMMARY_SQL, (0,)),
    "file_comparison": (ref.FILE_COMPARISON_SQL, (0, 1)),
    "template_trend": (ref.TEMPLATE_TREND_SQL, (0,)),
    "active_events": (ref.ACTIVE_EVENTS_SQL, None),
    "event_listing": (ref.EVENT_LISTING_SQL, LISTING_KEYS),
    "fatal_events": (ref.FATAL_EVENTS_SQL, LISTING_KEYS),
    "stack_traces": (ref.STACK_TRACES_SQL, LISTING_KEYS),
    "by_level": (ref.BY_LEVEL_SQL, LISTING_KEYS),
    "by_logger": (ref.BY_LOGGER_SQL, LISTING_KEYS),
    "by_tag": (ref.BY_TAG_SQL, LISTING_KEYS),
    "by_template": (ref.BY_TEMPLATE_SQL, LISTING_KEYS),
    "in_window": (ref.IN_WINDOW_SQL, (0, 1)),
    "time_filter": (ref.TIME_FILTER_SQL, None),
    "time_filter_bounds": (ref.TIME_FILTER_BOUNDS_SQL, None),
    "resolve_files": (ref.RESOLVE_FILES_SQL, (0,)),
    "template_hourly_counts": (ref.TEMPLATE_HOURLY_COUNTS_SQL, None),
    "template_first_seen": (ref.TEMPLATE_FIRST_SEEN_SQL, None),
    "top_templates_per_file": (ref.TOP_TEMPLATES_PER_FILE_SQL, None),
    "tag_daily_trend": (ref.TAG_DAILY_TREND_SQL, None),
    "syslog_scan": (ref.SYSLOG_SCAN_SQL, None),
    "syslog_correlate": (ref.SYSLOG_CORRELATE_SQL, None),
    "fatal_syslog_correlate": (ref.FATAL_SYSLOG_CORRELATE_SQL, None),
    "duplicate_log_files": (ref.DUPLICATE_LOG_FILES_SQL, None),
    "snapshot_changes": (ref.SNAPSHOT_CHANGES_SQL, None),
    "fatal_report": (ref.FATAL_REPORT_SQL, None),
    "window_report": (ref.WINDOW_REPORT_SQL, None),
    "top_templates_report": (ref.TOP_TEMPLATES_REPORT_SQL, None),
    "ingest_skip_loaded": (ref.INGEST_SKIP_LOADED_SQL, None),
    "log_discovery": (ref.LOG_DISCOVERY_SQL, None),
    "header_extract": (ref.HEADER_EXTRACT_SQL, None),
    "parse_events": (ref.PARSE_EVENTS_SQL, None),
    "parse_rejects": (ref.PARSE_REJECTS_SQL, None),
    "daily_digest": (ref.DAILY_DIGEST_SQL, None),
    "failure_precursors": (ref.FAILURE_PRECURSORS_SQL, None),
    "host_incidents": (ref.HOST_INCIDENTS_SQL, None),
    "file_gaps": (ref.FILE_GAPS_SQL, None),
    "security_alerts": (ref.SECURITY_ALERTS_SQL, None),
    "root_causes": (ref.ROOT_CAUSES_SQL, None),
    "template_values": (ref.TEMPLATE_VALUES_SQL, None),
    "template_drift": (ref.TEMPLATE_DRIFT_SQL, None),
}


@pytest.mark.parametrize("which", ["tiny_root", "odd_root"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    sql, order_keys = CASES[name]
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(root, sql)
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
    if order_keys:
        assert [tuple(r[i] for i in order_keys) for r in got] == \
            [tuple(r[i] for i in order_keys) for r in want]
