"""Runnable jobs over a store folder.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``log_lines``, ``log_events``, ``log_templates``, ``log_rules``,
``log_listing``, ``syslog_lines``, ``log_snapshots``, one Parquet dataset
each) plus its own parameters, and returns a lazy DataFrame. Parameters left
out take the documented default; a few defaults (a template, two files, a
moment) are picked from the data by ``logweave.plans.defaults``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.scope import Scope
from logweave.operators import (
    diagnosis, aggregates, approx, digest, drift, events as ev, files, incidents, joins, listings, rules as rl, templates)
from logweave.operators import snapshots as snap
from logweave.plans import defaults, sinks
from logweave.plans.analyze import analyze_logs as _analyze, analyze_run
from logweave.plans.store import LogStore
from logweave.sources import discovery, syslog
from logweave.session import work_path
from logweave.sources.tables import read_table

BASELINE = "baseline"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_events")


def _templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_templates")


def _ruleset(spark: SparkSession, root: str, name: str) -> list[rl.Rule]:
    return rl.load_ruleset(read_table(spark, root, "log_rules"), name)


# Listings -----------------------------------------------------------------

def active_events(spark: SparkSession, root: str, scope: Scope = None) -> DataFrame:
    """Stored events that rules did not ignore, within ``scope``; all columns."""
    return listings.active_events(_events(spark, root), scope)


def event_listing(spark: SparkSession, root: str, scope: Scope = None,
                  include_ignored: bool = True) -> DataFrame:
    """Events in ``scope`` in time order (nulls last), ignored ones included by default."""
    return listings.event_listing(_events(spark, root), scope, include_ignored)


def fatal_events(spark: SparkSession, root: str, scope: Scope = None) -> DataFrame:
    """Active events whose level is exactly SEVERE, FATAL or ERROR, in time order."""
    return listings.fatal_events(_events(spark, root), scope)


def stack_traces(spark: SparkSession, root: str, scope: Scope = None) -> DataFrame:
    """Active events that carry continuation text, in time order."""
    return listings.stack_traces(_events(spark, root), scope)


def by_level(spark: SparkSession, root: str, level: str = "severe", scope: Scope = None) -> DataFrame:
    """Active events of one level; the argument is upper-cased (default ``severe``)."""
    return listings.by_level(_events(spark, root), level, scope)


def by_logger(spark: SparkSession, root: str, pattern: str = "agent%launch",
              scope: Scope = None) -> DataFrame:
    """Active events whose logger contains ``pattern``, ignoring case; % and _ are wildcards."""
    return listings.by_logger(_events(spark, root), pattern, scope)


def by_tag(spark: SparkSession, root: str, tag: str = "agent-launch", scope: Scope = None) -> DataFrame:
    """Active events carrying ``tag`` as a whole element (default ``agent-launch``)."""
    return listings.by_tag(_events(spark, root), tag, scope)


def by_template(spark: SparkSession, root: str, template_id: int | None = None,
                scope: Scope = None) -> DataFrame:
    """Active events of one template with its text; by default the template with most active events."""
    events = _events(spark, root)
    tid = defaults.busiest_template(events) if template_id is None else template_id
    return listings.by_template(events, _templates(spark, root), tid if tid is not None else -1, scope)


def in_window(spark: SparkSession, root: str, center=None, before: timedelta = timedelta(hours=2),
              after: timedelta = timedelta(hours=2)) -> DataFrame:
    """Events, ignored ones included, in [center - before, center + after].

    By default the window is two hours either side of the first fatal event.
    """
    events = _events(spark, root)
    c = defaults.first_fatal_time(events) if center is None else center
    if c is None:
        c, before, after = "1970-01-01T00:00:00+00:00", timedelta(0), timedelta(0)
    return listings.in_window(events, c, before, after)


def time_filter(spark: SparkSession, root: str, lo=None, hi=None, hours: float | None = None,
                scope: Scope = None) -> DataFrame:
    """Active events in a time range anchored to the data's own times (default: the last 12 hours of data)."""
    return listings.time_filter(_events(spark, root), lo, hi, hours, scope)


def time_filter_bounds(spark: SparkSession, root: str, lo=None, hi=None, hours: float | None = None,
                       scope: Scope = None) -> DataFrame:
    """The bounds and event count of ``time_filter``, as one row that survives an empty result."""
    return listings.time_filter_bounds(_events(spark, root), lo, hi, hours, scope)


def resolve_files(spark: SparkSession, root: str, partial: str = "agent.log") -> DataFrame:
    """Stored paths containing ``partial`` literally (default ``agent.log``), sorted."""
    return listings.resolve_files(_events(spark, root), partial)


# Aggregations -------------------------------------------------------------

def distinct_files(spark: SparkSession, root: str) -> DataFrame:
    """Every stored path, sorted."""
    return aggregates.distinct_files(_events(spark, root))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Per stored file: name, totals including ignored events, and its time range."""
    return aggregates.list_files(_events(spark, root))


def level_counts(spark: SparkSession, root: str, scope: Scope = None,
                 include_ignored: bool = False) -> DataFrame:
    """Events per level, largest first; active events unless ``include_ignored``."""
    return aggregates.level_counts(_events(spark, root), scope, include_ignored)


def file_level_counts(spark: SparkSession, root: str, scope: Scope = None) -> DataFrame:
    """Active event counts per (file, level)."""
    return aggregates.file_level_counts(_events(spark, root), scope)


def top_templates(spark: SparkSession, root: str, n: int = 20, scope: Scope = None,
                  include_ignored: bool = False) -> DataFrame:
    """The ``n`` most frequent templates with text, count and file count."""
    return aggregates.top_templates(_events(spark, root), _templates(spark, root), n, scope,
                                    include_ignored)


def top_template_examples(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Top templates of active events, each with the message of its first event."""
    return aggregates.top_template_examples(_events(spark, root), _templates(spark, root), n)


def tag_summary(spark: SparkSession, root: str, scope: Scope = None) -> DataFrame:
    """Occurrences of each tag on active events, plus one row counting ignored events."""
    return aggregates.tag_summary(_events(spark, root), scope)


def template_file_breakdown(spark: SparkSession, root: str, template_id: int | None = None,
                            scope: Scope = None) -> DataFrame:
    """For one template (default: the busiest), its count in each file and the total."""
    events = _events(spark, root)
    tid = defaults.busiest_template(events) if template_id is None else template_id
    return aggregates.template_file_breakdown(events, tid if tid is not None else -1, scope)


def cross_file_templates(spark: SparkSession, root: str, min_files: int = 2,
                         scope: Scope = None) -> DataFrame:
    """Templates active in at least ``min_files`` files, with per-file counts."""
    return aggregates.cross_file_templates(_events(spark, root), _templates(spark, root), min_files, scope)


def template_summary(spark: SparkSession, root: str, scope: Scope = None) -> DataFrame:
    """Every known template with its active count and file count, zero when unused."""
    return aggregates.template_summary(_templates(spark, root), _events(spark, root), scope)


def template_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active events per template and UTC hour, with distinct files."""
    return aggregates.template_hourly_counts(_events(spark, root))


def template_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When and where each template first appeared, when last, and how often."""
    return aggregates.template_first_seen(_events(spark, root), _templates(spark, root))


def top_templates_per_file(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent templates of each file."""
    return aggregates.top_templates_per_file(_events(spark, root), _templates(spark, root), k)


def tag_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and UTC day: occurrences and events carrying it."""
    return aggregates.tag_daily_trend(_events(spark, root))


def approx_top_templates(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Approximate top-n templates in bounded memory per task."""
    return approx.approx_top_templates(_events(spark, root), n)


def approx_template_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct files per template (HyperLogLog++)."""
    return approx.approx_template_file_counts(_events(spark, root))


def approx_distinct_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per logger: exact events and approximate distinct messages."""
    return approx.approx_distinct_messages(_events(spark, root))


# Joins --------------------------------------------------------------------

def file_comparison(spark: SparkSession, root: str, file_a: str | None = None,
                    file_b: str | None = None) -> DataFrame:
    """Template counts of two files split into shared, only_a and only_b.

    By default the files are the first and last stored paths.
    """
    events = _events(spark, root)
    if file_a is None or file_b is None:
        first, last = defaults.first_and_last_file(events)
        file_a = first if file_a is None else file_a
        file_b = last if file_b is None else file_b
    return joins.file_comparison(events, _templates(spark, root), file_a or "", file_b or "")


def template_trend(spark: SparkSession, root: str, template_id: int | None = None,
                   scope: Scope = None) -> DataFrame:
    """One template (default: the busiest) across every file in scope, zero-filled, by first event time."""
    events = _events(spark, root)
    tid = defaults.busiest_template(events) if template_id is None else template_id
    return joins.template_trend(events, _templates(spark, root), tid if tid is not None else -1, scope)


def syslog_scan(spark: SparkSession, root: str) -> DataFrame:
    """Syslog lines parsed into time, system and message; lines that do not fit are dropped."""
    return syslog.syslog_scan(read_table(spark, root, "syslog_lines"))


def syslog_correlate(spark: SparkSession, root: str, anchor=None, threshold_seconds: float = 21600.0) -> DataFrame:
    """Syslog lines strictly within ``threshold_seconds`` of ``anchor``.

    By default the anchor is the first parsed line's time and the threshold six hours.
    """
    parsed = syslog_scan(spark, root)
    t = defaults.first_syslog_time(parsed) if anchor is None else anchor
    if t is None:
        return joins.syslog_near(parsed, "1970-01-01T00:00:00+00:00", 0)
    return joins.syslog_near(parsed, t, threshold_seconds)


def fatal_syslog_correlate(spark: SparkSession, root: str, threshold_seconds: float = 300.0) -> DataFrame:
    """Every fatal event paired with syslog lines strictly within ``threshold_seconds``."""
    return joins.fatal_syslog_correlate(_events(spark, root), syslog_scan(spark, root), threshold_seconds)


# Parsing, mining and rules ------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def header_extract(spark: SparkSession, root: str) -> DataFrame:
    """Header lines of the raw logs with their parsed fields."""
    return ev.header_extract(_lines(spark, root))


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines to multi-line events with header fields, stack text and line spans."""
    return ev.parse_events(_lines(spark, root))


def parse_rejects(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the rejected lines to ``path`` (beside a store's events) and returns them."""
    path = _out(spark, path, "rejects")
    ev.parse_rejects(_lines(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def mask_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct masked template inputs with event and file counts and first position."""
    return templates.mask_messages(ev.parse_events(_lines(spark, root)))


def mine_templates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct template input with its cluster id and template text."""
    inputs = templates.mask_messages(ev.parse_events(_lines(spark, root)))
    assignments, _ = templates.mine_templates(inputs)
    return assignments.select("template_input", "template_id", "template")


def mine_templates_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Clusters after mining seeded with the stored templates; ``is_new`` marks new ones."""
    inputs = templates.mask_messages(ev.parse_events(_lines(spark, root)))
    _, clusters = templates.mine_templates(inputs, seeds=_templates(spark, root))
    return clusters.select("template_id", "template", "is_new")


def analyze_logs(spark: SparkSession, root: str, ruleset: str = BASELINE) -> DataFrame:
    """Raw lines to templated events with ``ruleset`` applied, without a store."""
    return _analyze(_lines(spark, root), _ruleset(spark, root, ruleset))


def rules_validate(spark: SparkSession, root: str) -> DataFrame:
    """Every rule of every ruleset with its validity, first error and ruleset validity."""
    return rl.rules_validate(read_table(spark, root, "log_rules"))


def reapply_rules(spark: SparkSession, root: str, ruleset: str = BASELINE) -> DataFrame:
    """Stored events re-classified with ``ruleset``, from the stored level."""
    return rl.reapply_rules(_events(spark, root), _ruleset(spark, root, ruleset))


def level_reclassification_diff(spark: SparkSession, root: str, old: str = BASELINE, new: str = "reclassify") -> DataFrame:
    """Stored events that would get another level or ignored flag if ruleset ``new`` replaced ``old``."""
    return rl.reclassification_diff(_events(spark, root), _ruleset(spark, root, old), _ruleset(spark, root, new))


def rule_match_counts(spark: SparkSession, root: str, ruleset: str = BASELINE) -> DataFrame:
    """How many stored events each rule of ``ruleset`` matched at its turn."""
    return rl.rule_match_counts(_events(spark, root), _ruleset(spark, root, ruleset))


# Files and captures -------------------------------------------------------

def log_discovery(spark: SparkSession, root: str, inputs: list[str] | None = None,
                  patterns=discovery.DEFAULT_PATTERNS) -> DataFrame:
    """Log files named by ``inputs`` (default: every listed folder called ``logs``), in order."""
    listing = read_table(spark, root, "log_listing")
    paths = defaults.log_folders(listing) if inputs is None else inputs
    return discovery.log_discovery(listing, paths, patterns)


def ingest_skip_loaded(spark: SparkSession, root: str, inputs: list[str] | None = None,
                       force: bool = False) -> DataFrame:
    """Which discovered files still need loading, because no stored event comes from them."""
    found = log_discovery(spark, root, inputs)
    return discovery.ingest_skip_loaded(found, _events(spark, root), force)


def duplicate_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose whole content equals another file's, with their copy group."""
    return files.duplicate_log_files(_lines(spark, root))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Captures that differ from the capture just before them."""
    return snap.snapshot_changes(read_table(spark, root, "log_snapshots"))


def snapshot_delta(spark: SparkSession, root: str) -> DataFrame:
    """The complete new lines each capture of a growing log adds, per generation."""
    return snap.snapshot_delta(read_table(spark, root, "log_snapshots"))


def html_log_extract(spark: SparkSession, root: str) -> DataFrame:
    """Log entry lines recovered from HTML captures; plain captures pass through."""
    return snap.html_log_extract(read_table(spark, root, "log_snapshots"))


def snapshot_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of every generation of every captured log."""
    return snap.snapshot_events(read_table(spark, root, "log_snapshots"))


# Sinks --------------------------------------------------------------------

def _out(spark: SparkSession, path: str | None, name: str) -> str:
    """The caller's output path, or a new folder under the checkpoint root."""
    return path if path is not None else work_path(spark, name)


def events_json(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes JSON Lines to ``path`` and returns the written rows."""
    return sinks.events_json(_events(spark, root), _templates(spark, root), _out(spark, path, "events-json"))


def fatal_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the fatal-events report (to ``path`` or a new work folder) and returns its lines."""
    return sinks.fatal_report(_events(spark, root), _out(spark, path, "fatal-report"))


def window_report(spark: SparkSession, root: str, center=None, before: timedelta = timedelta(hours=2),
                  after: timedelta = timedelta(hours=2), path: str | None = None) -> DataFrame:
    """Writes the time-window report and returns its lines."""
    events = _events(spark, root)
    c = defaults.first_fatal_time(events) if center is None else center
    if c is None:
        c, before, after = "1970-01-01T00:00:00+00:00", timedelta(0), timedelta(0)
    return sinks.window_report(events, c, before, after, _out(spark, path, "window-report"))


def top_templates_report(spark: SparkSession, root: str, n: int = 20, path: str | None = None) -> DataFrame:
    """Writes the top-templates report and returns its lines."""
    return sinks.top_templates_report(_events(spark, root), _templates(spark, root), n,
                                      _out(spark, path, "top-templates-report"))


def syslog_report(spark: SparkSession, root: str, anchor=None, threshold_seconds: float = 21600.0,
                  folder: str | None = None) -> DataFrame:
    """Writes the syslog-correlation report into ``folder`` and returns its lines."""
    parsed = syslog_scan(spark, root)
    t = defaults.first_syslog_time(parsed) if anchor is None else anchor
    if t is None:
        t, threshold_seconds = "1970-01-01T00:00:00+00:00", 0
    return sinks.syslog_report(parsed, t, threshold_seconds, _out(spark, folder, "syslog-report"))


def adhoc_sql(spark: SparkSession, root: str, query: str | None = None, args: dict | None = None) -> DataFrame:
    """A user's SQL with bound parameters over ``log_events`` and ``log_templates``."""
    from logweave.plans.sql import run_sql
    return run_sql(spark, _events(spark, root), _templates(spark, root), query, args)


def anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Template bursts, new templates and syslog bursts as one findings table."""
    from logweave.operators.anomalies import detect_anomalies
    return detect_anomalies(_events(spark, root), syslog_scan(spark, root))


def event_prioritization(spark: SparkSession, root: str) -> DataFrame:
    """Templates ranked by worst level, volume, spread and recency."""
    from logweave.operators.anomalies import prioritize_issues
    return prioritize_issues(_events(spark, root), _templates(spark, root))


def analyze_runs(spark: SparkSession, root: str, first: str = "controller.log") -> DataFrame:
    """Two runs over the log lines, with template ids kept in between by a saved template state.

    Run 1 takes the files whose name starts with ``first``, run 2 all others.
    """
    lines, state = _lines(spark, root), LogStore(spark, work_path(spark, "template-state"))
    in_first = F.startswith(F.substring_index("source_file", "/", -1), F.lit(first))
    runs = [analyze_run(lines.where(chosen), state) for chosen in (in_first, ~in_first)]
    numbered = [run.select(F.lit(i).cast("long").alias("run"), "template_id", "template", "is_new", "events")
                for i, run in enumerate(runs, 1)]
    return numbered[0].unionByName(numbered[1])


# Failures and what surrounds them -------------------------------------------

def failure_precursors(spark: SparkSession, root: str, within_seconds: float = 3600) -> DataFrame:
    """Templates that come before each kind of failure more or less often than before any event."""
    return incidents.failure_precursors(_events(spark, root), within_seconds)


def host_incidents(spark: SparkSession, root: str, gap_seconds: float = 600, margin_seconds: float = 60) -> DataFrame:
    """Each host's fatal events grouped into incidents, with its syslog's activity around them."""
    return incidents.host_incidents(_events(spark, root), read_table(spark, root, "syslog_lines"), gap_seconds, margin_seconds)


def file_gaps(spark: SparkSession, root: str, threshold_seconds: float = 43200) -> DataFrame:
    """Silences of each log that last longer than the threshold."""
    return incidents.file_gaps(_events(spark, root), threshold_seconds)


def security_alerts(spark: SparkSession, root: str, least_failures: int = 5, within_seconds: float = 600) -> DataFrame:
    """Accepted sign-ins from addresses that had just failed many times."""
    return incidents.security_alerts(read_table(spark, root, "auth_lines"), least_failures, within_seconds)


def root_causes(spark: SparkSession, root: str) -> DataFrame:
    """Logged exceptions by innermost cause and the code that threw it."""
    return diagnosis.root_causes(_events(spark, root))


def template_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most frequent values at each variable position of each template."""
    return diagnosis.template_values(_events(spark, root), _templates(spark, root), k)


def template_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each template's text generalised over the versions of the template table."""
    return drift.template_drift(read_table(spark, root, "log_template_versions"))


def daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """Activity, failures and new kinds of message per day."""
    return digest.daily_digest(_events(spark, root), _templates(spark, root))
