"""Filters and listings over the event table.

Listings keep repeated rows and order by time (nulls last), then file and line.
Unless a function says otherwise, only active events (``ignored`` false) are
listed. Every filter is a plain predicate, so it reaches the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.scope import Scope, scope_predicate
from logweave.functions.timestamps import epoch_micros, from_epoch_micros, parse_instant

FATAL_LEVELS = ("SEVERE", "FATAL", "ERROR")
LISTING_COLUMNS = ["source_file", "line_start", "timestamp", "level", "logger", "message",
                   "stack_trace", "template_id", "tags"]


def time_order() -> list[Column]:
    """Time ascending with nulls last, then file and line."""
    return [F.col("timestamp").asc_nulls_last(), F.col("source_file"), F.col("line_start")]


def active(events: DataFrame) -> DataFrame:
    return events.where(~F.col("ignored"))


def in_scope(events: DataFrame, scope: Scope = None) -> DataFrame:
    return events.where(scope_predicate(scope))


def _listing(events: DataFrame, predicate: Column, scope: Scope) -> DataFrame:
    return (events.where(scope_predicate(scope) & ~F.col("ignored") & predicate)
            .select(*LISTING_COLUMNS).orderBy(*time_order()))


def active_events(events: DataFrame, scope: Scope = None) -> DataFrame:
    """Stored events in scope that rules did not ignore, all columns."""
    return events.where(scope_predicate(scope) & ~F.col("ignored"))


def event_listing(events: DataFrame, scope: Scope = None, include_ignored: bool = True) -> DataFrame:
    """Events in scope in time order with their main fields."""
    cond = scope_predicate(scope)
    if not include_ignored:
        cond = cond & ~F.col("ignored")
    return events.where(cond).select(*LISTING_COLUMNS).orderBy(*time_order())


def fatal_events(events: DataFrame, scope: Scope = None) -> DataFrame:
    """Active events whose level is exactly SEVERE, FATAL or ERROR."""
    return _listing(events, F.col("level").isin(*FATAL_LEVELS), scope)


def stack_traces(events: DataFrame, scope: Scope = None) -> DataFrame:
    """Active events with a stack trace; an empty one counts."""
    return _listing(events, F.col("stack_trace").isNotNull(), scope)


def by_level(events: DataFrame, level: str, scope: Scope = None) -> DataFrame:
    """Active events of one level; the argument is upper-cased, the stored level is not."""
    return _listing(events, F.col("level") == F.lit(level.upper()), scope)


def like_literal(text: str) -> str:
    """Make backslashes ordinary in a LIKE pattern, keeping % and _ as wildcards."""
    return text.replace("\\", "\\\\")


def by_logger(events: DataFrame, pattern: str, scope: Scope = None) -> DataFrame:
    """Active events whose logger contains ``pattern``, ignoring case (% and _ are wildcards)."""
    return _listing(events, F.col("logger").ilike(f"%{like_literal(pattern)}%"), scope)


def by_tag(events: DataFrame, tag: str, scope: Scope = None) -> DataFrame:
    """Active events carrying ``tag`` as a whole element."""
    return _listing(events, F.array_contains(F.col("tags"), F.lit(tag)), scope)


def by_template(events: DataFrame, templates: DataFrame, template_id: int,
                scope: Scope = None) -> DataFrame:
    """Active events of one template with its text (null for an unknown id)."""
    rows = events.where(scope_predicate(scope) & ~F.col("ignored")
                        & (F.col("template_id") == F.lit(template_id)))
    # The template table has one row per id, so this side holds at most one row.
    text = templates.where(F.col("template_id") == F.lit(template_id)).select("template_id", "template")
    cols = LISTING_COLUMNS[:8] + ["template", "tags"]
    return rows.join(F.broadcast(text), "template_id", "left").select(*cols).orderBy(*time_order())


def _micros_literal(instant: datetime) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros(instant)))


def in_window(events: DataFrame, center: datetime | str, before: timedelta,
              after: timedelta) -> DataFrame:
    """Events in the closed range [center - before, center + after], ignored ones included."""
    c = parse_instant(center)
    lo, hi = _micros_literal(c - before), _micros_literal(c + after)
    return (events.where(F.col("timestamp").between(lo, hi))
            .select("source_file", "line_start", "timestamp", "level", "message", "ignored")
            .orderBy("source_file", "line_start"))


def time_bounds(events: DataFrame, lo=None, hi=None, hours: float | None = None,
                scope: Scope = None) -> tuple[datetime | None, datetime | None]:
    """The closed range a time filter uses, anchored to the data's own times.

    Upper bound: ``hi``, else the latest time in scope. Lower bound, the first
    that applies: ``lo``; upper bound minus ``hours``; the earliest time in
    scope if ``hi`` was given; the latest time minus 12 hours. Earliest and
    latest include ignored events. Only what is missing is read from the data.
    """
    lo_t = parse_instant(lo) if lo is not None else None
    hi_t = parse_instant(hi) if hi is not None else None
    need_latest = hi_t is None
    need_earliest = lo_t is None and hours is None and hi_t is not None
    earliest = latest = None
    if need_latest or need_earliest:
        row = in_scope(events, scope).agg(F.min(F.unix_micros("timestamp")).alias("lo"),
                                          F.max(F.unix_micros("timestamp")).alias("hi")).first()
        earliest = from_epoch_micros(row["lo"])
        latest = from_epoch_micros(row["hi"])
    upper = hi_t if hi_t is not None else latest
    if lo_t is not None:
        lower = lo_t
    elif hours is not None:
        lower = upper - timedelta(hours=hours) if upper is not None else None
    elif hi_t is not None:
        lower = earliest
    else:
        lower = latest - timedelta(hours=12) if latest is not None else None
    return lower, upper


def _bound_literal(value: datetime | None) -> Column:
    if value is None:
        return F.lit(None).cast("timestamp")
    return _micros_literal(value)


def time_filter(events: DataFrame, lo=None, hi=None, hours: float | None = None,
                scope: Scope = None) -> DataFrame:
    """Active events in the data-anchored range of ``time_bounds``, with the bounds."""
    lower, upper = time_bounds(events, lo, hi, hours, scope)
    lo_c, hi_c = _bound_literal(lower), _bound_literal(upper)
    cond = scope_predicate(scope) & ~F.col("ignored")
    if lower is None or upper is None:
        cond = F.lit(False)
    else:
        cond = cond & F.col("timestamp").between(lo_c, hi_c)
    return events.where(cond).select(
        "source_file", "line_start", "timestamp", "level", "logger", "message", "template_id", "tags",
        lo_c.alias("lo_bound"), hi_c.alias("hi_bound"))


def time_filter_bounds(events: DataFrame, lo=None, hi=None, hours: float | None = None,
                       scope: Scope = None) -> DataFrame:
    """One row: the bounds of ``time_filter`` and how many events it returns."""
    lower, upper = time_bounds(events, lo, hi, hours, scope)
    cond = scope_predicate(scope) & ~F.col("ignored")
    if lower is None or upper is None:
        cond = F.lit(False)
    else:
        cond = cond & F.col("timestamp").between(_bound_literal(lower), _bound_literal(upper))
    return events.agg(F.count_if(cond).cast("long").alias("events")).select(
        _bound_literal(lower).alias("lo_bound"), _bound_literal(upper).alias("hi_bound"), "events")


def resolve_files(events: DataFrame, partial: str) -> DataFrame:
    """Stored paths containing ``partial`` literally, case-sensitive, sorted."""
    return (events.select("source_file").where(F.col("source_file").contains(F.lit(partial)))
            .distinct().orderBy("source_file"))
