"""Aggregations and top-k reports over the event table.

Counts always come from events, never from the template table, and include
repeated rows. Aggregation happens before any join to template text, so the
join sees one row per template. ``name`` is the last path component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.scope import Scope, scope_predicate

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour of an instant, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def with_template_text(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Left join of template text by id; the dimension side is sized by the planner."""
    return df.join(templates.select("template_id", "template"), "template_id", "left")


def _counted(events: DataFrame, scope: Scope = None, include_ignored: bool = False,
             need_template: bool = True) -> DataFrame:
    cond = scope_predicate(scope)
    if not include_ignored:
        cond = cond & ~F.col("ignored")
    if need_template:
        cond = cond & F.col("template_id").isNotNull()
    return events.where(cond)


def distinct_files(events: DataFrame) -> DataFrame:
    """Distinct stored paths in code-point order, ignored events included."""
    return events.select("source_file").distinct().orderBy("source_file")


def list_files(events: DataFrame) -> DataFrame:
    """Per file: name, totals including ignored events, and its time range."""
    return (events.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_if(F.col("ignored")).cast("long").alias("ignored_events"),
                 F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"))
            .select("source_file", file_name(F.col("source_file")).alias("name"), "total_events",
                    "ignored_events", "earliest", "latest")
            .orderBy(F.col("earliest").asc_nulls_last(), "source_file"))


def level_counts(events: DataFrame, scope: Scope = None, include_ignored: bool = False) -> DataFrame:
    """Events per level, largest first."""
    return (_counted(events, scope, include_ignored, need_template=False)
            .groupBy("level").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), "level"))


def file_level_counts(events: DataFrame, scope: Scope = None) -> DataFrame:
    """A file-by-level matrix of active event counts, as rows."""
    return (_counted(events, scope, need_template=False)
            .groupBy("source_file", "level").agg(F.count(F.lit(1)).alias("count")))


def top_templates(events: DataFrame, templates: DataFrame, n: int = 20, scope: Scope = None,
                  include_ignored: bool = False) -> DataFrame:
    """The ``n`` most frequent templates with their text and file counts."""
    counts = (_counted(events, scope, include_ignored)
              .groupBy("template_id")
              .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("source_file").alias("file_count")))
    order = [F.col("count").desc(), F.col("template_id")]
    top = counts.orderBy(*order).limit(n)
    # At most n rows remain, so the rank window runs on a bounded input.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return (with_template_text(ranked, templates)
            .select("rank", "template_id", "template", "count", "file_count")
            .orderBy("rank"))


def top_template_examples(events: DataFrame, templates: DataFrame, n: int = 20) -> DataFrame:
    """Top templates with the message of their first event as an example."""
    counts = (_counted(events)
              .groupBy("template_id")
              .agg(F.count(F.lit(1)).alias("count"),
                   F.min(F.struct("source_file", "line_start", "message")).alias("_first")))
    order = [F.col("count").desc(), F.col("_first.source_file"), F.col("_first.line_start")]
    top = counts.orderBy(*order).limit(n)
    return (with_template_text(top, templates)
            .orderBy(*order)
            .select("template_id", "count", "template", F.col("_first.message").alias("example")))


def tag_summary(events: DataFrame, scope: Scope = None) -> DataFrame:
    """Occurrences of each tag on active events, plus one row counting ignored events."""
    scoped = events.where(scope_predicate(scope))
    tags = (scoped.where(~F.col("ignored")).select(F.explode("tags").alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit("tag").alias("kind"), "tag", "count"))
    ignored = scoped.agg(F.count_if(F.col("ignored")).cast("long").alias("count")).select(
        F.lit("ignored").alias("kind"), F.lit(None).cast("string").alias("tag"), "count")
    return (ignored.unionByName(tags)
            .orderBy((F.col("kind") != "ignored"), F.col("count").desc(), F.col("tag")))


def template_file_breakdown(events: DataFrame, template_id: int, scope: Scope = None) -> DataFrame:
    """For one template: the count in each file where it occurs and the overall total."""
    counted = _counted(events, scope).where(F.col("template_id") == F.lit(template_id))
    total = counted.select(F.count(F.lit(1))).scalar()
    return (counted.groupBy("source_file").agg(F.count(F.lit(1)).alias("count"))
            .select("source_file", file_name(F.col("source_file")).alias("name"), "count",
                    total.cast("long").alias("total"))
            .orderBy(F.col("count").desc(), "source_file"))


def cross_file_templates(events: DataFrame, templates: DataFrame, min_files: int = 2,
                         scope: Scope = None) -> DataFrame:
    """Templates active in at least ``min_files`` files, with per-file counts."""
    per_file = (_counted(events, scope).groupBy("template_id", "source_file")
                .agg(F.count(F.lit(1)).alias("count")))
    entry = F.struct((-F.col("count")).alias("_neg"), F.col("source_file"),
                     file_name(F.col("source_file")).alias("name"), F.col("count"))
    grouped = (per_file.groupBy("template_id")
               .agg(F.sum("count").cast("long").alias("total"),
                    F.count(F.lit(1)).alias("file_count"),
                    F.sort_array(F.collect_list(entry)).alias("_entries"))
               .where(F.col("file_count") >= F.lit(min_files)))
    files = F.transform(F.col("_entries"), lambda e: F.struct(
        e["source_file"].alias("source_file"), e["name"].alias("name"), e["count"].alias("count")))
    return (with_template_text(grouped, templates)
            .select("template_id", "template", "total", "file_count", files.alias("per_file"))
            .orderBy(F.col("file_count").desc(), F.col("total").desc(), "template_id"))


def template_summary(templates: DataFrame, events: DataFrame, scope: Scope = None) -> DataFrame:
    """Every known template with its active count and file count, zero when unused."""
    counts = (_counted(events, scope).groupBy("template_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("source_file").alias("f")))
    return (templates.select("template_id", "template").join(counts, "template_id", "left")
            .select("template_id", "template",
                    F.coalesce("n", F.lit(0)).cast("long").alias("total_events"),
                    F.coalesce("f", F.lit(0)).cast("long").alias("file_count"))
            .orderBy(F.col("total_events").desc(), "template_id"))


def template_hourly_counts(events: DataFrame) -> DataFrame:
    """Active events per template and UTC hour, with their distinct files."""
    return (_counted(events).where(F.col("timestamp").isNotNull())
            .groupBy("template_id", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("source_file").alias("files")))


def template_first_seen(events: DataFrame, templates: DataFrame) -> DataFrame:
    """When and where each template first appeared, when it was last seen, and its count."""
    agg = (_counted(events).where(F.col("timestamp").isNotNull())
           .groupBy("template_id")
           .agg(F.min(F.struct("timestamp", "source_file", "line_start")).alias("_first"),
                F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("events")))
    return with_template_text(agg, templates).select(
        "template_id", "template", F.col("_first.timestamp").alias("first_seen"), "last_seen",
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.line_start").alias("first_line_start"), "events")


def top_templates_per_file(events: DataFrame, templates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent templates of each file among active events."""
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = _counted(events).groupBy("source_file", "template_id").agg(F.count(F.lit(1)).alias("count"))
    per_file = Window.partitionBy("source_file").orderBy(F.col("count").desc(), F.col("template_id"))
    ranked = (counts.withColumn("rank", F.row_number().over(per_file).cast("long"))
              .where(F.col("rank") <= F.lit(k)))
    return with_template_text(ranked, templates).select("source_file", "rank", "template_id", "template",
                                                        "count")


def tag_daily_trend(events: DataFrame) -> DataFrame:
    """Per tag and UTC day: occurrences and the number of events carrying the tag."""
    rows = _counted(events, need_template=False).where(F.col("timestamp").isNotNull()).select(
        utc_day(F.col("timestamp")).alias("day"), "tags")
    per_event = rows.select("day", "tags", F.explode(F.array_distinct("tags")).alias("tag")).select(
        "day", "tag", F.size(F.filter(F.col("tags"), lambda t: t == F.col("tag"))).alias("occurrences"))
    return (per_event.groupBy("tag", "day")
            .agg(F.sum("occurrences").cast("long").alias("count"), F.count(F.lit(1)).alias("events"))
            .select("tag", "day", "count", "events"))
