"""Comparisons, trends and time-range joins.

File comparison and template trends are single aggregations with conditional
counts, which give the same rows as the outer joins they replace without
shuffling the events twice. Syslog correlation is a range join: both sides are
cut into buckets as wide as the threshold, each anchor meets its own bucket
and both neighbours through an equi-join, and the exact strict test runs on
the candidate pairs only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.scope import Scope, scope_predicate
from logweave.functions.timestamps import epoch_micros, parse_instant
from logweave.operators.aggregates import file_name, with_template_text
from logweave.operators.listings import FATAL_LEVELS


def file_comparison(events: DataFrame, templates: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Template counts of two files split into shared, only_a and only_b."""
    rows = events.where(F.col("source_file").isin(file_a, file_b) & ~F.col("ignored")
                        & F.col("template_id").isNotNull())
    counts = rows.groupBy("template_id").agg(
        F.count_if(F.col("source_file") == F.lit(file_a)).cast("long").alias("count_a"),
        F.count_if(F.col("source_file") == F.lit(file_b)).cast("long").alias("count_b"))
    section = (F.when((F.col("count_a") > 0) & (F.col("count_b") > 0), F.lit("shared"))
               .when(F.col("count_a") > 0, F.lit("only_a")).otherwise(F.lit("only_b")))
    out = counts.select("template_id", "count_a", "count_b", section.alias("section"))
    diff = F.when(F.col("section") == "shared", F.col("count_b") - F.col("count_a"))
    return (with_template_text(out, templates)
            .select("section", "template_id", "template", "count_a", "count_b", diff.alias("diff"))
            .orderBy("section", (F.col("count_a") + F.col("count_b")).desc(), "template_id"))


def template_trend(events: DataFrame, templates: DataFrame, template_id: int,
                   scope: Scope = None) -> DataFrame:
    """One template across every file in scope, zero-filled, by each file's first event."""
    hit = ~F.col("ignored") & (F.col("template_id") == F.lit(template_id))
    text = templates.where(F.col("template_id") == F.lit(template_id)).select("template").scalar()
    return (events.where(scope_predicate(scope)).groupBy("source_file")
            .agg(F.min("timestamp").alias("first_ts"), F.count_if(hit).cast("long").alias("count"))
            .select("source_file", file_name(F.col("source_file")).alias("name"), "first_ts", "count",
                    text.alias("template"))
            .orderBy(F.col("first_ts").asc_nulls_last(), "source_file"))


def _threshold_micros(threshold_seconds: float) -> int:
    return int(round(threshold_seconds * 1_000_000))


def _delay_seconds(micros_diff):
    return micros_diff.cast("double") / F.lit(1_000_000.0)


def syslog_near(syslog: DataFrame, anchor: datetime | str, threshold_seconds: float) -> DataFrame:
    """Parsed syslog lines strictly within the threshold of one moment, with signed delay."""
    d = _threshold_micros(threshold_seconds)
    t = epoch_micros(parse_instant(anchor))
    if d <= 0:
        return syslog.where(F.lit(False)).select("source_file", "line_no", F.lit(0.0).alias("delay"), "line")
    diff = F.unix_micros("timestamp") - F.lit(t)
    return (syslog.where(F.abs(diff) < F.lit(d))
            .select("source_file", "line_no", _delay_seconds(diff).alias("delay"), "line"))


def range_pairs(anchors: DataFrame, syslog: DataFrame, threshold_seconds: float) -> DataFrame:
    """Every (anchor, syslog line) pair strictly within the threshold.

    ``anchors`` has ``source_file, line_start, timestamp``; ``syslog`` has
    ``source_file, line_no, timestamp``. Returns ``source_file, line_start,
    syslog_file, syslog_line_no, delay``. Each pair appears once. If both sides
    have a ``seq``, when each row came, pairs have the later one.
    """
    d = _threshold_micros(threshold_seconds)
    cols = ["source_file", "line_start", "syslog_file", "syslog_line_no", "delay"]
    came = ["seq"] if "seq" in anchors.columns and "seq" in syslog.columns else []
    if d <= 0:
        empty = anchors.where(F.lit(False)).select(
            "source_file", "line_start", F.lit(None).cast("string").alias("syslog_file"),
            F.lit(None).cast("long").alias("syslog_line_no"), F.lit(None).cast("double").alias("delay"), *came)
        return empty.select(*cols, *came)
    a = anchors.select("source_file", "line_start", F.unix_micros("timestamp").alias("a_us"),
                       *(F.col(c).alias("a_seq") for c in came))
    near = F.array(*[(F.floor(F.col("a_us") / F.lit(d)) + F.lit(k)).cast("long") for k in (-1, 0, 1)])
    a = a.withColumn("bucket", F.explode(near))
    s = syslog.select(F.col("source_file").alias("syslog_file"), F.col("line_no").alias("syslog_line_no"),
                      F.unix_micros("timestamp").alias("s_us"), *(F.col(c).alias("s_seq") for c in came))
    s = s.withColumn("bucket", F.floor(F.col("s_us") / F.lit(d)).cast("long"))
    diff = F.col("s_us") - F.col("a_us")
    return (a.join(s, "bucket").where(F.abs(diff) < F.lit(d))
            .select("source_file", "line_start", "syslog_file", "syslog_line_no",
                    _delay_seconds(diff).alias("delay"), *(F.greatest("a_seq", "s_seq").alias(c) for c in came)))


def fatal_anchors(events: DataFrame) -> DataFrame:
    """Distinct timed active fatal events, the anchors of syslog correlation."""
    return (events.where(~F.col("ignored") & F.col("level").isin(*FATAL_LEVELS)
                         & F.col("timestamp").isNotNull())
            .select("source_file", "line_start", "timestamp").distinct())


def fatal_syslog_correlate(events: DataFrame, syslog: DataFrame, threshold_seconds: float) -> DataFrame:
    """Every fatal event paired with the syslog lines strictly within the threshold."""
    return range_pairs(fatal_anchors(events), syslog, threshold_seconds)
