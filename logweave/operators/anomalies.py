"""Unusual patterns and issue ranking.

``detect_anomalies`` flags three kinds of findings, each from plain
aggregations (no per-event Python):

- ``template_burst``: an hour in which a template's active count is far above
  its norm in all other hours of the data, silent ones included (mean plus
  ``z`` standard deviations, one event at least, and ``min_count`` events);
- ``new_template``: a template whose first active event falls in the last
  ``recent_hours`` of the data's time range, i.e. a new kind of message;
- ``syslog_burst``: an hour in which a host's syslog volume is far above
  that host's norm in all other hours.

``prioritize_issues`` ranks templates of active events by the worst level
they carry, and those of one level by impact (events, files, recency).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.sequence import number_in_order
from logweave.operators.aggregates import utc_hour, with_template_text

FINDING_COLUMNS = ["kind", "subject", "window_start", "count", "baseline", "score", "detail"]

# Severity weight of each level name; other levels weigh 0.
LEVEL_WEIGHTS = {"FATAL": 5, "SEVERE": 4, "ERROR": 3, "WARNING": 2, "INFO": 1}


def _bursts(hourly: DataFrame, subject: str, kind: str, z: float, min_count: int) -> DataFrame:
    hour = F.unix_seconds("window_start") / 3600
    span = hourly.select(F.max(hour) - F.min(hour) + 1).scalar()
    stats = hourly.groupBy(subject).agg(F.sum("count").alias("_sum"),
                                        F.sum(F.col("count") * F.col("count")).alias("_squares"))
    others = F.greatest(span - 1, F.lit(1))
    mean = (F.col("_sum") - F.col("count")) / others
    variance = (F.col("_squares") - F.col("count") * F.col("count")) / others - F.col("_mean") * F.col("_mean")
    score = (F.col("count") - F.col("_mean")) / F.greatest(F.sqrt(F.greatest(variance, F.lit(0.0))), F.lit(1.0))
    return (hourly.join(stats, subject).withColumn("_mean", mean).withColumn("_score", score)
            .where((F.col("count") >= min_count) & (F.col("_score") > z))
            .select(F.lit(kind).alias("kind"), F.col(subject).cast("string").alias("subject"),
                    "window_start", F.col("count").cast("long").alias("count"),
                    F.col("_mean").alias("baseline"), F.col("_score").alias("score"),
                    F.format_string("%d events against %.2f in other hours", F.col("count"),
                                    F.col("_mean")).alias("detail")))


def detect_anomalies(events: DataFrame, syslog: DataFrame, z: float = 3.0, min_count: int = 5,
                     recent_hours: float = 24.0) -> DataFrame:
    """Template bursts, new templates and syslog bursts, as one findings table."""
    active = events.where(~F.col("ignored") & F.col("template_id").isNotNull()
                          & F.col("timestamp").isNotNull())
    hourly = (active.groupBy("template_id", utc_hour(F.col("timestamp")).alias("window_start"))
              .agg(F.count(F.lit(1)).alias("count")))
    bursts = _bursts(hourly, "template_id", "template_burst", z, min_count)

    latest = events.select(F.max("timestamp")).scalar()
    first = active.groupBy("template_id").agg(F.min("timestamp").alias("first_seen"),
                                              F.count(F.lit(1)).alias("count"))
    cutoff = latest - F.make_interval(hours=F.lit(0), mins=F.lit(int(recent_hours * 60)))
    new = (first.where(F.col("first_seen") > cutoff)
           .select(F.lit("new_template").alias("kind"), F.col("template_id").cast("string").alias("subject"),
                   utc_hour(F.col("first_seen")).alias("window_start"), F.col("count").cast("long"),
                   F.lit(None).cast("double").alias("baseline"), F.lit(None).cast("double").alias("score"),
                   F.concat(F.lit("first seen "), F.col("first_seen").cast("string")).alias("detail")))

    host_hourly = (syslog.groupBy("source_file", utc_hour(F.col("timestamp")).alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("count")))
    sys_bursts = _bursts(host_hourly, "source_file", "syslog_burst", z, min_count)
    return bursts.unionByName(new).unionByName(sys_bursts).select(*FINDING_COLUMNS)


def level_weight(level):
    expr = F.lit(0)
    for name, weight in LEVEL_WEIGHTS.items():
        expr = F.when(level == F.lit(name), F.lit(weight)).otherwise(expr)
    return expr


def prioritize_issues(events: DataFrame, templates: DataFrame) -> DataFrame:
    """Templates of active events ranked by severity, volume, spread and recency."""
    active = events.where(~F.col("ignored") & F.col("template_id").isNotNull())
    latest = events.select(F.max("timestamp")).scalar()
    per = (active.groupBy("template_id")
           .agg(F.max(F.struct(level_weight(F.col("level")).alias("w"), F.col("level"))).alias("_worst"),
                F.count(F.lit(1)).alias("events"), F.count_distinct("source_file").alias("files"),
                F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    age_days = (F.unix_micros(latest) - F.unix_micros("last_seen")) / F.lit(86_400_000_000.0)
    recency = F.lit(1.0) / (F.lit(1.0) + F.coalesce(age_days, F.lit(30.0)) / F.lit(7.0))
    score = (F.col("_worst.w") * F.log1p("events") * (F.lit(1.0) + F.log1p("files")) * (F.lit(0.5) + recency))
    # No score reaches a million, so bands never mix levels.
    scored = per.withColumn("score", score).withColumn(
        "_band", F.floor(-1000 * (F.col("_worst.w") * 1_000_000 + F.col("score"))).cast("long"))
    # Ranked through score bands, so no single task sorts every template.
    ranked = number_in_order(scored, "_band", [F.col("score").desc(), F.col("template_id")], "rank")
    return with_template_text(ranked, templates).select(
        "rank", "template_id", "template", F.col("_worst.level").alias("worst_level"), "events", "files",
        "first_seen", "last_seen", "score").orderBy("rank")
