"""What happened in the event store, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.aggregates import with_template_text
from logweave.operators.listings import FATAL_LEVELS

_DAY = 86_400_000_000


def daily_digest(events: DataFrame, templates: DataFrame) -> DataFrame:
    """One row per UTC day from the first event to the last, days without events included.

    ``new_templates`` counts templates on the day of their earliest active event;
    the leading failure is the template with most fatal events, the smallest id on ties.
    """
    active = ~F.col("ignored")
    rows = events.where(F.col("timestamp").isNotNull()).select(
        F.floor(F.unix_micros("timestamp") / _DAY).cast("int").alias("d"), "source_file", "template_id", active.alias("active"),
        (active & F.col("level").isin(*FATAL_LEVELS)).alias("fatal"))
    counts = rows.groupBy("d").agg(
        F.count_if("active").alias("events"), F.count_if(~F.col("active")).alias("ignored_events"),
        F.count_if("fatal").alias("fatal_events"), F.count_distinct(F.when(F.col("active"), F.col("source_file"))).alias("files"))
    new = (rows.where(F.col("active") & F.col("template_id").isNotNull()).groupBy("template_id").agg(F.min("d").alias("d"))
           .groupBy("d").agg(F.count(F.lit(1)).alias("new_templates")))
    leading = (rows.where(F.col("fatal") & F.col("template_id").isNotNull()).groupBy("d", "template_id").count()
               .groupBy("d").agg(F.max(F.struct("count", (-F.col("template_id")).alias("minus_id"))).alias("_top"))
               .select("d", (-F.col("_top.minus_id")).alias("template_id")))
    days = rows.agg(F.min("d").alias("a"), F.max("d").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("d"))
    # One row per day from here on.
    numbers = ["events", "ignored_events", "fatal_events", "files", "new_templates"]
    found = days.join(counts, "d", "left").join(new, "d", "left").join(leading, "d", "left").fillna(0, numbers)
    change = F.col("fatal_events") - F.lag("fatal_events").over(Window.orderBy("d"))
    return with_template_text(found.withColumn("fatal_change", change), templates).select(
        F.date_from_unix_date("d").alias("day"), "events", "ignored_events", "fatal_events", "fatal_change", "files", "new_templates",
        F.col("template_id").alias("top_fatal_template_id"), F.col("template").alias("top_fatal_template"))
