"""Sinks: JSON Lines export and the plain-text reports.

Each function returns the rows it writes (so they can be checked or reused)
and, given a path, writes them with Spark's text writer; what it returns is then
read back, so the work behind it is done once. Rows are written in order: the frame is globally sorted, so the part files, read in
name order, hold the lines in order. A sink never replaces an existing path:
writing to one that exists fails, so give each run a new path.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.sequence import number_by_position, number_in_order
from logweave.functions.timestamps import parse_instant, utc_text
from logweave.operators.aggregates import top_template_examples, with_template_text
from logweave.operators.joins import syslog_near
from logweave.operators.listings import FATAL_LEVELS, in_window
from logweave.session import saved

JSON_KEYS = ["source_file", "line_start", "line_end", "timestamp", "timestamp_raw", "thread_id", "level",
             "logger", "method", "message", "stack_trace", "template_id", "template", "tags", "ignored"]


def iso_utc(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` in UTC."""
    return F.concat(utc_text(ts, "T"), F.lit("+00:00"))


def report_time(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff+00:00`` in UTC, or ``None``."""
    return F.coalesce(F.concat(utc_text(ts, " "), F.lit("+00:00")), F.lit("None"))


def write_lines(rows: DataFrame, path: str | None) -> DataFrame:
    """``rows``, also written in line order if there is a ``path``."""
    if path is not None:
        rows = saved(rows, "report")
        rows.orderBy("line_no").select("text").write.mode("errorifexists").text(path)
    return rows


def events_json(events: DataFrame, templates: DataFrame, path: str | None = None) -> DataFrame:
    """One compact JSON object per stored event, keys in a fixed order, nulls explicit."""
    joined = with_template_text(events, templates)
    fields = [iso_utc(F.col("timestamp")).alias("timestamp") if k == "timestamp" else F.col(k)
              for k in JSON_KEYS]
    out = joined.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))
    if path is not None:
        out.write.mode("errorifexists").text(path)
        return events.sparkSession.read.text(path, lineSep="\n").withColumnRenamed("value", "json")
    return out


def _event_line() -> Column:
    return F.concat(F.lit("  line "), F.col("line_start").cast("string"), F.lit(" at "),
                    report_time(F.col("timestamp")), F.lit(" ,"), F.col("level"), F.lit(": "),
                    F.col("message"))


def fatal_report(events: DataFrame, path: str | None = None) -> DataFrame:
    """One line per active fatal event, in file order."""
    rows = events.where(~F.col("ignored") & F.col("level").isin(*FATAL_LEVELS))
    numbered = number_by_position(rows, "source_file", "line_start", "line_no")
    out = numbered.select("line_no", _event_line().alias("text"))
    return write_lines(out, path)


def window_report(events: DataFrame, center: datetime | str, before: timedelta, after: timedelta,
                  path: str | None = None) -> DataFrame:
    """One line per event around a moment, ignored ones included, in file order."""
    rows = in_window(events, center, before, after)
    numbered = number_by_position(rows, "source_file", "line_start", "line_no")
    out = numbered.select("line_no", _event_line().alias("text"))
    return write_lines(out, path)


def top_templates_report(events: DataFrame, templates: DataFrame, n: int = 20,
                         path: str | None = None) -> DataFrame:
    """``  [#rank:id] xcount  template`` per top template."""
    top = top_template_examples(events, templates, n)
    first = (events.where(~F.col("ignored") & F.col("template_id").isNotNull())
             .groupBy("template_id").agg(F.min(F.struct("source_file", "line_start")).alias("_f")))
    # top holds at most n rows, so ranking them in one window is bounded.
    order = Window.orderBy(F.col("count").desc(), F.col("_f.source_file"), F.col("_f.line_start"))
    numbered = top.join(first, "template_id").withColumn("line_no", F.row_number().over(order).cast("long"))
    text = F.concat(F.lit("  [#"), F.col("line_no").cast("string"), F.lit(":"),
                    F.format_string("%2d", F.col("template_id")), F.lit("] x"), F.col("count").cast("string"),
                    F.lit("  "), F.coalesce(F.col("template"), F.lit("None")))
    out = numbered.select("line_no", text.alias("text"))
    return write_lines(out, path)


@F.pandas_udf(T.StringType())
def python_float_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip decimal of each double, as Python prints it."""
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))


def syslog_report(syslog: DataFrame, anchor: datetime | str, threshold_seconds: float,
                  folder: str | None = None) -> DataFrame:
    """``[delay: d] line`` per syslog line near a moment, earliest first."""
    near = syslog_near(syslog, anchor, threshold_seconds)
    grouped = near.withColumn("_sec", F.floor(F.col("delay")).cast("long"))
    numbered = number_in_order(grouped, "_sec", ["delay", "source_file", "line_no"], "line_no_out")
    out = numbered.select(F.col("line_no_out").alias("line_no"),
                          F.concat(F.lit("[delay: "), python_float_text(F.col("delay")), F.lit("] "),
                                   F.col("line")).alias("text"))
    if folder is not None:
        name = "sys-match-" + parse_instant(anchor).isoformat().replace(":", "-")
        return write_lines(out, f"{folder.rstrip('/')}/{name}")
    return out
