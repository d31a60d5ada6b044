"""Syslog text to a table of time, system and message.

A line is kept when, from its start, it has ``YYYY-MM-DDTHH:MM:SS``, a dot and
one or more fraction digits, a ``±HH:MM`` offset, a space, a system part that
ends in ``[digits]`` or ``[]``, then ``': '`` and the message. The system part
is greedy, so it runs to the last bracket pair followed by ``': '``. Other
lines, including ``Z`` offsets and impossible dates, are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.once import with_struct_once

SYSLOG_PATTERN = (r"(?s)(?U)^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})\.(\d+)([+-])(\d\d):(\d\d) "
                  r"(.*\[\d*\]): (.*)")

_MICROS_PER_MINUTE = 60_000_000


_SEP = "\u0001"


def _groups(line):
    """The seven captured groups from one regex evaluation (one per group if the line holds the separator)."""
    fast = F.split(F.regexp_replace(line, SYSLOG_PATTERN, _SEP.join(f"${i}" for i in range(1, 8))), _SEP, -1)
    slow = F.array(*[F.regexp_extract(line, SYSLOG_PATTERN, i) for i in range(1, 8)])
    return F.when(line.contains(_SEP), slow).otherwise(fast)


def syslog_scan(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, line`` to ``source_file, line_no, timestamp, system, message, line``."""
    matched = lines.where(F.col("line").rlike(SYSLOG_PATTERN)).withColumn("_g", _groups(F.col("line")))

    def group(i: int):
        return F.get(F.col("_g"), i - 1)

    wall = F.try_to_timestamp(F.concat(group(1), F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    micros = F.rpad(F.substring(group(2), 1, 6), 6, "0").try_cast("long")
    off_h, off_m = group(4).try_cast("long"), group(5).try_cast("long")
    sign = F.when(group(3) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (off_h * 60 + off_m) * F.lit(_MICROS_PER_MINUTE)
    ts = F.when(wall.isNotNull() & micros.isNotNull() & (off_h <= 23) & (off_m <= 59),
                F.timestamp_micros(F.unix_micros(wall) + micros - offset))
    fields = F.struct(ts.alias("timestamp"), group(6).alias("system"), group(7).alias("message"))
    parsed = with_struct_once(matched, "_r", fields, keep=["source_file", "line_no", "line"])
    return (parsed.where(F.col("_r.timestamp").isNotNull())
            .select("source_file", "line_no", "_r.timestamp", "_r.system", "_r.message", "line"))


def read_syslog(spark, paths, glob: str | None = None) -> DataFrame:
    """Parsed syslog lines of the files under ``paths``."""
    from logweave.sources.text import read_log_text
    return syslog_scan(read_log_text(spark, paths, glob))
