"""Explicit schemas of the tables logweave reads and writes.

Schemas are declared once here and never inferred.
"""

from pyspark.sql import types as T

LINES = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

EVENTS = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_start", T.LongType(), False),
    T.StructField("line_end", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_raw", T.StringType(), False),
    T.StructField("thread_id", T.StringType(), False),
    T.StructField("level", T.StringType(), False),
    T.StructField("logger", T.StringType(), False),
    T.StructField("method", T.StringType(), True),
    T.StructField("message", T.StringType(), False),
    T.StructField("stack_trace", T.StringType(), True),
    T.StructField("template_id", T.LongType(), True),
    T.StructField("tags", T.ArrayType(T.StringType()), False),
    T.StructField("ignored", T.BooleanType(), False),
])

EVENT_COLUMNS = [f.name for f in EVENTS.fields]

TEMPLATES = T.StructType([
    T.StructField("template_id", T.LongType(), False),
    T.StructField("template", T.StringType(), False),
    T.StructField("updated_at", T.TimestampType(), False),
])

RULES = T.StructType([
    T.StructField("ruleset", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("level", T.StringType(), True),
    T.StructField("logger_regex", T.StringType(), True),
    T.StructField("template_id", T.LongType(), True),
    T.StructField("message_regex", T.StringType(), True),
    T.StructField("stack_regex", T.StringType(), True),
    T.StructField("tag", T.StringType(), True),
    T.StructField("set_level", T.StringType(), True),
])

LISTING = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("is_dir", T.BooleanType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
])

SYSLOG_LINES = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

TEMPLATE_VERSIONS = T.StructType([
    T.StructField("template_id", T.LongType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("template", T.StringType(), False),
    T.StructField("updated_at", T.TimestampType(), False),
])

SNAPSHOTS = T.StructType([
    T.StructField("log_name", T.StringType(), False),
    T.StructField("captured_at", T.TimestampType(), False),
    T.StructField("rotated", T.BooleanType(), False),
    T.StructField("body", T.StringType(), False),
])

TABLES = {
    "log_lines": LINES,
    "log_events": EVENTS,
    "log_templates": TEMPLATES,
    "log_rules": RULES,
    "log_listing": LISTING,
    "syslog_lines": SYSLOG_LINES,
    "log_snapshots": SNAPSHOTS,
    "log_template_versions": TEMPLATE_VERSIONS,
    "auth_lines": SYSLOG_LINES,
}
