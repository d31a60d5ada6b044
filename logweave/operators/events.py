"""From raw log lines to multi-line events.

A header line opens an event; every later line of the same file joins it until
the next header. Lines before a file's first header belong to no event.

Finding each line's header is a running maximum in line order. A plain window
per file would put a whole file, and the controller log is a large share of
all lines, into one task. Instead each file is cut into chunks of
``chunk_lines`` lines: the running maximum is taken per chunk, and lines
before the first header of a chunk take the last header of any earlier chunk
from a small per-chunk summary. Events are assembled inside their chunk's
partition; only the last event of each chunk, which may run past its edge, is
gathered separately, and the summary alone tells which lines that takes. All
lines move through one exchange, which every step reuses. The result is
the same for any split of the input, and a line never joins another file's
event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.once import with_struct_once
from logweave.functions.text import PY_WHITESPACE_CLASS, is_blank, strip_whitespace
from logweave.functions.timestamps import log_time_to_instant

# Header grammar, anchored at the line start: time with exactly three fraction
# digits and a +HHMM offset, [id=digits], an upper-case level, a logger with
# no '#', ':' or white space, an optional '#method' of word characters, then
# ':' and the message. (?s)(?U) make '.', '\w', '\d' and '\s' match as in
# Python's re on a single line.
_WS = f"[{PY_WHITESPACE_CLASS}]"
_HEADER_START = (
    r"(?s)(?U)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4})"
    + _WS + r"+\[id=(\d+)\]"
    + _WS + r"+([A-Z]+)"
    + _WS + f"+([^#:{PY_WHITESPACE_CLASS}]+)"
    + r"(?:#(\w+))?"
    + ":"
)
HEADER_PATTERN = _HEADER_START + _WS + r"?(.*)$"

# A different header grammar can be passed as ``pattern``: it must capture, in
# order, the time text, thread id, level, logger, method (optional) and message.

DEFAULT_CHUNK_LINES = 1 << 16

PARSED_EVENT_COLUMNS = [
    "source_file", "line_start", "line_end", "timestamp", "timestamp_raw",
    "thread_id", "level", "logger", "method", "message", "stack_trace", "raw",
]


def clean_lines(lines: DataFrame, file_cols: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Drop one leading byte-order mark from line 1 and one trailing CR from each line."""
    raw = F.col("line")
    line = F.when(raw.endswith("\r"), F.expr("substring(line, 1, char_length(line) - 1)")).otherwise(raw)
    line = F.when((F.col("line_no") == 1) & line.startswith("\ufeff"), F.substring(line, 2, 1 << 30)) \
        .otherwise(line)
    return lines.select(*file_cols, "line_no", line.alias("line"))


def is_header(line: Column, pattern: str = HEADER_PATTERN) -> Column:
    if pattern == HEADER_PATTERN:
        # Any text may follow the start, so the message need not be matched.
        return line.contains("[id=") & line.rlike(_HEADER_START)
    return line.rlike(pattern)


# Separates the captured groups when a header is rewritten in one regex pass.
_SEP = "\u0001"


def header_groups(line: Column, pattern: str = HEADER_PATTERN) -> Column:
    """The six captured groups of a header line, from a single regex evaluation.

    The line is rewritten to its groups joined by a separator; a line that
    already holds the separator falls back to one extraction per group.
    """
    fast = F.split(F.regexp_replace(line, pattern, _SEP.join(f"${i}" for i in range(1, 7))), _SEP, -1)
    slow = F.array(*[F.regexp_extract(line, pattern, i) for i in range(1, 7)])
    return F.when(line.contains(_SEP), slow).otherwise(fast)


def header_fields(line: Column) -> list[Column]:
    """Columns extracted from a header line."""
    return fields_from_groups(header_groups(line))


def fields_from_groups(g: Column) -> list[Column]:
    """Header columns from the array of ``header_groups``."""
    def group(i: int) -> Column:
        return F.get(g, i - 1)

    raw_time = group(1)
    return [
        log_time_to_instant(raw_time).alias("timestamp"),
        raw_time.alias("timestamp_raw"),
        group(2).alias("thread_id"),
        group(3).alias("level"),
        group(4).alias("logger"),
        F.nullif(group(5), F.lit("")).alias("method"),
        strip_whitespace(group(6)).alias("message"),
    ]


def header_extract(lines: DataFrame, pattern: str = HEADER_PATTERN) -> DataFrame:
    """One row per header line with its parsed fields."""
    cleaned = clean_lines(lines)
    headers = cleaned.where(is_header(F.col("line"), pattern)).select(
        "source_file", "line_no", header_groups(F.col("line"), pattern).alias("_g"))
    return with_struct_once(headers, "_h", F.struct(*fields_from_groups(F.col("_g"))),
                            keep=["source_file", "line_no"]).select("source_file", "line_no", "_h.*")


def _chunked(lines: DataFrame, chunk_lines: int, file_cols: tuple[str, ...], pattern: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned lines with their ``chunk`` and ``is_header``, and a row per chunk.

    That row has the chunk's ``first_header`` and ``last_header``, and as ``carry_in``
    the last header of any earlier chunk of its file.
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long")
    files = list(file_cols)
    # Hash-partition by (file, chunk) before the regex: the window and the
    # per-chunk summary need exactly this partitioning, and the header test
    # then runs in parallel however few input splits there are.
    # The keys are never null; saying so up front keeps all uses of this
    # exchange identical, so Spark reuses it instead of shuffling again.
    keys_present = F.col("line_no").isNotNull() & chunk.isNotNull()
    for c in files:
        keys_present = keys_present & F.col(c).isNotNull()
    # An alias with metadata stays in every branch, where the optimizer would drop a plain one from some.
    named = [F.col(c).alias(c, metadata={"names": "file"}) for c in files]
    marked = (clean_lines(lines, file_cols).select(*named, "line_no", "line").where(keys_present).withColumn("chunk", chunk)
              .repartition(*files, "chunk")
              .withColumn("is_header", is_header(F.col("line"), pattern)))
    earlier = Window.partitionBy(*files).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = (marked.groupBy(*files, "chunk")
              .agg(F.min(_header_no()).alias("first_header"), F.max(_header_no()).alias("last_header"))
              .withColumn("carry_in", F.max("last_header").over(earlier)))
    return marked, chunks


def _header_no() -> Column:
    return F.when(F.col("is_header"), F.col("line_no"))


def _with_local_start(marked: DataFrame, files: list[str]) -> DataFrame:
    """Lines with ``local_start``, the last header so far in their chunk."""
    return marked.withColumn("local_start", F.max(_header_no()).over(Window.partitionBy(*files, "chunk").orderBy("line_no")))


def assign_event_starts(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                        file_cols: tuple[str, ...] = ("source_file",),
                        pattern: str = HEADER_PATTERN) -> DataFrame:
    """Cleaned lines with ``is_header`` and ``line_start`` (null for preamble).

    ``file_cols`` name the columns that identify one file.
    """
    files = list(file_cols)
    marked, chunks = _chunked(lines, chunk_lines, file_cols, pattern)
    return (_with_local_start(marked, files).join(chunks, [*files, "chunk"], "left")
            .withColumn("line_start", F.coalesce("local_start", "carry_in"))
            .drop("local_start", "first_header", "last_header", "carry_in"))


def parse_events(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                 file_cols: tuple[str, ...] = ("source_file",), pattern: str = HEADER_PATTERN) -> DataFrame:
    """Raw lines ``(source_file, line_no, line)`` to one row per event.

    ``stack_trace`` holds the non-blank continuation lines joined by LF (null if
    none) and ``raw`` the header and every continuation line.
    """
    files = list(file_cols)
    marked, chunks = _chunked(lines, chunk_lines, file_cols, pattern)
    # The lines are already partitioned by (file, chunk), so events that end in
    # their chunk are put together there, with no exchange. Only a chunk's last
    # event can run on into later chunks; its lines alone are gathered by event.
    inside = (_with_local_start(marked, files).withColumnRenamed("local_start", "line_start")
              .join(chunks, [*files, "chunk"]).where(F.col("line_start") < F.col("last_header")))
    # These lines come before their chunk's first header or after its last.
    runs_on = F.col("line_no") >= F.col("last_header")
    edges = (marked.join(chunks, [*files, "chunk"])
             .where(F.col("first_header").isNull() | (F.col("line_no") < F.col("first_header")) | runs_on)
             .withColumn("line_start", F.when(runs_on, F.col("last_header")).otherwise(F.col("carry_in")))
             .where(F.col("line_start").isNotNull()))
    event = [F.max("line_no").alias("line_end"), F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("body")]
    grouped = (inside.groupBy(*files, "chunk", "line_start").agg(*event).drop("chunk")
               .unionByName(edges.groupBy(*files, "line_start").agg(*event)))
    header = F.col("body")[0]["line"]
    continuation = F.transform(F.slice(F.col("body"), 2, 1 << 30), lambda x: x["line"])
    stack = F.filter(continuation, lambda x: ~is_blank(x))
    # The groups are computed in their own projection, then every field is
    # built from them once, so filters on the fields never repeat the regex.
    grouped = grouped.select(*file_cols, "line_start", "line_end", header_groups(header, pattern).alias("_g"),
                             F.when(F.size(stack) > 0, F.array_join(stack, "\n")).alias("stack_trace"),
                             F.array_join(F.transform(F.col("body"), lambda x: x["line"]), "\n").alias("raw"))
    fields = F.struct(*fields_from_groups(F.col("_g")), F.col("stack_trace"), F.col("raw"))
    parsed = with_struct_once(grouped, "_e", fields, keep=[*file_cols, "line_start", "line_end"])
    return parsed.select(*file_cols, "line_start", "line_end", "_e.*")


def parse_rejects(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                  pattern: str = HEADER_PATTERN) -> DataFrame:
    """Lines parsing drops or cannot date: preamble lines and headers with impossible times."""
    starts = assign_event_starts(lines, chunk_lines, pattern=pattern)
    # A header starts with its 28-character time text.
    header_time = log_time_to_instant(F.substring(F.col("line"), 1, 28))
    reason = (F.when(F.col("line_start").isNull(), F.lit("preamble"))
              .when(F.col("is_header") & header_time.isNull(), F.lit("bad_time")))
    return (starts.select("source_file", "line_no", reason.alias("reason"), "line")
            .where(F.col("reason").isNotNull()))


def rejects_from_events(lines: DataFrame, events: DataFrame,
                        file_cols: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """The rows of ``parse_rejects`` derived from already parsed events.

    Preamble lines are those before a file's first event (every line of a
    file without events); undated headers are the first lines of events with
    no timestamp. Only a small per-file table meets the lines, so no second
    window runs over them.
    """
    files = list(file_cols)
    first = events.groupBy(*files).agg(F.min("line_start").alias("_first"))
    cleaned = clean_lines(lines, file_cols)
    preamble = (cleaned.join(F.broadcast(first), files, "left")
                .where(F.col("_first").isNull() | (F.col("line_no") < F.col("_first")))
                .select(*files, "line_no", F.lit("preamble").alias("reason"), "line"))
    bad_time = (events.where(F.col("timestamp").isNull())
                .select(*files, F.col("line_start").alias("line_no"), F.lit("bad_time").alias("reason"),
                        F.substring_index(F.col("raw"), "\n", 1).alias("line")))
    return preamble.unionByName(bad_time)
