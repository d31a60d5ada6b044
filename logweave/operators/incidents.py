"""What happened around failures: precursors, incidents per host, silences and break-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.intervals import counts_up_to, neighbours, slot, with_run
from logweave.operators.joins import fatal_anchors
from logweave.operators.listings import FATAL_LEVELS
from logweave.sources.syslog import syslog_scan

SECOND = 1_000_000


def _micros(seconds: float) -> int:
    if seconds <= 0:
        raise ValueError("a time span must be longer than 0 seconds")
    return round(seconds * SECOND)


def _signed(*ends: tuple[Column, int]) -> Column:
    """Points to count up to, and whether their count is added or taken away."""
    return F.inline(F.array(*(F.struct(at.cast("long").alias("at"), F.lit(sign).alias("sign")) for at, sign in ends)))


def failure_precursors(events: DataFrame, within_seconds: float = 3600) -> DataFrame:
    """For each kind of failure the templates that come before it in the same log, against how often they come before any event.

    ``lift`` says how many times likelier the precursor is before this failure. An
    event counts once however many events of the precursor came before it.
    """
    width = _micros(within_seconds)
    rows = (events.where(~F.col("ignored") & F.col("timestamp").isNotNull() & F.col("template_id").isNotNull())
            .select("source_file", "line_start", F.unix_micros("timestamp").alias("at"), "template_id", "level").distinct()
            .withColumn("slot", slot(width)))
    near = neighbours(rows.select("source_file", F.col("template_id").alias("precursor_id"), "at"),
                      ["source_file", "precursor_id"], width)
    fatal = rows.where(F.col("level").isin(*FATAL_LEVELS)).groupBy("source_file", "slot", "at", "template_id").count()
    before = (F.col("earlier") >= F.col("at") - width) | (F.col("first") < F.col("at"))
    preceded = (fatal.join(near, ["source_file", "slot"]).where(before)
                .groupBy("template_id", "precursor_id").agg(F.sum("count").alias("preceded")))

    # Of all events in a slot, those up to `earlier + width` and those after `first` are preceded.
    slot_end = (F.col("slot") + 1) * width - 1
    ends = near.select("source_file", "precursor_id", "slot", _signed(
        (F.when(F.col("earlier").isNotNull(), F.least(F.col("earlier") + width, F.coalesce("first", slot_end))), 1),
        (F.when(F.col("first").isNotNull(), slot_end), 1), (F.col("first"), -1))).where(F.col("at").isNotNull())
    counted = counts_up_to(ends, rows.select("source_file", "slot", "at", F.lit(1).alias("n")), ["source_file", "slot"], width)
    usual = counted.groupBy("precursor_id").agg(F.sum(F.col("total") * F.col("sign")).alias("_usual"))

    failures = fatal.groupBy("template_id").agg(F.sum("count").alias("fatal_events"))
    share, base = F.col("preceded") / F.col("fatal_events"), F.col("_usual") / rows.select(F.count(F.lit(1))).scalar()
    return (preceded.join(failures, "template_id").join(usual, "precursor_id")
            .select("template_id", "precursor_id", "fatal_events", "preceded", share.alias("share"),
                    base.alias("base_share"), (share / base).alias("lift")))


def host_of(path: Column) -> Column:
    """The host whose folder a log lies in: the path's third component, or the whole path if it has fewer."""
    return F.coalesce(F.get(F.filter(F.split(path, "/"), lambda x: x != ""), 2), path)


def host_incidents(events: DataFrame, syslog_lines: DataFrame, gap_seconds: float = 600, margin_seconds: float = 60) -> DataFrame:
    """Each host's fatal events as incidents, with the number of lines that its own syslog wrote around each."""
    margin = round(margin_seconds * SECOND)
    anchors = fatal_anchors(events).select(
        host_of(F.col("source_file")).alias("host"), F.unix_micros("timestamp").alias("at"), "source_file", "line_start")
    incidents = with_run(anchors, ["host"], _micros(gap_seconds)).groupBy("host", "run").agg(
        F.min("at").alias("_from"), F.max("at").alias("_to"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("source_file").alias("files"), F.min(F.struct("at", "source_file", "line_start")).alias("_first")).drop("run")
    lines = syslog_scan(syslog_lines).select(
        host_of(F.col("source_file")).alias("host"), F.unix_micros("timestamp").alias("at"), F.lit(1).alias("n"))
    ends = incidents.select("*", _signed((F.col("_to") + margin, 1), (F.col("_from") - margin - 1, -1)))
    return (counts_up_to(ends, lines, ["host"]).groupBy(*incidents.columns)
            .agg(F.sum(F.col("total") * F.col("sign")).alias("syslog_lines"))
            .select("host", F.timestamp_micros("_from").alias("started_at"), F.timestamp_micros("_to").alias("ended_at"),
                    "events", "files", F.col("_first.source_file").alias("first_file"),
                    F.col("_first.line_start").alias("first_line_start"), "syslog_lines"))


def file_gaps(events: DataFrame, threshold_seconds: float = 43200) -> DataFrame:
    """Per log the silences longer than the threshold, with the last line before and the first line after each."""
    width = _micros(threshold_seconds)
    rows = events.where(F.col("timestamp").isNotNull()).select("source_file", F.unix_micros("timestamp").alias("at"), "line_start")
    # No silence that long fits in a slot, so each lies between one slot's last event and the next slot's first.
    ends = rows.groupBy("source_file", slot(width).alias("slot")).agg(
        F.min(F.struct("at", "line_start")).alias("first"), F.max(F.struct("at", "line_start")).alias("last"))
    after = F.lead("first").over(Window.partitionBy("source_file").orderBy("slot"))
    length = F.col("after.at") - F.col("last.at")
    return (ends.withColumn("after", after).where(length > width)
            .select("source_file", F.timestamp_micros("last.at").alias("gap_start"), F.timestamp_micros("after.at").alias("gap_end"),
                    (length / F.lit(float(SECOND))).alias("gap_seconds"), F.col("last.line_start").alias("line_before"),
                    F.col("after.line_start").alias("line_after")))


# Groups: how often the message was repeated, user, address. A user may be empty or contain ' from '.
FAILED = r"(?s)^(?:message repeated ([0-9]+) times: \[ )?Failed password for (.*) from ([^ ]+) port [0-9]+ ssh2"
# Groups: method, user, address.
ACCEPTED = r"(?s)^Accepted ([^ ]+) for (.*) from ([^ ]+) port [0-9]+ ssh2"


def security_alerts(auth_lines: DataFrame, least_failures: int = 5, within_seconds: float = 600) -> DataFrame:
    """Sign-ins accepted from an address with many failures shortly before, on any host and for any user."""
    width = _micros(within_seconds)
    lines = syslog_scan(auth_lines).where(F.col("system").rlike(r" sshd\[[0-9]+\]\z")).select(
        "source_file", "line_no", "timestamp", F.unix_micros("timestamp").alias("at"), "message")

    def group(pattern: str, i: int) -> Column:
        return F.regexp_extract("message", pattern, i)

    repeats = F.coalesce(group(FAILED, 1).try_cast("long"), F.lit(1))
    failed = lines.where(F.col("message").rlike(FAILED)).select(
        "at", F.col("source_file").alias("host_file"), group(FAILED, 3).alias("address"), repeats.alias("n"))
    accepted = lines.where(F.col("message").rlike(ACCEPTED)).select(
        "source_file", "line_no", "timestamp", F.col("at").alias("_at"), group(ACCEPTED, 2).alias("user_name"),
        group(ACCEPTED, 3).alias("address"))
    ends = accepted.select("*", _signed((F.col("_at"), 1), (F.col("_at") - width - 1, -1)))
    alerts = (counts_up_to(ends, failed, ["address"]).groupBy(*accepted.columns)
              .agg(F.sum(F.col("total") * F.col("sign")).alias("failures")).where(F.col("failures") >= least_failures))
    near = neighbours(failed, ["address", "host_file"], width)
    before = (F.col("earlier") >= F.col("_at") - width) | (F.col("first") <= F.col("_at"))
    return (alerts.withColumn("slot", slot(width, "_at")).join(near, ["address", "slot"]).where(before)
            .groupBy("source_file", "line_no", "timestamp", "user_name", "address", "failures")
            .agg(F.count(F.lit(1)).alias("hosts")))
