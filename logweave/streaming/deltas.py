"""The complete new lines that each capture of a growing log adds, as captures arrive.

State is one row per log: its generation, the byte offset up to which its text was
emitted, and its last capture's length and time. A rotation or a shorter body
starts a generation at offset 0. Captures must arrive in order; one older than its
log's last is ignored here (``streaming.captures`` takes them in any order).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators.snapshots import HTML_MARK, byte_slice, usable_end
from logweave.streaming.jobs import DEFAULT_TRIGGER_SECONDS, _start
from logweave.streaming.sink import CommittedSink

STATE_SCHEMA = "log_name string, generation long, offset long, length long, captured_at timestamp, seq long"
DELTA_SCHEMA = "log_name string, captured_at timestamp, generation long, start_offset long, delta string"


def _state(sink: CommittedSink) -> DataFrame:
    latest = F.max_by(F.struct("generation", "offset", "length", "captured_at"), "seq")
    return sink.read("state", STATE_SCHEMA).groupBy("log_name").agg(latest.alias("_s"))


def _advanced(captures: DataFrame, state: DataFrame) -> DataFrame:
    """New captures with their generation and the offset where what they add begins."""
    rows = (captures.join(state, "log_name", "left")
            .where(F.col("_s").isNull() | (F.col("captured_at") > F.col("_s.captured_at")))
            .withColumn("length", F.octet_length("body").cast("long"))
            .withColumn("end", usable_end(F.col("body")).cast("long")))
    order = Window.partitionBy("log_name").orderBy("captured_at")
    before = F.coalesce(F.lag("length").over(order), F.col("_s.length"))
    starts = before.isNotNull() & (F.col("rotated") | (F.col("length") < before))
    rows = rows.withColumn("_new", F.coalesce(starts, F.lit(False)).cast("long"))
    rows = rows.withColumn("generation", F.coalesce("_s.generation", F.lit(0)) + F.sum("_new").over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy("log_name", "generation").orderBy("captured_at").rowsBetween(Window.unboundedPreceding, -1)
    stored = F.when(F.col("generation") == F.col("_s.generation"), F.col("_s.offset"))
    return rows.withColumn("start_offset", F.coalesce(F.greatest(F.max("end").over(earlier), stored), F.lit(0)))


def run_deltas(stream: DataFrame, work_root: str, once: bool = True,
               trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> StreamingQuery:
    """Emit what arriving captures (``log_name, captured_at, rotated, body``) add; HTML captures are left out."""
    sink = CommittedSink(stream.sparkSession, f"{work_root}/sink")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            return
        captures = batch.where(~F.col("body").contains(HTML_MARK)).dropDuplicates(["log_name", "captured_at"])
        rows = _advanced(captures, _state(sink)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            delta = byte_slice(F.col("body"), F.col("start_offset"), F.col("end")).alias("delta")
            last = F.max(F.struct("captured_at", "generation", F.greatest("end", "start_offset").alias("offset"), "length"))
            sink.commit(batch_id, {
                "deltas": rows.where(F.col("end") > F.col("start_offset")).select(
                    "log_name", "captured_at", "generation", "start_offset", delta),
                "state": rows.groupBy("log_name").agg(last.alias("_l")).select(
                    "log_name", "_l.generation", "_l.offset", "_l.length", "_l.captured_at",
                    F.lit(batch_id).cast("long").alias("seq"))})
        finally:
            rows.unpersist()

    return _start(stream, per_batch, f"{work_root}/checkpoint", once, trigger_seconds)


def read_deltas(spark: SparkSession, work_root: str) -> DataFrame:
    return CommittedSink(spark, f"{work_root}/sink").read("deltas", DELTA_SCHEMA)
