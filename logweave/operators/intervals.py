"""Questions about times close to other times, answered without pairing rows.

Time is cut into slots as wide as the distance asked about. Two times in one slot
are always close enough and times two slots apart never are, so a slot's first and
last time say what its neighbours need to know. Only such summaries are ordered as
a whole; a file, host or address with very many rows is worked on slot by slot.

Times are columns named ``at``, in microseconds; widths are microseconds too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def slot(width: int, at: str = "at") -> Column:
    return F.floor(F.col(at) / F.lit(width)).cast("long")


def counts_up_to(points: DataFrame, events: DataFrame, by: list[str], width: int = HOUR) -> DataFrame:
    """``points`` with ``total``: the sum of ``n`` over the events with the same ``by`` up to and including its time."""
    summed = events.groupBy(*by, "at").agg(F.sum("n").alias("n"))
    rows = (points.withColumn("_point", F.lit(True)).withColumn("n", F.lit(0).cast("long"))
            .unionByName(summed.withColumn("_point", F.lit(False)), allowMissingColumns=True)
            .withColumn("_slot", slot(width)))
    earlier = Window.partitionBy(*by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*by, "_slot").agg(F.sum("n").alias("_n"))
              .select(*by, "_slot", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    # Events come before points of the same time.
    so_far = Window.partitionBy(*by, "_slot").orderBy("at", "_point").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_here", F.sum("n").over(so_far)).where("_point").join(before, [*by, "_slot"])
            .select(*points.columns, (F.col("_before") + F.col("_here")).cast("long").alias("total")))


def neighbours(rows: DataFrame, by: list[str], width: int) -> DataFrame:
    """For each slot that holds a row of ``by`` or follows one that does: ``earlier``, the last time in the slot before,
    and ``first``, the first time in the slot itself.

    A row at time t of that slot has one of ``by`` at most ``width`` before it if
    ``earlier >= t - width`` or ``first`` is before t.
    """
    seen = rows.groupBy(*by, slot(width).alias("slot")).agg(F.min("at").alias("_first"), F.max("at").alias("_last"))
    none = F.lit(None).cast("long")
    here = seen.select(*by, "slot", none.alias("earlier"), F.col("_first").alias("first"))
    after = seen.select(*by, F.col("slot") + 1, F.col("_last"), none)
    return here.union(after).groupBy(*by, "slot").agg(F.max("earlier").alias("earlier"), F.min("first").alias("first"))


def with_run(rows: DataFrame, by: list[str], width: int) -> DataFrame:
    """``rows`` with ``run``: times of the same ``by`` are in one run while none is more than ``width`` after the one before."""
    rows = rows.withColumn("_slot", slot(width))
    order = Window.partitionBy(*by).orderBy("_slot")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(order) > width, F.lit(True)).cast("long")
    runs = (rows.groupBy(*by, "_slot").agg(F.min("at").alias("_first"), F.max("at").alias("_last"))
            .withColumn("_starts", starts)
            .select(*by, "_slot", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("run")))
    return rows.join(runs, [*by, "_slot"]).drop("_slot")
