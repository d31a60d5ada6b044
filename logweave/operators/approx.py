"""Approximate aggregates for very large stores.

``approx_top_templates`` keeps a Misra-Gries summary of at most ``counters``
template ids per task: each Arrow batch is counted with pandas, folded into
the summary, and only the summaries are shuffled and summed. The summed
counts under-estimate by at most N / (counters + 1) in total, so with the
default 1,000 counters every estimate is within 0.001 N and every template
clearly above the n-th count is kept. Distinct counts use HyperLogLog++.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_COUNTERS = 1000
DISTINCT_RSD = 0.01


def _misra_gries(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[int, int] = {}
        for pdf in batches:
            for key, n in pdf["template_id"].value_counts().items():
                summary[int(key)] = summary.get(int(key), 0) + int(n)
            if len(summary) > counters:
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        yield pd.DataFrame({"template_id": list(summary), "approx_count": list(summary.values())},
                           dtype="int64")
    return run


def approx_top_templates(events: DataFrame, n: int = 20, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Approximate top-n templates by active event count, in bounded memory per task."""
    ids = events.where(~F.col("ignored") & F.col("template_id").isNotNull()).select("template_id")
    summaries = ids.mapInPandas(_misra_gries(counters), "template_id long, approx_count long")
    merged = summaries.groupBy("template_id").agg(F.sum("approx_count").cast("long").alias("approx_count"))
    return merged.orderBy(F.col("approx_count").desc(), "template_id").limit(n)


def approx_template_file_counts(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct files per template among active events."""
    return (events.where(~F.col("ignored") & F.col("template_id").isNotNull())
            .groupBy("template_id")
            .agg(F.approx_count_distinct("source_file", rsd).cast("long").alias("approx_files")))


def approx_distinct_messages(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per logger: exact event count and approximate distinct messages."""
    return (events.groupBy("logger")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("message", rsd).cast("long").alias("approx_messages")))
