"""Repairing an event store: no second copies, and a template for every event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.templates import assign_templates
from logweave.plans.store import LogStore
from logweave.session import saved


def repaired_events(events: DataFrame, templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events without copies and with valid template ids, and the complete template table.

    Rows equal in every column are copies. Only events whose template is null or
    unknown are clustered, starting from the known templates; the others keep
    their id. The events have one more column, ``retemplated``.
    """
    distinct = events.distinct()
    valid = templates.select("template_id", F.lit(True).alias("_known"))
    marked = saved(distinct.join(valid, "template_id", "left"), "marked")
    lost = marked.where(F.col("_known").isNull()).drop("template_id", "_known")
    given, clusters = assign_templates(lost, seeds=templates)
    kept = marked.where("_known").select(*events.columns, F.lit(False).alias("retemplated"))
    return kept.unionByName(given.select(*events.columns, F.lit(True).alias("retemplated"))), clusters


def repair_store(store: LogStore, root: str) -> tuple[LogStore, DataFrame]:
    """A repaired copy of ``store`` at the new folder ``root``, and its events with ``retemplated``.

    The given store is only read, so it serves readers until they are pointed to
    the new one. There, templates are written first, and the events appear with
    one commit.
    """
    events, clusters = repaired_events(store.events(), store.templates())
    before = store.templates().select("template_id", F.col("template").alias("_old"), "updated_at")
    changed = F.coalesce(F.col("_old") != F.col("template"), F.lit(True))
    templates = clusters.join(before, "template_id", "left").select(
        "template_id", "template", F.when(changed, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"))
    events = saved(events, "repaired")
    return LogStore.create(store.spark, root, events=events.drop("retemplated"), templates=templates), events
