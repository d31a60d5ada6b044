"""Ad-hoc SQL over the event and template tables.

The tables are registered as the temporary views ``log_events`` and
``log_templates``; parameters are bound by Spark (named ``:name`` markers),
never formatted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Default query: active events per template for one level, largest first.
DEFAULT_QUERY = """
SELECT e.template_id, t.template, count(*) AS events
FROM log_events e LEFT JOIN log_templates t ON e.template_id = t.template_id
WHERE NOT e.ignored AND e.level = :level
GROUP BY e.template_id, t.template
ORDER BY events DESC, e.template_id
"""
DEFAULT_ARGS = {"level": "SEVERE"}


VIEWS = ("log_events", "log_templates")


def run_sql(spark: SparkSession, events: DataFrame, templates: DataFrame, query: str | None = None,
            args: dict | None = None) -> DataFrame:
    """Run ``query`` with ``args`` over the two tables.

    The views exist only while the query is analysed: the returned frame no
    longer refers to them, so they are dropped again unless the session had
    views of those names before.
    """
    existing = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    events.createOrReplaceTempView("log_events")
    templates.createOrReplaceTempView("log_templates")
    if query is None:
        query, args = DEFAULT_QUERY, (DEFAULT_ARGS if args is None else args)
    try:
        return spark.sql(query, args=args or None)
    finally:
        for view in VIEWS:
            if view not in existing:
                spark.catalog.dropTempView(view)
