"""How the texts of templates changed over the versions of the template table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import split_tokens
from logweave.operators.templates import WILDCARD


def template_drift(versions: DataFrame) -> DataFrame:
    """Per template its first and last text, how often it was generalised or rewritten, and how much of it is wildcards.

    A text is generalised when it keeps its number of tokens and those that differ
    have become wildcards. Many lost tokens mark clusters that swallow unrelated
    messages; a rewritten text marks an id that was given out twice.
    """
    rows = versions.select("template_id", "version", "template", split_tokens(F.col("template")).alias("tokens"))
    rows = rows.withColumn("before", F.lag("tokens").over(Window.partitionBy("template_id").orderBy("version")))
    changed = F.filter(F.zip_with("before", "tokens", lambda a, b: F.when(~a.eqNullSafe(b), F.coalesce(b, F.lit("")))),
                       lambda x: x.isNotNull())
    rows = rows.withColumn("changed", changed).withColumn("lost", F.size(F.filter("changed", lambda x: x == WILDCARD)))
    differs = F.col("before").isNotNull() & (F.size("changed") > 0)
    generalised = differs & (F.size("before") == F.size("tokens")) & (F.col("lost") == F.size("changed"))
    wildcards = F.size(F.filter("_last.tokens", lambda x: x == WILDCARD))
    return (rows.groupBy("template_id")
            .agg(F.min(F.struct("version", "template")).alias("_first"), F.max(F.struct("version", "template", "tokens")).alias("_last"),
                 F.count_if(generalised).alias("generalised"), F.count_if(differs & ~generalised).alias("rewritten"),
                 F.sum(F.when(generalised, F.col("lost")).otherwise(0)).cast("long").alias("tokens_lost"))
            .select("template_id", F.col("_first.version").alias("first_version"), F.col("_last.version").alias("last_version"),
                    F.col("_first.template").alias("first_template"), F.col("_last.template").alias("last_template"),
                    "generalised", "rewritten", "tokens_lost",
                    F.when(F.size("_last.tokens") > 0, wildcards / F.size("_last.tokens")).otherwise(0.0).alias("wildcard_share")))
