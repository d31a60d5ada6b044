"""What lies behind failures: the innermost causes of exceptions, and the values that events carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.masking import MASKS, unmasked_input
from logweave.functions.text import split_tokens, strip_whitespace
from logweave.operators.templates import WILDCARD

CAUSE = "Caused by:"
# A line's leading throwable type, up to a word end.
LEADING_THROWABLE = r"(?U)^[\w.$]+(?:Exception|Error|Throwable)\d*\b"


def root_causes(events: DataFrame) -> DataFrame:
    """Logged exceptions by their innermost cause and the code that threw it.

    The cause is the last line that begins with "Caused by:" (indented ones belong
    to suppressed exceptions), else the first that begins with a throwable type.
    Events whose stack trace has neither are left out.
    """
    rows = events.where(~F.col("ignored") & F.col("stack_trace").isNotNull()).select(
        "source_file", "template_id", "timestamp", F.split("stack_trace", "\n").alias("lines"))
    caused = F.array_max(F.transform("lines", lambda x, i: F.when(F.startswith(x, F.lit(CAUSE)), i)))
    thrown = F.array_min(F.transform("lines", lambda x, i: F.when(x.rlike(LEADING_THROWABLE), i)))
    rows = (rows.withColumn("caused", caused).withColumn("at", F.coalesce("caused", thrown)).where("at is not null")
            .withColumn("line", F.get("lines", F.col("at"))))
    named = F.when(F.col("caused").isNotNull(), strip_whitespace(F.get(F.split("line", ":"), F.lit(1))))
    frames = F.filter(F.transform("lines", strip_whitespace),
                      lambda x, i: (i > F.col("at")) & F.startswith(x, F.lit("at ")))
    frame = F.substring_index(F.get(frames, F.lit(0)), "(", 1)
    return (rows.select("source_file", "template_id", "timestamp",
                        F.coalesce(named, F.regexp_extract("line", LEADING_THROWABLE, 0)).alias("exception"),
                        F.substring(frame, 4, 2**31 - 1).alias("thrown_at"))
            .groupBy("exception", "thrown_at")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("source_file").alias("files"),
                 F.count_distinct("template_id").alias("templates"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def template_values(events: DataFrame, templates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` values that a template's events carry most often at each of its variable positions.

    Events with more or fewer tokens than their template are left out.
    """
    marks = [WILDCARD, *(placeholder for _, placeholder in MASKS)]
    known = templates.select("template_id", split_tokens(F.col("template")).alias("parts")).distinct()
    rows = events.where(~F.col("ignored")).select(
        "template_id", "source_file", split_tokens(unmasked_input(F.col("message"), F.col("stack_trace"))).alias("tokens"))
    is_variable = F.exists(F.array(*map(F.lit, marks)), lambda m: F.contains(F.col("pair.parts"), m))
    place = ["template_id", "position"]
    counted = (rows.join(known, "template_id").where(F.size("tokens") == F.size("parts"))
               .select("template_id", "source_file", F.posexplode(F.arrays_zip("parts", "tokens")).alias("at", "pair"))
               .where(is_variable)
               .groupBy("template_id", (F.col("at") + 1).cast("long").alias("position"), F.col("pair.tokens").alias("value"), "source_file")
               .agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*place, "value").agg(F.sum("n").alias("count"), F.count("source_file").alias("files")))
    best = Window.partitionBy(*place).orderBy(F.desc("count"), "value")
    top = counted.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
    return (top.join(counted.groupBy(*place).agg(F.count(F.lit(1)).alias("distinct_values")), place)
            .select(*place, "rank", "value", "count", "files", "distinct_values"))
