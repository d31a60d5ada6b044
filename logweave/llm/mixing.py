"""Mixing sources to target weights.

Each source gets a share of all words by its weight, but no more than a few
times what it holds; what it can't take goes to the others. Whole passes over
the source (epochs) come first. The rest is a weighted sample without
replacement: every document draws an exponential key divided by its quality,
and those with the smallest keys fill the budget left. A document too long for
what is left is skipped, until none fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import written

WEIGHTS = (5.0, 2.0, 1.0)
EPOCHS = 3
#: Rows of a source that one task orders, about.
BUCKET_ROWS = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight: the share of letters and white space, 0.1 at least."""
    share = F.try_divide(F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")), F.length(text))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.1))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """``sources``: one row per ``source`` with its ``source_size``. Adds ``target``.

    Weights repeat over the sources in the order of their names, null last.
    Raising one common level fills every source to weight times level or to its
    limit of ``epochs`` times its size; the level that spends the sum of all
    sizes follows from the sources ordered by where they reach their limit.
    """
    everywhere = Window.partitionBy(F.lit(1))
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    by_limit = everywhere.orderBy("_full", F.col("source").asc_nulls_last())
    earlier, onward = (by_limit.rowsBetween(*x) for x in (
        (Window.unboundedPreceding, -1), (Window.currentRow, Window.unboundedFollowing)))
    limit = epochs * F.col("source_size")
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
             / F.sum("_weight").over(onward))
    return (sources
            .withColumn("_weight", F.get(F.array(*map(F.lit, weights)),
                                         F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
            .withColumn("_full", limit / F.col("_weight")).withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everywhere))
            .withColumn("target", F.least(limit.cast("double"), F.col("_weight") * F.col("_level")))
            .select("source", "source_size", "target"))


def _turn(placed: DataFrame, left: DataFrame) -> DataFrame:
    """``left`` with the first document that no longer fits (``_until``) and what is left before it (``_next``).

    Of the documents after ``_after``, those longer than ``_left`` are skipped.
    Sums of whole buckets tell in which one the rest runs out; only that one is put in order.
    """
    fit = placed.join(left, F.col("source").eqNullSafe(F.col("_source"))).filter(
        (F.col("size") <= F.col("_left")) & (F.col("_after").isNull() | (F.col("_order") > F.col("_after"))))
    crossed = (fit.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"), F.first("_left").alias("_left"))
               .withColumn("_start", F.sum("_sum").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("_sum"))
               .filter("_start <= _left and _start + _sum > _left")
               .select(F.col("source").alias("_from"), F.col("_bucket").alias("_at"), "_start"))
    end = F.col("_start") + F.sum("size").over(Window.partitionBy("source").orderBy("_order"))
    cut = (fit.join(crossed, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_bucket") == F.col("_at")))
           .withColumn("_end", end).groupBy(F.col("source").alias("_again")).agg(
               F.min(F.when(F.col("_end") > F.col("_left"), F.col("_order"))).alias("_until"),
               (F.first("_left") - F.greatest(F.first("_start"), F.max(F.when(F.col("_end") <= F.col("_left"), F.col("_end")))))
               .alias("_next")))
    return left.join(cut, F.col("_source").eqNullSafe(F.col("_again")), "left").drop("_again")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                quality: Column | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies`` appended.

    The mix holds every document ``copies`` times, ``EPOCHS`` times at most. A
    source stays below its target by less than the shortest document left out.
    Null and empty texts have size 0 and are taken like others; a null source is
    a source of its own, and so is an empty name. Rows that repeat an id and size
    are taken or left together. ``quality`` (a positive column, by
    default the share of letters) weighs the partial pass. The same rows and seed
    give the same mix. Columns of ``docs`` named like the outputs are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    quality = letter_share(F.col(text_col)) if quality is None else quality
    key = -F.log((F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / (1 << 52)) / quality
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"), key.alias("key")), "mix")
    totals = written(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n")), "sources")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    sources = written(
        source_targets(totals.select("source", "source_size"))
        .join(totals.select(F.col("source").alias("_again"), "_n"), F.col("source").eqNullSafe(F.col("_again")))
        .select(F.col("source").alias("_source"), "source_size", "target", "_n", passes.alias("_passes"))
        .withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size")), "targets")
    same = F.col("source").eqNullSafe(F.col("_source"))

    # A document's bucket rises with its key, so buckets hold consecutive stretches of the order.
    buckets = F.greatest(F.lit(8), F.ceil(F.col("_n") / BUCKET_ROWS))
    placed = written(
        rows.join(sources, same).filter((F.col("_rest") > 0) & (F.col("size") <= F.col("_rest")))
        .select("source", F.floor(buckets * (1 - F.exp(-F.col("key")))).alias("_bucket"),
                F.struct("key", "id", "size").alias("_order"), "size"), "placed")
    order = placed.schema["_order"].dataType
    left = sources.filter("_rest > 0").select("_source", F.col("_rest").alias("_left"), F.lit(None).cast(order).alias("_after"))
    turns = []
    while not left.isEmpty():
        turns.append(written(_turn(placed, left), "turn"))
        left = turns[-1].filter("_until is not null and _next > 0").select(
            "_source", F.col("_next").alias("_left"), F.col("_until").alias("_after"))
    chosen = sources.select("_source", "source_size", "target", "_passes")
    if turns:
        taken = reduce(DataFrame.union, turns).groupBy(F.col("_source").alias("_again")).agg(
            F.collect_list(F.struct("_left", "_after", "_until")).alias("_turns"))
        chosen = chosen.join(taken, F.col("_source").eqNullSafe(F.col("_again")), "left").drop("_again")
    else:
        chosen = chosen.withColumn("_turns", F.lit(None).cast(f"array<struct<_left: double, _after: {order.simpleString()}, "
                                                              f"_until: {order.simpleString()}>>"))
    chosen = written(chosen, "chosen")
    more = F.coalesce(F.exists("_turns", lambda t: (F.col("size") <= t["_left"])
                               & (t["_after"].isNull() | (F.col("_mine") > t["_after"]))
                               & (t["_until"].isNull() | (F.col("_mine") < t["_until"]))), F.lit(False))
    return (docs.withColumn("size", word_count(F.col(text_col)))
            .withColumn("_mine", F.struct(key.alias("key"), F.col(id_col).alias("id"), F.col("size").alias("size")))
            .join(chosen, F.col(source_col).eqNullSafe(F.col("_source")))
            .select(*docs.columns, "size", "source_size", "target",
                    (F.col("_passes") + more.cast("int")).cast("int").alias("copies")))
