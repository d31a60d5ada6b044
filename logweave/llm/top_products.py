"""The k largest inner products of many queries with all vectors, exactly.

Three-phase uniform threshold. The coordinates form a few score lists, and a
vector's score is the sum of its entries in them. Each list first gives its
best entries; the k-th best full score among them is a safe cutoff. A vector
that reaches the cutoff must reach an equal share of it in one list at least,
so only such entries are collected, and only their scores are resolved.

Queries and vectors meet in cells of bounded size. Equal vectors are compared
once, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import written
from logweave.llm.vectors import matrix, parts_of, usable, vector_key

#: Vectors and queries that meet in one cell, about.
CELL_VECTORS, CELL_QUERIES = 8192, 4096
#: Scores that a task holds at once.
SCORES = 1 << 21
LISTS = 2


def _entries(query_ids, ids, scores, picked, k: int) -> list[tuple]:
    """Of the picked entries (query row, vector column) each query's k best."""
    rows, columns = picked
    values = scores[rows, columns]
    order = np.lexsort((ids[columns], -values, rows))
    rows, columns, values = rows[order], columns[order], values[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    best = place < k
    return [query_ids[rows[best]], ids[columns[best]], values[best]]


def _meet(k: int, cutoff: bool):
    def cell(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            ids, wanted = (t["id"].to_numpy() for t in (vectors, queries))
            v, q = matrix(vectors["vector"]), matrix(queries["vector"])
            lists = np.array_split(np.arange(v.shape[1]), min(LISTS, v.shape[1]))
            least = queries["cutoff"].to_numpy() if cutoff else None
            step = max(1, SCORES // len(ids))
            for low in range(0, len(wanted), step):
                part = slice(low, low + step)
                each = [q[part, cols] @ v[:, cols].T for cols in lists]
                total = sum(each)
                picked = np.zeros(total.shape, bool)
                for scores in each:
                    if cutoff:
                        picked |= scores >= least[part, None] / len(lists)
                    elif len(ids) > k:
                        np.put_along_axis(picked, np.argpartition(-scores, k - 1, axis=1)[:, :k], True, axis=1)
                    else:
                        picked[:] = True
                if cutoff:
                    picked &= total >= least[part, None]
                found.append(_entries(wanted[part], ids, total, np.nonzero(picked), k))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query", "id", "score"])
    return cell


def top_products(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Each query's ``k`` best other rows: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``queries`` says which rows are queries. The score is the inner product of
    the vectors ``floor(scale * x)``; of equal scores the smaller id is better. A
    query with fewer others gets them all. Vectors that are null, empty or hold a
    null or non-finite component take no part, nor do rows without an id, and
    vectors of different lengths never meet. Rows that repeat an id are rows of
    their own, but none is found by a query with its id.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    rows = (vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("row"), F.coalesce(queries, F.lit(False)).alias("asks"),
                    whole.alias("vector")).withColumn("key", vector_key(F.col("vector"))))
    rows = written(rows, "vectors")
    # Of equal vectors, only the k + 1 smallest ids can be among the k best others.
    first = Window.partitionBy("key").orderBy("row")
    ranked = rows.select("key", "row").withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    alike = written(ranked.groupBy("key").agg(F.min("row").alias("id"), F.sort_array(F.collect_list("row")).alias("rows")),
                    "equal-vectors")
    asking = written(rows.filter("asks").select("key", F.col("row").alias("query_id"))
                     .join(alike.select("key", F.col("id").alias("query")), "key").select("query_id", "query"), "queries")
    distinct = written(rows.join(alike.select(F.col("id").alias("row"), "key"), ["row", "key"])
                       .dropDuplicates(["row", "key"]).select(F.col("row").alias("id"), "vector",
                                                              F.size("vector").alias("length")), "distinct-vectors")
    sought = written(distinct.join(asking.select(F.col("query").alias("id")).distinct(), "id", "left_semi"), "sought")

    def dealt(df: DataFrame, size: int, other: DataFrame, other_size: int, mine: str, theirs: str) -> DataFrame:
        """Every row with its own part number, once for each part of the other side."""
        own, across = parts_of(df, ["length"], size), parts_of(other, ["length"], other_size)
        return (df.join(own.withColumnRenamed("_parts", "_own"), "length").join(across, "length")
                .withColumn(mine, F.pmod(F.xxhash64("id"), F.col("_own")).cast("int"))
                .withColumn(theirs, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
                .drop("_own", "_parts"))

    cell = ["length", "v", "q"]
    here = dealt(distinct, CELL_VECTORS, sought, CELL_QUERIES, "v", "q").groupBy(*cell)

    def meet(asked: DataFrame, cutoff: bool) -> DataFrame:
        asked = dealt(asked, CELL_QUERIES, distinct, CELL_VECTORS, "q", "v")
        return asked.groupBy(*cell).cogroup(here).applyInArrow(_meet(k + 1, cutoff), "query long, id long, score long")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    cutoffs = (meet(sought, False).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
               .groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).alias("cutoff")))
    known = written(sought.join(cutoffs.withColumnRenamed("query", "id"), "id", "left")
                    .withColumn("cutoff", F.coalesce(F.col("cutoff").cast("double"), F.lit(float("-inf")))), "cutoffs")
    found = (meet(known, True).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
             .join(alike.select("id", "rows"), "id").select("query", "score", F.explode("rows").alias("vec_id")))
    in_turn = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = (found.withColumn("place", F.row_number().over(in_turn)).filter(F.col("place") <= k + 1)
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best")))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asking.join(lists, "query").select("query_id", F.posexplode(others).alias("_at", "_one"))
            .select("query_id", (F.col("_at") + 1).alias("rank"), "_one.vec_id", "_one.score"))
