"""Connected components of a graph too large for one machine.

Alternating star contraction: every step points each node's neighbours at the
smallest node near it, until each component is one star around its smallest
member. A node of any degree is only aggregated and joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).filter("a > b"))


def components(links: DataFrame) -> DataFrame:
    """``links``: two columns of ids. Returns ``id``, ``component_id`` for every linked id.

    The component's id is its smallest member. Repeated links, links in either
    direction and links of an id to itself are allowed; self-links add no row.
    """
    a, b = links.columns
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        edges = written(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("id", "component_id")
        state = now
        edges = _small_star(_large_star(edges).distinct()).distinct()
