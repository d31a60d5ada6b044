"""Gap-free numbering in a global order without a single-task sort.

Rows are numbered by ``(file, position)``. They are bucketed by file and a
coarse position range; a small table of bucket sizes gives each bucket its
offset, and rows are numbered within their bucket. Only the bucket table, one
row per bucket, is ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_by_position(df: DataFrame, file_col: str, pos_col: str, out_col: str,
                       start: Column | int = 1, bucket_size: int = 1 << 20, tie_col: str | None = None) -> DataFrame:
    """Add ``out_col`` = start + rank of (file, position) - 1; ``tie_col`` orders rows of the same position."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    bucketed = df.withColumn("_bucket", F.floor(F.col(pos_col) / F.lit(bucket_size)).cast("long"))
    before = Window.orderBy(file_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy(file_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    within = Window.partitionBy(file_col, "_bucket").orderBy(pos_col, *[tie_col] * bool(tie_col))
    return (bucketed.join(offsets, [file_col, "_bucket"])
            .withColumn(out_col, (start_col + F.col("_offset") + F.row_number().over(within) - 1)
                        .cast("long"))
            .drop("_bucket", "_offset"))


def number_in_order(df: DataFrame, group_col: str, order_cols: list[str], out_col: str,
                    start: int = 1) -> DataFrame:
    """Add ``out_col`` = start + rank of (group, order...) - 1.

    Groups are numbered through a small table of group sizes; rows are ranked
    within their group, so no single task sorts every row.
    """
    before = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    within = Window.partitionBy(group_col).orderBy(*order_cols)
    return (df.join(offsets, group_col)
            .withColumn(out_col, (F.lit(start) + F.col("_offset") + F.row_number().over(within) - 1)
                        .cast("long"))
            .drop("_offset"))
