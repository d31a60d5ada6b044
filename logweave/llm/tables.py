"""Intermediate tables in the folder that all executors share.

Jobs that read an expensive result more than once write it here first. The
files survive the loss of an executor, and reading them back cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import work_path

#: Rows of one bigint column that a semi join may broadcast (16 MB).
BROADCAST_IDS = 1 << 20


def written(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint folder, and read back.

    ``batch_rows`` bounds the rows that Python functions in ``df`` get at once,
    for rows that hold long arrays.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, batch_rows or before)
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def rows_with_ids(df: DataFrame, id_col: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose id occurs in the one-column table ``ids`` of distinct ids.

    With ``how="left_anti"``, those whose id does not occur there or is null.

    A set of ids of checked, small size is broadcast, so that the texts stay
    where they are; a larger one is joined by a shuffle.
    """
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    ids = ids.toDF("_wanted")
    return df.join(F.broadcast(ids) if small else ids, F.col(id_col) == F.col("_wanted"), how)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
