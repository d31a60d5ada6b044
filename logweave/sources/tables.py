"""Reading the Parquet tables of a store folder.

A store folder holds one Parquet dataset per table, named ``<table>.parquet``.
Columns are selected in their declared order so later operators can rely on
names and types; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.schema import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the store folder ``root`` with its declared columns."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
