"""Vectors as array columns: which are usable, groups of equal ones, and matrices of many."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def vector_key(vector: Column) -> Column:
    """128 bits that tell different vectors apart."""
    return F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The column's vectors, all of one length, as the rows of a matrix of doubles."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return flat.astype(np.float64).reshape(len(column), -1)


def parts_of(df: DataFrame, by: list[str], size: int) -> DataFrame:
    """For each value of ``by`` the number of parts of about ``size`` rows that its rows make."""
    return df.groupBy(*by).agg(F.ceil(F.count("*") / size).cast("int").alias("_parts"))
