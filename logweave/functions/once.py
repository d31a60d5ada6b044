"""Evaluating an expensive struct once per row.

Spark pushes a filter below the projection that computes the columns it
tests, substituting their expressions; for a column produced by many regexes
or by the rule fold, that evaluates the work twice (once to filter, once to
project). Producing the struct through a one-element generator stops the
substitution, so later filters test the computed value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_struct_once(df: DataFrame, name: str, value: Column, keep: list[str] | None = None) -> DataFrame:
    """``df``'s columns (or ``keep``) plus ``name`` = ``value``, evaluated once per row."""
    cols = keep if keep is not None else df.columns
    return df.select(*cols, F.explode(F.array(value)).alias(name))
