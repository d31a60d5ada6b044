"""File scopes.

A scope selects log files: ``None`` is every file, a string is one exact path,
a list is those paths and an empty list is none. Values are only ever compared
as literals, so text such as ``x' OR '1'='1`` simply matches no file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Scope = None | str | Iterable[str]


def scope_predicate(scope: Scope, column: str = "source_file") -> Column:
    """A boolean Column that is true for rows whose file is in ``scope``."""
    col = F.col(column)
    if scope is None:
        return F.lit(True)
    if isinstance(scope, str):
        return col == F.lit(scope)
    paths = list(dict.fromkeys(scope))
    if not paths:
        return F.lit(False)
    if len(paths) == 1:
        return col == F.lit(paths[0])
    return col.isin(*paths)
