"""White space as Python's ``str.isspace`` defines it.

Messages are stripped, blank lines detected and messages split into tokens
with exactly the white-space set of Python's ``str.strip`` and ``str.split``,
which differs from Java's ``\\s`` (it also holds U+001C to U+001F).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true.
PY_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                 "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                 "\u2028\u2029\u202f\u205f\u3000")

# The same set as the body of a Java regex character class, for patterns
# with the (?U) flag: Unicode White_Space plus U+001C to U+001F.
PY_WHITESPACE_CLASS = "\\s\\x1C-\\x1F"


def strip_whitespace(c: Column) -> Column:
    """Python's ``str.strip()``: remove leading and trailing white space."""
    return F.btrim(c, F.lit(PY_WHITESPACE))


def is_blank(c: Column) -> Column:
    """True when the text is empty or only white space."""
    return F.ltrim(c, F.lit(PY_WHITESPACE)) == F.lit("")


def split_tokens(c: Column) -> Column:
    """Python's ``str.split()``: tokens separated by runs of white space."""
    return F.filter(F.split(c, f"(?U)[{PY_WHITESPACE_CLASS}]+"), lambda t: t != "")
