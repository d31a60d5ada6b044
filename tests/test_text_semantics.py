"""Spark's text handling agrees with Python's on many generated strings.

Messages, white space and header lines are generated from an alphabet rich in
the characters that matter (digits, dots, slashes, '#', hex prefixes, URL
parts, Unicode letters and spaces); each property is checked in one Spark job.
"""

import random
import re

from pyspark.sql import functions as F
from logweave.functions.text import split_tokens, strip_whitespace
from logweave.operators.events import is_header

PIECES = ["a", "Z", "é", "ß", "ø", "7", "42", "0x1F", "0xg", "#12", "#", ".", "/", "-", "_", "$", ":", "10.0.0.1",
          "999.1.1.1", "http://", "https://h", ":8080", "Error", "Exception", "Throwable", " ", "  ", "\t", " ",
          " ", " ", "\x1c", "\x85", "x64", "mac-1", "job/12", "Job/Build", "<", ">", "[id=3]"]


def random_text(rng, n):
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, n)))


def test_strip_and_split_match_python(spark):
    rng = random.Random(11)
    rows = [(random_text(rng, 10),) for _ in range(3000)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(strip_whitespace(F.col("t")).alias("s"), split_tokens(F.col("t")).alias("k")).collect()
    assert [r.s for r in got] == [t.strip() for (t,) in rows]
    assert [r.k for r in got] == [t.split() for (t,) in rows]


def test_a_line_is_a_header_if_all_its_parts_are_right(spark):
    # For each part of a header, texts that fit and texts that don't.
    parts = [(["2026-05-18 03:20:00.123+0000", "2026-02-30 99:99:99.000-1234"], ["2026-05-18 03:20:00+0000", "2026-05-18 03:20:00.1234+0000", ""]),
             ([" ", "\t", "\x1c", "\u3000", "\x1f "], ["", "-"]), (["[id=42]", "[id=0]"], ["[id=]", "[id=x]", "id=1"]),
             (["\t", " \u2003"], [""]), (["INFO", "X"], ["info", "", "É"]), ([" ", "\x85"], ["", "_"]),
             (["a.B", "é$1", "-"], ["#", ""]), (["", "#run", "#é_1"], ["#", "#lambda$0", "#a b"]), ([":", ": msg", ":\t: x"], ["", ";"])]
    rng, rows = random.Random(3), []
    for _ in range(3000):
        wrong = rng.choice([None, *range(len(parts))])
        rows.append(("".join(rng.choice(p[i == wrong]) for i, p in enumerate(parts)), wrong is None))
    got = spark.createDataFrame(rows, "line string, right boolean").where(is_header(F.col("line")) != F.col("right"))
    assert [r.line for r in got.limit(5).collect()] == []
