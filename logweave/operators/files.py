"""Whole-file comparisons over raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_log_files(lines: DataFrame) -> DataFrame:
    """Files whose every line equals another file's, with their copy group.

    Each file is reduced to a fingerprint (line count plus two independent,
    position-sensitive sums of 64-bit line hashes), so no file's text is
    gathered in one place. Files sharing a fingerprint form a candidate group
    led by its smallest path; every other member is confirmed line by line
    against that leader only, so the work stays linear in the group size.
    """
    keyed = lines.select("source_file", "line_no", "line",
                         F.xxhash64("line_no", "line").alias("h1"),
                         F.hash("line", "line_no").cast("long").alias("h2"))
    prints = keyed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("s2"))
    group = Window.partitionBy("lines", "s1", "s2")
    candidates = (prints.withColumn("group_file", F.min("source_file").over(group))
                  .withColumn("_size", F.count(F.lit(1)).over(group))
                  .where(F.col("_size") > 1)
                  .select("source_file", "group_file", "lines"))
    members = candidates.where(F.col("source_file") != F.col("group_file"))
    member_lines = members.join(lines, "source_file").select("source_file", "group_file", "lines",
                                                             "line_no", "line")
    leader_lines = lines.select(F.col("source_file").alias("group_file"), "line_no", "line")
    confirmed = (member_lines.join(leader_lines, ["group_file", "line_no", "line"])
                 .groupBy("source_file", "group_file", "lines").agg(F.count(F.lit(1)).alias("_same"))
                 .where(F.col("_same") == F.col("lines"))
                 .select("source_file", "group_file", "lines"))
    leaders = confirmed.select(F.col("group_file").alias("source_file"), "group_file", "lines").distinct()
    grouped = confirmed.unionByName(leaders)
    copies = F.count(F.lit(1)).over(Window.partitionBy("group_file"))
    return grouped.withColumn("copies", copies.cast("long")).select("source_file", "group_file", "lines",
                                                                    "copies")
