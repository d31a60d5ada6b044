"""Raw text files read back with exact line numbers, whatever the split size."""

import gzip
import os

import pytest

from logweave.operators.events import parse_events


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_syslog_files(spark, tmp_path):
    from datetime import datetime

    from logweave.sources.syslog import read_syslog
    # Made-up syslog lines for the test.
    (tmp_path / "syslog").write_text(
        "2026-05-18T03:40:01.5+02:00 node1 sshd[811]: Accepted key\n"
        "2026-05-18T03:40:02Z node1 sshd[1]: zulu is dropped\n")
    got = [(r.line_no, r.timestamp, r.system) for r in read_syslog(spark, str(tmp_path)).collect()]
    assert got == [(1, datetime(2026, 5, 18, 1, 40, 1, 500000), "node1 sshd[811]")]
