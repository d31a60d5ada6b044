"""Run one job from the command line, for ``spark-submit``.

    spark-submit --py-files logweave.zip -m logweave.cli top_templates /data/ci-store \\
        --param n=10 --out /data/reports/top --format parquet

Parameters are ``name=value`` pairs; values are read as JSON when they parse
(numbers, booleans, lists, null) and as text otherwise. Without ``--out`` the
first rows are shown. The session is the one ``spark-submit`` configures.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from logweave.plans import jobs
from logweave.streaming import runs

STREAM_JOBS = ("stream_ingest", "stream_fatal_alerts", "stream_tag_counts", "stream_hourly_level_counts",
               "stream_syslog_correlate", "snapshot_stream_ingest")


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def job_names() -> list[str]:
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]
    return sorted(names + list(STREAM_JOBS))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave", description="Run one logweave job over a table folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result here (a new path)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    params = {}
    for item in args.param:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--param needs NAME=VALUE, got {item!r}")
        params[name] = _value(value)
    spark = SparkSession.builder.appName(f"logweave-{args.job}").getOrCreate()
    module = runs if args.job in STREAM_JOBS else jobs
    result = getattr(module, args.job)(spark, args.root, **params)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
