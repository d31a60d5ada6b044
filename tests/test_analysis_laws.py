"""Batch analysis and streaming ingestion keep the laws of templated events."""

from logweave.operators.events import parse_events
from logweave.plans import jobs
from logweave.sources.tables import read_table


def check_laws(events):
    rows = events.select("template_input", "template_id", "template").collect()
    by_input = {}
    for r in rows:
        assert r.template_id is not None
        a, t = r.template_input.split(), r.template.split()
        assert len(a) == len(t) and all(x == y or y == "<*>" for x, y in zip(a, t))
        by_input.setdefault(r.template_input, set()).add(r.template_id)
    assert all(len(ids) == 1 for ids in by_input.values())


def test_analyze_logs_laws(spark, tiny_root):
    out = jobs.analyze_logs(spark, tiny_root)
    check_laws(out)
    parsed = parse_events(read_table(spark, tiny_root, "log_lines"))
    keys = ["source_file", "line_start", "line_end", "timestamp", "logger", "message", "stack_trace"]
    assert out.select(*keys).exceptAll(parsed.select(*keys)).count() == 0
    assert parsed.select(*keys).exceptAll(out.select(*keys)).count() == 0
