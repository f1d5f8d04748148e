"""Large tables are dealt over more tasks, with the same results."""

import pytest

from eventide.operators import events as ev, peaks, sessions, spread
from helpers import bag, events


@pytest.fixture
def rows(spark):
    return events(spark, [(i % 50, "ab"[i % 2], float(i * i % 400), i % 7) for i in range(60)])


def check(monkeypatch, rows, job):
    """``job`` gives the same rows when two rows are enough for a task, and has a shuffle with so many tasks."""
    plain = bag(job(rows).collect())
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 2)
    dealt = job(rows)
    assert bag(dealt.collect()) == plain and len(plain) > 1
    assert ", 30), REPARTITION_BY_NUM" in dealt._jdf.queryExecution().toString()


def test_busiest_spans(monkeypatch, rows):
    check(monkeypatch, rows, peaks.busiest_spans)


def test_duplicate_deliveries(monkeypatch, rows):
    check(monkeypatch, rows, ev.duplicate_deliveries)


def test_gap_sessions(monkeypatch, rows):
    check(monkeypatch, rows, sessions.gap_sessions)
