"""Busiest spans against a plain count, and the law of session corrections."""

import random

from eventide.operators.corrections import apply_changes, session_changes
from eventide.operators.peaks import busiest_spans
from helpers import at, bag, events

SESSIONS = "user_id string, first_event_time timestamp, last_event_time timestamp, number_events bigint"


def test_busiest_spans_match_plain_count(spark):
    rng = random.Random(4)
    # Made-up events of three users, many at whole seconds, so that spans end exactly on events.
    rows = [(k, rng.choice(["a", " a", None]), float(rng.randrange(0, 900)), 0) for k in range(400)]
    rows += rows[:50] + [(900, "a", None, 0), (901, "once", 599.999999, 0)]
    want = []
    for user in {r[1] for r in rows}:
        times = sorted(sec for _, sec in {(r[0], r[2]) for r in rows if r[1] == user and r[2] is not None})
        inside = {t: sum(t <= x < t + 60 for x in times) for t in times}
        peak = max(inside.values())
        want.append((user, peak, at(min(t for t in times if inside[t] == peak)), len(times)))
    for bucket_seconds in (60.0, 100.0, 5000.0):
        assert bag(busiest_spans(events(spark, rows), bucket_seconds=bucket_seconds).collect()) == bag(want)


def test_changes_turn_one_table_into_the_other(spark):
    old = [("a", at(0), at(1), 2), ("a", at(9), at(9), 1), (None, at(0), at(3), 2), (None, at(50), at(50), 1)]
    new = [("a", at(0), at(1), 2), ("a", at(8), at(9), 2), (None, at(0), at(3), 3), (None, at(50), at(50), 1)]
    before, after = (spark.createDataFrame(x, SESSIONS) for x in (old, new))
    changes = session_changes(before, after)
    assert bag(changes.collect()) == bag([
        ("a", at(9), "delete", at(9), 1), ("a", at(8), "insert", at(9), 2), (None, at(0), "update", at(3), 3)])
    assert bag(apply_changes(before, changes).collect()) == bag(new)
    assert session_changes(before, before).count() == 0
