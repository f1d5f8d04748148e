import random

from eventide.operators import events as ev
from eventide.operators.ordering import number_rows
from helpers import bag, events


def _rows(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        t = None if rng.random() < 0.05 else rng.choice([0.0, 1.0, 2.5, 7.0, 100.0, 101.0, 5000.0]) + rng.random() * 3
        rows.append((rng.randint(0, 50), rng.choice(["a", "b", None, "0"]), t, rng.randint(0, 3)))
    return rows + rows[:5]


def _brute_positions(rows):
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, items in by_user.items():
        items.sort(key=lambda r: (r[2] is None, r[2] or 0, r[0], r[3]))
        for pos, r in enumerate(items, 1):
            out.append((r[0], r[3], user, r[2], pos))
    return out


def test_positions_match_brute_force(spark):
    rows = _rows(1)
    got = ev.ordered_user_events(events(spark, rows)).collect()
    want = _brute_positions(rows)
    assert sorted((r.user_id or "", r.position) for r in got) == sorted((w[2] or "", w[4]) for w in want)
    by_pos = {(r.user_id, r.position): (r.event_id, r.file_no) for r in got}
    for eid, f, user, _t, pos in want:
        assert by_pos[(user, pos)] == (eid, f)


def test_small_buckets_do_not_change_positions(spark):
    rows = _rows(2)
    a = number_rows(events(spark, rows), ["user_id"], "event_time", ["event_id", "file_no"], bucket_seconds=0.5)
    b = number_rows(events(spark, rows), ["user_id"], "event_time", ["event_id", "file_no"], bucket_seconds=1e6)
    assert bag(a.collect()) == bag(b.collect())


def test_time_gaps_and_breaks(spark):
    rows = [(1, "a", 0.0, 0), (2, "a", 5.0, 0), (3, "a", 10.000001, 1), (4, "a", 10.000001, 1), (5, "b", 1.0, 0), (6, "b", None, 0)]
    gaps = {r.event_id: r.time_diff for r in ev.event_time_gaps(events(spark, rows)).collect()}
    assert gaps == {1: None, 2: 5.0, 3: 5.000001, 4: 0.0, 5: None}
    flags = {r.event_id: r.session_break for r in ev.session_break_flags(events(spark, rows)).collect()}
    assert flags == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0}
    idle = [(r.user_id, round(r.idle_seconds, 6)) for r in ev.inter_session_gaps(events(spark, rows)).collect()]
    assert idle == [("a", 5.000001)]


def test_out_of_order_and_dedupe(spark):
    rows = [(1, "a", 10.0, 0), (2, "a", 5.0, 1), (3, "a", 20.0, 1), (2, "a", 5.0, 2), (1, "a", 10.0, 0)]
    late = [(r.event_id, r.file_no, r.behind_seconds) for r in ev.out_of_order_arrivals(events(spark, rows)).collect()]
    assert sorted(late) == [(2, 1, 5.0), (2, 2, 15.0)]
    first = {r.event_id: r.file_no for r in ev.dedupe_first_delivery(events(spark, rows)).collect()}
    assert first == {1: 0, 2: 1, 3: 1}
    dup = {r.event_id: (r.copies, r.files) for r in ev.duplicate_deliveries(events(spark, rows)).collect()}
    assert dup == {1: (2, 1), 2: (2, 2)}
