import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import sessions as sess
from helpers import BASE, at, bag, brute_sessions, events


def _random_rows(seed, n=400, users=("0", "1", " 1", None)):
    rng = random.Random(seed)
    rows, t = [], 0.0
    for i in range(n):
        t += rng.choice([0.0, 0.0, 1.0, 4.999999, 5.0, 5.000001, 0.3, 61.0, 3600.0])
        user = rng.choice(users)
        rows.append((i, user, None if rng.random() < 0.02 else t, rng.randint(0, 5)))
    # Exact repeats of a few rows.
    rows += rows[:10]
    return rows


@pytest.mark.parametrize("bucket", [0.5, 3.0, 60.0, 7200.0])
def test_gap_sessions_match_brute_force(spark, bucket):
    rows = _random_rows(7)
    got = sess.gap_sessions(events(spark, rows), bucket_seconds=bucket).collect()
    assert bag(got) == brute_sessions([(u, s) for _, u, s, _ in rows])


def test_boundaries_ties_and_nulls(spark):
    rows = [
        (1, "a", 0.0, 0), (2, "a", 5.0, 0), (3, "a", 10.000001, 0),  # exactly 5 s stays; just over splits
        (4, "b", 0.0, 0), (5, "b", 0.0, 0),  # a tie
        (6, "c", None, 0),  # a NULL time is ignored
        (7, None, 0.0, 0), (8, None, 2.0, 1),  # a NULL user is one user
    ]
    got = bag(sess.gap_sessions(events(spark, rows), bucket_seconds=1.0).collect())
    assert got == bag([
        ("a", at(0), at(5), 2), ("a", at(10.000001), at(10.000001), 1),
        ("b", at(0), at(0), 2), (None, at(0), at(2), 2),
    ])


def test_session_laws(spark):
    rows = _random_rows(11, n=600)
    df = sess.gap_sessions(events(spark, rows), bucket_seconds=2.0)
    timed = sum(1 for r in rows if r[2] is not None)
    assert df.agg(F.sum("number_events")).first()[0] == timed
    by_user = {}
    for r in df.collect():
        by_user.setdefault(r.user_id, []).append((r.first_event_time, r.last_event_time))
    for spans in by_user.values():
        spans.sort()
        for (_, last), (first, _) in zip(spans, spans[1:]):
            assert (first - last).total_seconds() > 5


@pytest.mark.parametrize("bucket", [0.7, 60.0])
def test_tags_match_sessions(spark, bucket):
    rows = _random_rows(3)
    tagged = sess.tag_sessions(events(spark, rows), bucket_seconds=bucket)
    sessions = bag(sess.gap_sessions(events(spark, rows), bucket_seconds=bucket).collect())
    from_tags = bag(
        tagged.groupBy("user_id", "session_id")
        .agg(F.min("session_first"), F.max("session_last"), F.count(F.lit(1)), F.max("session_events"))
        .select("user_id", "min(session_first)", "max(session_last)", "count(1)")
        .collect()
    )
    assert from_tags == sessions
    # Session numbers start at 0 and rise by 1 in time order per user.
    per_user = {}
    for r in tagged.select("user_id", "session_id", "session_first").distinct().collect():
        per_user.setdefault(r.user_id, []).append((r.session_first, r.session_id))
    for items in per_user.values():
        items.sort()
        assert [sid for _, sid in items] == list(range(len(items)))


def test_session_spanning_many_buckets(spark):
    # One long run with 1 s steps crosses many 2 s buckets and stays one session.
    rows = [(i, "hot", float(i), i // 10) for i in range(50)] + [(99, "hot", 60.0, 9)]
    got = bag(sess.gap_sessions(events(spark, rows), bucket_seconds=2.0).collect())
    assert got == bag([("hot", at(0), at(49), 50), ("hot", at(60), at(60), 1)])
    tagged = sess.tag_sessions(events(spark, rows), bucket_seconds=2.0)
    assert {r.session_id for r in tagged.where("event_time < timestamp'2025-03-03 00:00:50'").collect()} == {0}
    assert tagged.where(F.col("session_id") == 1).count() == 1


def test_batch_local_sessions_agree(spark):
    rows = _random_rows(5)
    local = sess.gap_sessions_in_batch(events(spark, rows))
    assert bag(local.select("user_id", "first_event_time", "last_event_time", "number_events").collect()) == brute_sessions(
        [(u, s) for _, u, s, _ in rows]
    )


def test_plan_spreads_hot_keys(spark):
    plan = sess.gap_sessions(events(spark, _random_rows(1, n=20)))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert BASE is not None


def test_idle_gap_histogram_classes(spark):
    from eventide.operators import events as ev, session_stats as stats

    # Made-up rows: gaps of exactly 10 s, just over 10 s, over two hours, a
    # 5 s gap that stays in its session, and a NULL user.
    rows = [
        (1, "a", 0.0, 0), (2, "a", 10.0, 0), (3, "a", 20.000001, 0), (4, "a", 25.000001, 0),
        (5, "a", 7300.0, 0), (6, None, 100.0, 0), (7, None, 111.0, 0),
    ]
    gaps = ev.inter_session_gaps(events(spark, rows))
    got = {(r.hour_of_day, r.gap_from_seconds, r.gap_to_seconds): (r.gaps, r.users) for r in stats.idle_gap_histogram(gaps).collect()}
    # a: 10 s, 10.000001 s and 7274.999999 s; NULL user: 11 s. All start in hour 0.
    assert got == {
        (0, 5.0, 10): (1, 1),
        (0, 10.0, 30): (2, 1),
        (0, 7200.0, None): (1, 1),
    }


def test_gap_sensitivity_hand_worked(spark):
    from eventide.operators import events as ev

    # Made-up rows: a tie, a gap of exactly 5 s, a gap just over 5 s, a NULL
    # time (left out) and a NULL user (a key of its own).
    rows = [
        (1, "a", 0.0, 0), (2, "a", 0.0, 1), (3, "a", 5.0, 0), (4, "a", 10.000001, 0),
        (5, "a", None, 0), (6, None, 3.0, 0), (7, None, 64.0, 0),
    ]
    got = {r.gap_seconds: (r.sessions, r.events_per_session) for r in ev.gap_sensitivity(events(spark, rows), [1.0, 5.0, 60.0]).collect()}
    # gaps of a: 0, 5, 5.000001; NULL user: 61. Six timed rows.
    # 1 s: a 3 sessions, NULL user 2; 5 s: a 2, NULL user 2; 60 s: a 1, NULL user 2.
    assert got == {1.0: (5, 1.2), 5.0: (4, 1.5), 60.0: (3, 2.0)}


@pytest.mark.parametrize("seed", [3, 4])
def test_gap_sensitivity_matches_sessionizing_each_gap(spark, seed):
    from eventide.operators import events as ev

    rows = _random_rows(seed)
    gaps = [0.5, 2.0, 5.0, 60.0]
    got = {r.gap_seconds: r.sessions for r in ev.gap_sensitivity(events(spark, rows), gaps).collect()}
    want = {g: len(brute_sessions([(r[1], r[2]) for r in rows], gap_s=g)) for g in gaps}
    assert got == want


def test_chained_points_equal_plain_sessions(spark, capsys):
    # Made-up times on and beside the edges of slots (5 s) and spans (3600 s), before and after 1970.
    steps = [0, 5, 5.000001, 4.999999, 0.5, 3590, 3600, 7195]
    rng = random.Random(6)
    rows, seconds = [], {"a": 0.0, "b": 3599.9, None: 7200.0}
    for _ in range(600):
        user = rng.choice(list(seconds))
        seconds[user] = round(seconds[user] + rng.choice(steps), 6)
        rows.append((user, seconds[user]))
    base = int(at(0).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    points = spark.createDataFrame([(user, base + round(sec * 1_000_000), 1) for user, sec in rows], "user_id string, us bigint, n bigint")
    chained = sess.chain_points(points)
    assert bag(chained.collect()) == brute_sessions(rows)
    early = sess.chain_points(points.withColumn("us", F.col("us") - 2 * base)).select("number_events")
    assert bag(early.collect()) == bag((n,) for *_, n in brute_sessions(rows).elements())
    # The rows pass through once: nothing is computed twice to be joined.
    capsys.readouterr()
    chained.explain()
    assert "Join" not in capsys.readouterr().out
