import datetime as dt
import random

from eventide.operators import enrich, store
from eventide.streaming.stateful import merge_intervals
from helpers import EVENT_SCHEMA, at, bag

import numpy as np

CE = "event_id BIGINT, user_id STRING, event_time TIMESTAMP, company_id STRING, file_no INT"


def test_join_is_exact_text(spark):
    ev = spark.createDataFrame(
        [(1, "u", at(0), "1", 0), (2, "u", at(1), "01", 0), (3, "u", at(2), " 1", 0), (4, "u", at(3), None, 0), (5, "u", None, "5", 1)],
        CE,
    )
    dim = spark.createDataFrame([("1", 10), ("1", 20), ("5", None)], "id STRING, size INT")
    joined = enrich.company_event_join(ev, dim)
    assert sorted((r.event_id, r.size) for r in joined.collect()) == [(1, 10), (1, 20), (5, None)]
    dropped = {r.event_id: r.reason for r in enrich.unmatched_company_events(ev, dim).collect()}
    assert dropped == {2: "unknown_company", 3: "unknown_company", 4: "null_company"}
    activity = {r.company_id: r.events for r in enrich.company_activity(ev, dim).collect()}
    assert activity == {"1": 1, "5": 1}


def test_top_n_per_batch(spark):
    rows = [(i, str(i % 7), at(i), "1", i % 2) for i in range(60)]
    ev = spark.createDataFrame(rows, CE)
    dim = spark.createDataFrame([("1", 10)], "id STRING, size INT")
    top = enrich.batch_top_n(enrich.company_event_join(ev, dim), "file_no", 20).collect()
    assert sorted({r.rank for r in top}) == list(range(1, 21))
    assert len(top) == 40


def test_store_validation_and_dedupe(spark):
    t = dt.datetime(2025, 3, 1)
    rows = [
        (1, "a", t, t + dt.timedelta(seconds=3), 2, t), (1, "a", t, t + dt.timedelta(seconds=3), 2, t),
        (2, "b", t + dt.timedelta(seconds=9), t, 1, t), (3, "c", t, t, None, t), (4, "d", t, t, 0, t),
    ]
    schema = "batch_id BIGINT, user_id STRING, first_event_time TIMESTAMP, last_event_time TIMESTAMP, number_events INT, written_at TIMESTAMP"
    df = spark.createDataFrame(rows, schema)
    assert store.dedupe_store(df).count() == 4
    problems = sorted((r.user_id, r.problem, r.copies) for r in store.validate_store(df).collect())
    assert problems == [("a", "repeated", 2), ("b", "last_before_first", 1), ("c", "null_count", 1), ("d", "bad_count", 1)]


def _brute_chain(blocks, gap):
    out = []
    by_user = {}
    for b in blocks:
        by_user.setdefault(b[0], []).append(b)
    for user, items in by_user.items():
        s = np.array([b[1] for b in items], dtype="int64")
        e = np.array([b[2] for b in items], dtype="int64")
        c = np.array([0 if b[3] is None else b[3] for b in items], dtype="int64")
        unknown = np.array([b[3] is None for b in items], dtype="int64")
        order = np.lexsort((e, s))
        s, e, c, unknown = s[order], e[order], c[order], unknown[order]
        reach = np.maximum.accumulate(e)
        opens = np.r_[True, s[1:] - reach[:-1] > gap]
        sid = np.cumsum(opens) - 1
        for k in range(sid.max() + 1):
            m = sid == k
            out.append((user, int(s[m].min()), int(e[m].max()), None if unknown[m].any() else int(c[m].sum())))
    return sorted(out, key=str)


def test_chain_intervals_match_brute_force(spark):
    rng = random.Random(4)
    blocks = []
    for _ in range(300):
        s = rng.randint(0, 200) * 1_000_000
        length = rng.choice([0, 0, 0, 3, 40, 90]) * 1_000_000
        blocks.append((rng.choice(["a", "b", None]), s, s + length, rng.choice([1, 2, None]), rng.random() < 0.3))
    df = spark.createDataFrame(blocks, "user_id STRING, _s BIGINT, _e BIGINT, _n BIGINT, _st BOOLEAN")
    for bucket in (7.0, 60.0, 1e6):
        got = store.chain_intervals(df, gap_seconds=5.0, bucket_seconds=bucket).collect()
        base = dt.datetime(1970, 1, 1)
        got_norm = sorted(
            ((r.user_id, int((r.first_event_time - base).total_seconds() * 1e6), int((r.last_event_time - base).total_seconds() * 1e6), r.number_events) for r in got),
            key=str,
        )
        assert got_norm == _brute_chain(blocks, 5_000_000)


def test_merge_intervals_bridges():
    s, e, c = merge_intervals(np.array([0, 8_000_000, 4_000_000]), np.array([0, 8_000_000, 4_000_000]), np.ones(3, dtype="int64"), 5_000_000)
    assert (s.tolist(), e.tolist(), c.tolist()) == ([0], [8_000_000], [3])
    assert bag([]) == bag([])


def test_company_size_sessions_by_hand(spark):
    rows = [
        # user a at company 1 (sizes 150 and 700): two sessions of 2 and 1 events
        (1, "a", at(0), "1", 0),
        (2, "a", at(4), "1", 0),
        (3, "a", at(20), "1", 1),
        # user b at company 1: one session
        (4, "b", at(1), "1", 0),
        # user b at company 2 (NULL size): one session of 2 events
        (5, "b", at(2), "2", 0),
        (6, "b", at(3), "2", 0),
        # company 3 is listed twice with sizes in one band: counts once there
        (7, "c", at(0), "3", 0),
        # unknown company, NULL company and NULL time are no session
        (8, "c", at(0), "9", 0),
        (9, "c", at(0), None, 0),
        (10, "c", None, "1", 0),
    ]
    ev = spark.createDataFrame(rows, CE)
    dim = spark.createDataFrame(
        [("1", 150), ("1", 700), ("2", None), ("3", 20000), ("3", 50000), ("4", 5)], "id STRING, size INT"
    )
    got = {r.size_band: (r.sessions, r.users, r.events) for r in enrich.company_size_sessions(ev, dim).collect()}
    assert got == {
        "100-499": (3, 2, 4),
        "500-999": (3, 2, 4),
        "unknown": (1, 1, 2),
        "10000+": (1, 1, 1),
    }


def test_upserted_store_spreads_a_busy_user_over_files(spark, scratch):
    from eventide.plans import batch

    times = [(k, "0", at(10 * k), 0, at(9000)) for k in range(600)]
    spark.createDataFrame(times, EVENT_SCHEMA).write.parquet(scratch + "/user_events.parquet")
    store_schema = "batch_id BIGINT, user_id STRING, first_event_time TIMESTAMP, last_event_time TIMESTAMP, number_events INT, written_at TIMESTAMP"
    spark.createDataFrame([], store_schema).write.parquet(scratch + "/session_store.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = batch.session_store_upsert(spark, scratch)
        assert stored.count() == 600 and len(stored.inputFiles()) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
