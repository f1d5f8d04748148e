"""Shared test helpers: building event frames and comparing results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

BASE = dt.datetime(2025, 3, 3, 0, 0, 0)
EVENT_SCHEMA = "event_id BIGINT, user_id STRING, event_time TIMESTAMP, file_no INT, arrived_at TIMESTAMP"


def at(seconds: float | None) -> dt.datetime | None:
    """A time ``seconds`` after the base time (microsecond precision)."""
    if seconds is None:
        return None
    return BASE + dt.timedelta(microseconds=round(seconds * 1_000_000))


def events(spark, rows):
    """rows: (event_id, user_id, seconds, file_no); arrived_at is one hour after the base."""
    data = [(eid, uid, at(sec), f, BASE + dt.timedelta(hours=1)) for eid, uid, sec, f in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 5)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 5)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def brute_sessions(rows, gap_s=5.0):
    """Reference gap sessions in plain Python: rows are (user, seconds)."""
    by_user = collections.defaultdict(list)
    for user, sec in rows:
        if sec is not None:
            by_user[user].append(round(sec * 1_000_000))
    out = []
    gap = round(gap_s * 1_000_000)
    for user, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((user, start, prev, n))
    return collections.Counter(
        (u, BASE + dt.timedelta(microseconds=s), BASE + dt.timedelta(microseconds=e), n) for u, s, e, n in out
    )
