"""Reports over gap sessions.

Every report takes the output of :func:`eventide.operators.sessions.gap_sessions`
(or of :func:`tag_sessions` where it needs the rows) and aggregates it with
partial aggregation, so no user or day is gathered whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecalc import MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_micros, seconds_between, utc_date


def _duration(sessions: DataFrame) -> F.Column:
    return seconds_between(F.col("last_event_time"), F.col("first_event_time"))


def user_session_stats(sessions: DataFrame, key: str = "user_id") -> DataFrame:
    """Per key: sessions, events, first and last time, total and longest duration."""
    dur = _duration(sessions)
    return sessions.groupBy(key).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("number_events").cast("bigint").alias("events"),
        F.min("first_event_time").alias("first_seen"),
        F.max("last_event_time").alias("last_seen"),
        F.sum(F.unix_micros("last_event_time") - F.unix_micros("first_event_time")).alias("_total_us"),
        F.max(dur).alias("longest_session_seconds"),
    ).select(
        key,
        "sessions",
        "events",
        "first_seen",
        "last_seen",
        (F.col("_total_us") / F.lit(float(MICROS_PER_SECOND))).alias("total_session_seconds"),
        "longest_session_seconds",
    )


def daily_session_stats(sessions: DataFrame, key: str = "user_id") -> DataFrame:
    """Per UTC date of session start: sessions, events, distinct keys, mean size and duration."""
    return (
        sessions.groupBy(utc_date("first_event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("number_events").cast("bigint").alias("events"),
            F.countDistinct(key).alias("users"),
            F.sum(F.unix_micros("last_event_time") - F.unix_micros("first_event_time")).alias("_total_us"),
        )
        .select(
            "day",
            "sessions",
            "events",
            "users",
            (F.col("events") / F.col("sessions")).alias("avg_events"),
            (F.col("_total_us") / F.lit(float(MICROS_PER_SECOND)) / F.col("sessions")).alias("avg_duration_seconds"),
        )
    )


def session_length_distribution(sessions: DataFrame) -> DataFrame:
    """How many sessions have each number of events."""
    return sessions.groupBy("number_events").agg(F.count(F.lit(1)).alias("sessions"))


def concurrent_sessions_per_minute(sessions: DataFrame) -> DataFrame:
    """Per UTC minute, the sessions active at some moment of it.

    A session is active in every minute from the one holding its first event
    to the one holding its last, so each session expands to its own minutes
    and the expansion grows with the output, not with the input."""
    minutes = F.sequence(
        floor_micros("first_event_time", MICROS_PER_MINUTE),
        floor_micros("last_event_time", MICROS_PER_MINUTE),
        F.lit(MICROS_PER_MINUTE),
    )
    return (
        sessions.select(F.explode(minutes).alias("_m"))
        .groupBy(F.timestamp_micros("_m").alias("minute"))
        .agg(F.count(F.lit(1)).alias("active_sessions"))
    )


def top_keys_by_sessions(sessions: DataFrame, key: str = "user_id", n: int = 20) -> DataFrame:
    """The ``n`` non-NULL keys with the most sessions, ties by key as text."""
    per_key = (
        sessions.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("number_events").cast("bigint").alias("events"))
    )
    top = per_key.orderBy(F.col("sessions").desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("sessions").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, "sessions", "events")


def approx_duration_quantiles(
    sessions: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of session duration in seconds, one row per q."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = sessions.agg(F.percentile_approx(_duration(sessions), qs, accuracy).alias("_v"))
    return agg.select(F.posexplode(qs).alias("_i", "q"), "_v").select(
        "q", F.col("_v")[F.col("_i")].alias("duration_seconds")
    )


def sessions_spanning_files(tagged: DataFrame, key: str = "user_id", file_col: str = "file_no") -> DataFrame:
    """Sessions whose rows came in more than one input file.

    Takes rows tagged with their session; the distinct count is planned as a
    two-level aggregation, so a long session of a hot key is reduced map-side."""
    return (
        tagged.groupBy(key, F.col("session_first").alias("first_event_time"))
        .agg(
            F.max("session_last").alias("last_event_time"),
            F.count(F.lit(1)).alias("number_events"),
            F.countDistinct(file_col).alias("files"),
        )
        .where(F.col("files") > 1)
    )


def as_of_micros(as_of: str | datetime) -> int:
    """Microseconds since the epoch of a clock time; text without an offset is UTC."""
    when = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    delta = when - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def expired_as_of(sessions: DataFrame, as_of: str | datetime, gap_seconds: float) -> DataFrame:
    """Sessions whose last event plus the gap is at or before ``as_of``."""
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    return sessions.where(F.unix_micros("last_event_time") + F.lit(gap_us) <= F.lit(as_of_micros(as_of)))


def ongoing_flag(last_col: str, as_of: str | datetime, gap_seconds: float) -> F.Column:
    """True where a session ending at ``last_col`` is still open at ``as_of``:
    its last event plus the gap lies strictly after the clock."""
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    return F.unix_micros(F.col(last_col)) + F.lit(gap_us) > F.lit(as_of_micros(as_of))


# Upper edges, in seconds, of the idle-gap classes: a gap falls in the first
# class whose edge it does not exceed; longer gaps fall in an open last class.
IDLE_GAP_EDGES_SECONDS = [10, 30, 60, 300, 1800, 7200]


def idle_gap_histogram(
    gaps: DataFrame,
    key: str = "user_id",
    gap_seconds: float = 5.0,
    edges_seconds: list[int] = IDLE_GAP_EDGES_SECONDS,
) -> DataFrame:
    """Idle gaps between consecutive sessions, counted per UTC hour of day of
    the gap's start and per gap-length class, with the distinct non-NULL keys.

    Shows how far past the session gap users usually come back, hour by hour,
    which is what choosing the gap needs. Classes run from ``gap_from_seconds``
    (exclusive; the session gap for the first) to ``gap_to_seconds``
    (inclusive; NULL for the open last class). Input: rows of
    ``inter_session_gaps``. Counts combine map-side; the output has at most
    24 rows per class."""
    idle_us = F.unix_micros("session_start") - F.unix_micros("previous_session_end")
    lowers = [gap_seconds] + list(edges_seconds)
    upper = F.lit(None).cast("int")
    lower = F.lit(lowers[-1])
    for lo, hi in reversed(list(zip(lowers, edges_seconds))):
        hit = idle_us <= F.lit(int(hi * MICROS_PER_SECOND))
        upper = F.when(hit, F.lit(int(hi))).otherwise(upper)
        lower = F.when(hit, F.lit(lo)).otherwise(lower)
    hour = F.floor(F.pmod(F.unix_micros("previous_session_end"), F.lit(86_400 * MICROS_PER_SECOND)) / F.lit(3600 * MICROS_PER_SECOND))
    return (
        gaps.select(
            key,
            hour.cast("int").alias("hour_of_day"),
            lower.cast("double").alias("gap_from_seconds"),
            upper.alias("gap_to_seconds"),
        )
        .groupBy("hour_of_day", "gap_from_seconds", "gap_to_seconds")
        .agg(F.count(F.lit(1)).alias("gaps"), F.countDistinct(key).alias("users"))
    )


def weekly_retention(events: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Of the keys first seen in each week (from Monday, UTC), how many are
    active in each later one. Rows without a key or a time don't count."""
    day = F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")
    known = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    weeks = known.select(F.col(key).alias("_k"), (day - F.pmod(day + 3, F.lit(7))).alias("_week")).distinct()
    active = weeks.withColumn("_cohort", F.min("_week").over(Window.partitionBy("_k"))).groupBy("_cohort", "_week").agg(F.count("*").alias("active_users"))
    cohorts = active.where("_week = _cohort").select(F.col("_cohort"), F.col("active_users").alias("cohort_users"))
    return active.join(cohorts, "_cohort").select(
        F.date_from_unix_date("_cohort").alias("cohort_week"),
        ((F.col("_week") - F.col("_cohort")) / 7).cast("int").alias("week_number"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )
