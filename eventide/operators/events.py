"""Row-level and per-user operators over the event stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecalc import MICROS_PER_SECOND, seconds_between, utc_hour
from eventide.operators.ordering import number_rows, with_previous_time
from eventide.operators.sessions import DEFAULT_GAP_SECONDS
from eventide.operators.spread import deal, tasks_for

EVENT_ORDER_TIEBREAK = ("event_id", "file_no")


def project_events(events: DataFrame, columns: Sequence[str] = ("user_id", "event_time")) -> DataFrame:
    """Keep and order the named columns; rows and values pass unchanged."""
    return events.select(*columns)


def user_event_summary(events: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Earliest time, latest time and row count per key over timed rows,
    ignoring gaps. Aggregates partially before the shuffle, so a hot key
    costs one row per map task."""
    return (
        events.where(F.col(time).isNotNull())
        .groupBy(key)
        .agg(
            F.min(time).alias("first_event_time"),
            F.max(time).alias("last_event_time"),
            F.count(F.lit(1)).alias("number_events"),
        )
    )


def ordered_user_events(events: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Each row with ``position``, its place in the key's (time, event_id,
    file_no) order with NULL times last, starting at 1."""
    numbered = number_rows(events, [key], time, EVENT_ORDER_TIEBREAK, name="position")
    return numbered.select("event_id", "file_no", key, time, "position")


def event_time_gaps(events: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Timed rows with ``time_diff``: seconds since the key's previous row,
    NULL for the first and 0 for a tie."""
    prev = with_previous_time(events, [key], time, EVENT_ORDER_TIEBREAK, name="_prev_time")
    return prev.select(
        "event_id", "file_no", key, time, seconds_between(F.col(time), F.col("_prev_time")).alias("time_diff")
    )


def session_break_flags(
    events: DataFrame, key: str = "user_id", time: str = "event_time", gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Timed rows with ``session_break``: 1 where the row comes strictly more
    than the gap after the key's previous row, else 0."""
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    prev = with_previous_time(events, [key], time, EVENT_ORDER_TIEBREAK, name="_prev_time")
    diff = F.unix_micros(F.col(time)) - F.unix_micros(F.col("_prev_time"))
    flag = F.when(diff > F.lit(gap_us), 1).otherwise(0).cast("int")
    return prev.select("event_id", "file_no", key, time, flag.alias("session_break"))


def inter_session_gaps(
    events: DataFrame, key: str = "user_id", time: str = "event_time", gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """For each session but a key's first: its start, the end of the key's
    previous session and the idle seconds between them.

    A session starts exactly at a row more than the gap after the key's
    previous row, and that previous row is the last of the previous session,
    so this is a filter over previous-row times rather than a per-key window
    over sessions."""
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    prev = with_previous_time(events, [key], time, EVENT_ORDER_TIEBREAK, name="previous_session_end")
    diff = F.unix_micros(F.col(time)) - F.unix_micros(F.col("previous_session_end"))
    return prev.where(diff > F.lit(gap_us)).select(
        key,
        F.col(time).alias("session_start"),
        "previous_session_end",
        seconds_between(F.col(time), F.col("previous_session_end")).alias("idle_seconds"),
    )


# Candidate inactivity gaps (seconds) the sensitivity report compares.
CANDIDATE_GAPS_SECONDS = (1.0, 2.0, 5.0, 10.0, 30.0, 60.0, 300.0, 600.0, 1800.0, 3600.0)


def gap_sensitivity(
    events: DataFrame,
    candidate_gaps: Sequence[float] = CANDIDATE_GAPS_SECONDS,
    key: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Per candidate gap: ``sessions``, the number of gap sessions it makes
    over all timed rows, and ``events_per_session``.

    A row starts a session under gap g exactly when it is its key's first row
    or comes more than g after the key's previous row. So one pass of
    previous-row times counts every candidate at once in a single aggregate,
    combined map-side, instead of one sessionization per candidate."""
    prev = with_previous_time(events, [key], time, EVENT_ORDER_TIEBREAK, name="_prev_time")
    diff = F.unix_micros(F.col(time)) - F.unix_micros(F.col("_prev_time"))
    gaps = [float(g) for g in candidate_gaps]
    starts = [
        F.count(F.when(F.col("_prev_time").isNull() | (diff > F.lit(int(round(g * MICROS_PER_SECOND)))), 1)).alias(
            f"_s{i}"
        )
        for i, g in enumerate(gaps)
    ]
    totals = prev.agg(F.count(F.lit(1)).alias("_events"), *starts)
    per_gap = F.explode(
        F.array(*[F.struct(F.lit(g).alias("gap_seconds"), F.col(f"_s{i}").alias("sessions")) for i, g in enumerate(gaps)])
    )
    return totals.select("_events", per_gap.alias("_g")).select(
        F.col("_g.gap_seconds").alias("gap_seconds"),
        F.col("_g.sessions").alias("sessions"),
        F.try_divide(F.col("_events").cast("double"), F.col("_g.sessions")).alias("events_per_session"),
    )


def dedupe_first_delivery(events: DataFrame, id_col: str = "event_id", order_col: str = "file_no") -> DataFrame:
    """One row per id: the copy with the smallest ``order_col``.

    ``min_by`` is a plain aggregate, so copies collapse map-side before the
    shuffle and no id group is ever gathered whole."""
    others = [c for c in events.columns if c != id_col]
    picked = events.groupBy(id_col).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(id_col, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*events.columns)


def duplicate_deliveries(events: DataFrame, id_col: str = "event_id", file_col: str = "file_no") -> DataFrame:
    """Ids that occur in more than one row: copies, distinct files, first and last file."""
    return (
        deal(events.select(id_col, file_col), tasks_for(events), id_col)
        .groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(file_col).alias("files"),
            F.min(file_col).alias("first_file_no"),
            F.max(file_col).alias("last_file_no"),
        )
        .where(F.col("copies") > 1)
    )


def clock_skew_events(events: DataFrame, time: str = "event_time", arrived: str = "arrived_at") -> DataFrame:
    """Rows stamped after their file landed, with how many seconds ahead."""
    return events.where(F.col(time) > F.col(arrived)).select(
        "event_id", "file_no", "user_id", time, arrived, seconds_between(F.col(time), F.col(arrived)).alias("ahead_seconds")
    )


def out_of_order_arrivals(
    events: DataFrame, key: str = "user_id", time: str = "event_time", file_col: str = "file_no"
) -> DataFrame:
    """Rows older than the latest time of the same key among earlier files.

    The running maximum is taken over one row per (key, file), so a hot key
    costs as many rows as it has files."""
    timed = events.where(F.col(time).isNotNull()).withColumn("_k", F.struct(F.col(key)))
    per_file = timed.groupBy("_k", file_col).agg(F.max(time).alias("_fmax"))
    earlier = Window.partitionBy("_k").orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    running = per_file.withColumn("_m", F.max("_fmax").over(earlier)).drop("_fmax")
    joined = timed.join(running, on=["_k", file_col], how="inner")
    return joined.where(F.col(time) < F.col("_m")).select(
        "event_id", file_col, key, time, seconds_between(F.col("_m"), F.col(time)).alias("behind_seconds")
    )


def hourly_active_users(events: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Per UTC hour of event time: rows and distinct non-NULL keys."""
    return (
        events.where(F.col(time).isNotNull())
        .groupBy(utc_hour(time).alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(key).alias("users"))
    )


def approx_hourly_active_users(
    events: DataFrame, key: str = "user_id", time: str = "event_time", rsd: float = 0.01
) -> DataFrame:
    """Per UTC hour: HyperLogLog++ estimate of distinct non-NULL keys.

    Sketches merge map-side, so memory per hour is fixed whatever the stream
    volume; ``rsd`` 0.01 keeps nearly all hours well inside 10 %."""
    return (
        events.where(F.col(time).isNotNull())
        .groupBy(utc_hour(time).alias("hour"))
        .agg(F.approx_count_distinct(key, rsd).alias("approx_users"))
    )


def approx_arrival_delay_quantiles(
    events: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    time: str = "event_time",
    arrived: str = "arrived_at",
    accuracy: int = 5_000,
) -> DataFrame:
    """Approximate quantiles of ``arrived - time`` in seconds, one row per q.

    ``percentile_approx`` keeps a mergeable sketch per task; ``accuracy``
    bounds the rank error by 1/accuracy of the row count."""
    delay = seconds_between(F.col(arrived), F.col(time))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = events.where(F.col(time).isNotNull()).agg(
        F.percentile_approx(delay, qs, accuracy).alias("_v")
    )
    return agg.select(F.posexplode(qs).alias("_i", "q"), "_v").select(
        "q", F.col("_v")[F.col("_i")].alias("delay_seconds")
    )
