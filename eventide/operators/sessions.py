"""Gap sessionization that stays parallel on hot keys.

A session is a run of one key's events in time order in which no event comes
more than ``gap`` after the previous one: a larger gap starts a new session, a
gap of exactly ``gap`` or a tie stays. Rows with a NULL time are ignored and a
NULL key is one key of its own.

The textbook plan, ``Window.partitionBy(key).orderBy(time)``, sends all rows of
one key to one task; with one account holding a third of the rows that task is
the whole job. Here the time axis is cut into fixed buckets first:

1. ``Window.partitionBy(key, bucket).orderBy(time)`` splits every
   (key, bucket) into local sessions. Hot keys spread over their buckets.
2. The local sessions are summarised per (key, bucket, local number), on the
   partitioning the window already produced, so there is no second shuffle.
3. Only the first and last local session of a bucket can continue into a
   neighbouring bucket. Those boundary segments, at most two per active
   bucket, are chained per key with a second, small window. Its per-key input
   is bounded by the number of buckets the key is active in, not by its rows.
4. Interior local sessions are final as they are; chained segments are merged.

Per-event tags (session number, session first and last time) come from one
join of the events with a per-(key, bucket) table on the partitioning the
first window left, so the full rows are shuffled once. The per-(key, bucket)
table is built from a second, narrow pass over the key and time columns
alone; it has one row per active bucket and is the only side the join moves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecalc import MICROS_PER_SECOND
from eventide.operators.spread import deal, tasks_for

DEFAULT_GAP_SECONDS = 5.0
DEFAULT_BUCKET_SECONDS = 60.0

SESSION_COLUMNS = ["first_event_time", "last_event_time", "number_events"]


@dataclass(frozen=True)
class GapSpec:
    """Parameters of gap sessionization.

    ``keys``: columns that identify one stream of events (NULL is a value).
    ``time``: the event-time column. ``gap_seconds``: the inactivity gap.
    ``bucket_seconds``: width of the time buckets that spread hot keys; it
    changes the plan, never the result.
    """

    keys: tuple[str, ...] = ("user_id",)
    time: str = "event_time"
    gap_seconds: float = DEFAULT_GAP_SECONDS
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS

    @property
    def gap_us(self) -> int:
        return int(round(self.gap_seconds * MICROS_PER_SECOND))

    @property
    def bucket_us(self) -> int:
        return max(1, int(round(self.bucket_seconds * MICROS_PER_SECOND)))


def _spec(keys: Sequence[str] | str | None, time: str, gap_seconds: float, bucket_seconds: float) -> GapSpec:
    if keys is None:
        keys = ("user_id",)
    elif isinstance(keys, str):
        keys = (keys,)
    return GapSpec(tuple(keys), time, gap_seconds, bucket_seconds)


def _prepare(events: DataFrame, spec: GapSpec) -> DataFrame:
    """Timed rows with the packed key ``_k``, microseconds ``_us`` and bucket ``_b``."""
    b = spec.bucket_us
    return (
        events.where(F.col(spec.time).isNotNull())
        .withColumn("_k", F.struct(*[F.col(k) for k in spec.keys]))
        .withColumn("_us", F.unix_micros(F.col(spec.time)))
        .withColumn("_b", F.expr(f"(_us - pmod(_us, {b}L)) div {b}L"))
    )


def _local_sessions(events: DataFrame, spec: GapSpec) -> DataFrame:
    """Adds ``_lsid``, the session number within the row's (key, bucket)."""
    w = Window.partitionBy("_k", "_b").orderBy("_us")
    prev = F.lag("_us").over(w)
    brk = F.when(F.col("_us") - prev > F.lit(spec.gap_us), 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("_brk", brk).withColumn("_lsid", F.sum("_brk").over(running)).drop("_brk")


def _partials(local: DataFrame) -> DataFrame:
    """One row per local session, with the bucket's highest local number ``_top``."""
    partial = local.groupBy("_k", "_b", "_lsid").agg(
        F.min("_us").alias("_s"), F.max("_us").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    return partial.withColumn("_top", F.max("_lsid").over(Window.partitionBy("_k", "_b")))


def _chained_segments(partial: DataFrame, spec: GapSpec, tasks: int | None = None) -> DataFrame:
    """Boundary segments with their chain number and the chain's totals.

    A segment is the first (``_pos`` 0) or last (``_pos`` 1) local session of a
    bucket; a bucket with one local session gives one segment that is both.
    """
    segs = partial.where((F.col("_lsid") == 0) | (F.col("_lsid") == F.col("_top"))).withColumn(
        "_pos", F.when(F.col("_lsid") == 0, 0).otherwise(1)
    )
    segs = deal(segs, tasks, "_k")
    w = Window.partitionBy("_k").orderBy("_s")
    prev_end = F.lag("_e").over(w)
    cbrk = F.when(prev_end.isNull() | (F.col("_s") - prev_end > F.lit(spec.gap_us)), 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segs = segs.withColumn("_cbrk", cbrk).withColumn("_chain", F.sum("_cbrk").over(running))
    wc = Window.partitionBy("_k", "_chain")
    return (
        segs.withColumn("_cs", F.min("_s").over(wc))
        .withColumn("_ce", F.max("_e").over(wc))
        .withColumn("_cn", F.sum("_n").over(wc))
    )


def _unpack(df: DataFrame, spec: GapSpec) -> list[Column]:
    return [F.col(f"_k.{k}").alias(k) for k in spec.keys]


def gap_sessions(
    events: DataFrame,
    keys: Sequence[str] | str | None = None,
    time: str = "event_time",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per gap session: the keys, ``first_event_time``,
    ``last_event_time`` and ``number_events`` (rows, repeats included)."""
    spec = _spec(keys, time, gap_seconds, bucket_seconds)
    # A task's memory follows its rows, so their number must not grow with the table.
    tasks = tasks_for(events)
    partial = _partials(_local_sessions(deal(_prepare(events, spec), tasks, "_k", "_b"), spec))
    interior = partial.where((F.col("_lsid") > 0) & (F.col("_lsid") < F.col("_top"))).select(
        "_k", "_s", "_e", "_n"
    )
    chained = (
        _chained_segments(partial, spec, tasks)
        .groupBy("_k", "_chain")
        .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n"))
        .select("_k", "_s", "_e", "_n")
    )
    merged = interior.unionByName(chained)
    return merged.select(
        *_unpack(merged, spec),
        F.timestamp_micros("_s").alias("first_event_time"),
        F.timestamp_micros("_e").alias("last_event_time"),
        F.col("_n").cast("bigint").alias("number_events"),
    )


def _bucket_table(partial: DataFrame, spec: GapSpec) -> DataFrame:
    """Per (key, bucket): how its first and last local sessions end up, and the
    number of sessions that start in earlier buckets of the key."""
    segs = _chained_segments(partial, spec)
    first = F.col("_pos") == 0
    last = F.col("_lsid") == F.col("_top")
    per_bucket = segs.groupBy("_k", "_b").agg(
        F.max("_top").alias("_top"),
        F.max(F.when(first, F.col("_cbrk"))).alias("_s0"),
        F.max(F.when(first, F.col("_cs"))).alias("_f_first"),
        F.max(F.when(first, F.col("_ce"))).alias("_f_last"),
        F.max(F.when(first, F.col("_cn"))).alias("_f_n"),
        F.max(F.when(last, F.col("_cs"))).alias("_l_first"),
        F.max(F.when(last, F.col("_ce"))).alias("_l_last"),
        F.max(F.when(last, F.col("_cn"))).alias("_l_n"),
    )
    starts = F.col("_s0") + F.col("_top")
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.withColumn("_offset", F.coalesce(F.sum(starts).over(before), F.lit(0)))


def tag_sessions(
    events: DataFrame,
    keys: Sequence[str] | str | None = None,
    time: str = "event_time",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every timed row with its session's tags added.

    ``session_id``: the key's session number, 0 for its first session in time
    order. ``session_first``, ``session_last``: the session's earliest and latest
    time. ``session_events``: rows in the session. Rows with a NULL time are
    left out; every other column passes through unchanged.
    """
    spec = _spec(keys, time, gap_seconds, bucket_seconds)
    local = _local_sessions(_prepare(events, spec), spec)
    buckets = _bucket_table(_partials(local), spec)
    wl = Window.partitionBy("_k", "_b", "_lsid")
    local = (
        local.withColumn("_lf", F.min("_us").over(wl))
        .withColumn("_ll", F.max("_us").over(wl))
        .withColumn("_ln", F.count(F.lit(1)).over(wl))
    )
    joined = local.join(buckets, on=["_k", "_b"], how="inner")
    is_first = F.col("_lsid") == 0
    is_last = F.col("_lsid") == F.col("_top")
    tagged = (
        joined.withColumn("session_id", (F.col("_offset") + F.col("_lsid") - 1 + F.col("_s0")).cast("bigint"))
        .withColumn(
            "session_first",
            F.timestamp_micros(
                F.when(is_first, F.col("_f_first")).when(is_last, F.col("_l_first")).otherwise(F.col("_lf"))
            ),
        )
        .withColumn(
            "session_last",
            F.timestamp_micros(
                F.when(is_last, F.col("_l_last")).when(is_first, F.col("_f_last")).otherwise(F.col("_ll"))
            ),
        )
        .withColumn(
            "session_events",
            F.when(is_last, F.col("_l_n")).when(is_first, F.col("_f_n")).otherwise(F.col("_ln")).cast("bigint"),
        )
    )
    return tagged.drop(*[c for c in tagged.columns if c.startswith("_")])


def chain_points(points: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Gap sessions of counted points in time: ``user_id``, ``us`` (microseconds) and ``n`` (events).

    Points of a user within a slot as long as the gap share a session, so one piece a slot
    is dealt on, however many they are. Pieces are chained within spans of 720 slots. Only a run
    that comes within the gap of its span's edge can go on in the next one: those few
    meet in one group per user, while all others stay in their span's."""
    gap = int(round(gap_seconds * MICROS_PER_SECOND))
    span = 720 * gap

    def start(length: int) -> Column:
        return F.col("us") - F.pmod("us", F.lit(length))

    def chain(pieces: DataFrame, *keys: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("_s")
        opens = F.coalesce((F.col("_s") - F.lag("_e").over(in_order) > F.lit(gap)).cast("int"), F.lit(0))
        run = F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return pieces.withColumn("_opens", opens).withColumn("_run", run).groupBy(*keys, "_run").agg(
            F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n"))

    pieces = points.groupBy("user_id", start(span).alias("_span"), start(gap).alias("_slot")).agg(
        F.min("us").alias("_s"), F.max("us").alias("_e"), F.sum("n").alias("_n"))
    inside = (F.col("_s") - F.col("_span") > F.lit(gap)) & (F.col("_span") + F.lit(span) - F.col("_e") > F.lit(gap))
    runs = chain(pieces, "user_id", "_span").withColumn("_group", F.when(inside, F.col("_span")))
    return chain(runs, "user_id", "_group").select(
        "user_id",
        F.timestamp_micros("_s").alias("first_event_time"),
        F.timestamp_micros("_e").alias("last_event_time"),
        F.col("_n").cast("bigint").alias("number_events"),
    )


def gap_sessions_in_batch(
    events: DataFrame,
    keys: Sequence[str] | str | None = None,
    time: str = "event_time",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Gap sessions of one bounded micro-batch, in a single shuffle.

    A per-key window is safe here because its input is one micro-batch, whose
    size the stream's pacing bounds; use :func:`gap_sessions` for tables."""
    spec = _spec(keys, time, gap_seconds, DEFAULT_BUCKET_SECONDS)
    w = Window.partitionBy(*spec.keys).orderBy(spec.time)
    us = F.unix_micros(F.col(spec.time))
    brk = F.when(us - F.lag(us).over(w) > F.lit(spec.gap_us), 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = events.where(F.col(spec.time).isNotNull()).withColumn("_brk", brk).withColumn(
        "_sid", F.sum("_brk").over(running)
    )
    return tagged.groupBy(*spec.keys, "_sid").agg(
        F.min(spec.time).alias("first_event_time"),
        F.max(spec.time).alias("last_event_time"),
        F.count(F.lit(1)).alias("number_events"),
    ).drop("_sid")
