"""Maintenance of the session store, the table of sessions a session job wrote.

A batch of the store can be written twice after a failure, and an older merge
can leave a row whose last time lies before its first. These operators
collapse re-delivered rows, report broken rows, and merge new events into the
stored sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecalc import MICROS_PER_SECOND
from eventide.operators.sessions import DEFAULT_BUCKET_SECONDS, DEFAULT_GAP_SECONDS

STORE_COLUMNS = ["batch_id", "user_id", "first_event_time", "last_event_time", "number_events", "written_at"]


def dedupe_store(store: DataFrame) -> DataFrame:
    """One row per distinct store row, all columns compared, NULL equal to NULL."""
    return store.select(*STORE_COLUMNS).distinct()


def validate_store(store: DataFrame) -> DataFrame:
    """One row per distinct store row and rule it breaks, with its copy count.

    Rules: ``last_before_first``, ``null_count``, ``bad_count`` (below 1) and
    ``repeated`` (more than one copy)."""
    counted = store.groupBy(*STORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    problems = F.array(
        F.when(F.col("last_event_time") < F.col("first_event_time"), F.lit("last_before_first")),
        F.when(F.col("number_events").isNull(), F.lit("null_count")),
        F.when(F.col("number_events") < 1, F.lit("bad_count")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
    )
    return (
        counted.withColumn("problem", F.explode(problems))
        .where(F.col("problem").isNotNull())
        .select(*STORE_COLUMNS, "copies", "problem")
    )


def chain_intervals(
    blocks: DataFrame,
    key: str = "user_id",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    carry_max: Sequence[str] = (),
) -> DataFrame:
    """Merge time intervals per key into sessions.

    ``blocks`` has the key, ``_s`` and ``_e`` (start and end in microseconds),
    ``_n`` (events, NULL for unknown) and ``_st`` (from the store). Ordered by
    start, a block joins the current session when its start is at most the
    gap after the greatest end so far, else it starts a new one. Each column
    named in ``carry_max`` is kept as its greatest value over the session's
    blocks.

    Blocks are bucketed by start. Within a (key, bucket) a window chains them
    into local runs. A run joins the session carried in from earlier buckets
    when its start is within the gap of the greatest end of all earlier
    buckets; because runs are ordered and separated, the runs that join form a
    prefix of the bucket. The per-key pass therefore runs over one row per
    active bucket only.
    """
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    b = max(1, int(round(bucket_seconds * MICROS_PER_SECOND)))
    keyed = blocks.withColumn("_k", F.struct(F.col(key))).withColumn(
        "_b", F.expr(f"(_s - pmod(_s, {b}L)) div {b}L")
    )
    w = Window.partitionBy("_k", "_b").orderBy("_s", "_e")
    upto_prev = w.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_max = F.max("_e").over(upto_prev)
    brk = F.when(prev_max.isNull() | (F.col("_s") - prev_max > F.lit(gap_us)), 1).otherwise(0)
    local = keyed.withColumn("_brk", brk).withColumn("_run", F.sum("_brk").over(upto_here) - 1)
    runs = local.groupBy("_k", "_b", "_run").agg(
        F.min("_s").alias("_rs"),
        F.max("_e").alias("_re"),
        F.sum("_n").alias("_rn"),
        F.max(F.when(F.col("_n").isNull(), 1).otherwise(0)).alias("_unknown"),
        F.max(F.col("_st").cast("int")).alias("_rst"),
        *[F.max(c).alias(c) for c in carry_max],
    )
    # Per bucket: its greatest end, and how many leading runs join the session
    # carried in from earlier buckets.
    per_bucket = runs.groupBy("_k", "_b").agg(
        F.max("_re").alias("_bmax"),
        F.count(F.lit(1)).alias("_nruns"),
        F.collect_list(F.struct("_run", "_rs")).alias("_starts"),
    )
    wk = Window.partitionBy("_k").orderBy("_b")
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_carry", F.max("_bmax").over(earlier))
    absorbed = F.when(
        F.col("_carry").isNull(),
        F.lit(0),
    ).otherwise(
        F.size(F.filter("_starts", lambda r: r["_rs"] - F.col("_carry") <= F.lit(gap_us)))
    )
    per_bucket = per_bucket.withColumn("_absorbed", absorbed).withColumn(
        "_new", F.col("_nruns") - F.col("_absorbed")
    )
    per_bucket = per_bucket.withColumn(
        "_offset", F.coalesce(F.sum("_new").over(earlier), F.lit(0))
    ).select("_k", "_b", "_absorbed", "_offset")
    numbered = runs.join(per_bucket, on=["_k", "_b"], how="inner").withColumn(
        "_sid",
        F.when(F.col("_run") < F.col("_absorbed"), F.col("_offset") - 1).otherwise(
            F.col("_offset") + F.col("_run") - F.col("_absorbed")
        ),
    )
    merged = numbered.groupBy("_k", "_sid").agg(
        F.min("_rs").alias("_s"),
        F.max("_re").alias("_e"),
        F.sum("_rn").alias("_n"),
        F.max("_unknown").alias("_unknown"),
        F.max("_rst").alias("_st"),
        *[F.max(c).alias(c) for c in carry_max],
    )
    return merged.select(
        F.col(f"_k.{key}").alias(key),
        F.timestamp_micros("_s").alias("first_event_time"),
        F.timestamp_micros("_e").alias("last_event_time"),
        F.when(F.col("_unknown") == 1, F.lit(None)).otherwise(F.col("_n")).cast("bigint").alias("number_events"),
        (F.col("_st") == 1).alias("from_store"),
        *carry_max,
    )


def upsert_store(
    store: DataFrame,
    events: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The store after merging the event history into it.

    Re-delivered store rows are collapsed first. Each stored row is a block
    from the lesser to the greater of its two times holding its count; each
    timed event is a one-event block. Blocks chain into sessions by the gap
    rule, and a session is ``from_store`` when it holds a stored block."""
    stored = dedupe_store(store).select(
        "user_id",
        F.least(F.unix_micros("first_event_time"), F.unix_micros("last_event_time")).alias("_s"),
        F.greatest(F.unix_micros("first_event_time"), F.unix_micros("last_event_time")).alias("_e"),
        F.col("number_events").cast("bigint").alias("_n"),
        F.lit(True).alias("_st"),
    )
    fresh = events.where(F.col("event_time").isNotNull()).select(
        "user_id",
        F.unix_micros("event_time").alias("_s"),
        F.unix_micros("event_time").alias("_e"),
        F.lit(1).cast("bigint").alias("_n"),
        F.lit(False).alias("_st"),
    )
    return chain_intervals(stored.unionByName(fresh), "user_id", gap_seconds, bucket_seconds)
