"""Per-key ordering operators that stay parallel on hot keys.

Row numbers and "previous row" lookups are per-key window functions. Ordered
over the whole key, a key holding a third of all rows would run in one task,
so both are built in two levels: a window per (key, time bucket), and a small
per-key pass over one summary row per bucket, whose size is bounded by the
number of buckets the key is active in. The buckets are joined back on the
partitioning the first window left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecalc import MICROS_PER_SECOND
from eventide.operators.sessions import DEFAULT_BUCKET_SECONDS

# Rows with a NULL time sort after every timed row; they are spread over
# buckets of this many consecutive values of the first tiebreak column.
NULL_TIME_SPREAD = 1 << 20

_MAX_LONG = (1 << 63) - 1


def _keyed(df: DataFrame, keys: Sequence[str], time: str, tiebreak: Sequence[str], bucket_seconds: float) -> DataFrame:
    b = max(1, int(round(bucket_seconds * MICROS_PER_SECOND)))
    us = F.unix_micros(F.col(time))
    timed_bucket = F.expr(f"(unix_micros({time}) - pmod(unix_micros({time}), {b}L)) div {b}L")
    if tiebreak:
        spread = F.coalesce(F.expr(f"try_cast({tiebreak[0]} as bigint) div {NULL_TIME_SPREAD}L"), F.lit(0))
    else:
        spread = F.lit(0)
    return (
        df.withColumn("_k", F.struct(*[F.col(k) for k in keys]))
        .withColumn("_us", us)
        .withColumn("_b", F.when(F.col(time).isNull(), F.lit(_MAX_LONG)).otherwise(timed_bucket))
        .withColumn("_b2", F.when(F.col(time).isNull(), spread).otherwise(F.lit(0)))
    )


def _order(time: str, tiebreak: Sequence[str]):
    return [F.col(time).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str] = (),
    name: str = "position",
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``name``: 1 for the key's first row by (time, tiebreak...) with NULL
    times last, rising by 1."""
    keyed = _keyed(df, keys, time, tiebreak, bucket_seconds)
    w = Window.partitionBy("_k", "_b", "_b2").orderBy(*_order(time, tiebreak))
    local = keyed.withColumn("_rn", F.row_number().over(w))
    counts = local.groupBy("_k", "_b", "_b2").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("_k").orderBy("_b", "_b2").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    out = local.join(offsets, on=["_k", "_b", "_b2"], how="inner").withColumn(
        name, (F.col("_off") + F.col("_rn")).cast("bigint")
    )
    return out.drop("_k", "_us", "_b", "_b2", "_rn", "_off")


def with_previous_time(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str] = (),
    name: str = "previous_time",
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Timed rows with ``name``: the time of the key's previous row by
    (time, tiebreak...), NULL for its first row. Rows with a NULL time are
    left out."""
    timed = df.where(F.col(time).isNotNull())
    keyed = _keyed(timed, keys, time, tiebreak, bucket_seconds)
    w = Window.partitionBy("_k", "_b").orderBy(*_order(time, tiebreak))
    local = keyed.withColumn("_prev", F.lag("_us").over(w))
    last_per_bucket = local.groupBy("_k", "_b").agg(F.max("_us").alias("_bmax"))
    wk = Window.partitionBy("_k").orderBy("_b")
    carried = last_per_bucket.withColumn("_carry", F.lag("_bmax").over(wk)).drop("_bmax")
    out = local.join(carried, on=["_k", "_b"], how="inner").withColumn(
        name, F.timestamp_micros(F.coalesce(F.col("_prev"), F.col("_carry")))
    )
    return out.drop("_k", "_us", "_b", "_b2", "_prev", "_carry")
