"""The busiest moment of each key: the span of fixed length with the most events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecalc import MICROS_PER_SECOND
from eventide.operators.spread import deal, tasks_for

BUCKET_SECONDS = 600.0


def busiest_spans(
    events: DataFrame,
    key: str = "user_id",
    time: str = "event_time",
    id_col: str = "event_id",
    seconds: float = 60.0,
    bucket_seconds: float = BUCKET_SECONDS,
) -> DataFrame:
    """Per key: ``peak_events``, the most events in any ``seconds`` from one of its
    events on (end excluded), ``peak_start``, the earliest such event, and
    ``number_events``. Rows equal in id, key and time are one event; rows without a
    time don't count, and a NULL key is a key.

    One shuffle deals the events by key and time bucket, so that a busy key spreads
    over many tasks. An event also goes to the bucket before its own if a span that
    begins there can reach it. How many events lie in a span is the difference of
    two running counts, at its start and at its end.
    """
    span = int(round(seconds * MICROS_PER_SECOND))
    width = max(span, int(round(bucket_seconds * MICROS_PER_SECOND)))
    at = F.unix_micros(time)
    buckets = F.array_distinct(F.array(F.floor(at / F.lit(width)), F.floor((at - F.lit(span - 1)) / F.lit(width))))
    rows = events.where(F.col(time).isNotNull()).select(F.col(key).alias("k"), F.col(id_col).alias("id"), at.alias("at"), F.explode(buckets).alias("bucket"))
    tasks = tasks_for(events)
    dealt = rows.repartition("k", "bucket") if tasks is None else deal(rows, tasks, "k", "bucket")
    moments = dealt.distinct().groupBy("k", "bucket", "at").agg(F.count(F.lit(1)).alias("n"))
    in_bucket = Window.partitionBy("k", "bucket")
    earlier = in_bucket.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = moments.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    own = F.floor(F.col("at") / F.lit(width)) == F.col("bucket")
    starts, ends = F.lit(1), F.lit(0)  # an event at a span's very end lies outside it
    marks = F.array(
        F.struct(F.col("at").alias("moment"), starts.alias("kind"), F.col("n"), F.lit(None).cast("bigint").alias("start")),
        F.struct((F.col("at") + F.lit(span)).alias("moment"), ends.alias("kind"), F.lit(0).cast("bigint").alias("n"), F.when(own, F.col("at")).alias("start")),
    )
    marked = counted.select("k", "bucket", "before", F.when(own, F.col("n")).alias("own_n"), F.explode(marks).alias("m"))
    until = in_bucket.orderBy("m.moment", "m.kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = marked.withColumn("inside", F.sum("m.n").over(until) - F.col("before"))
    peak = F.when(F.col("m.start").isNotNull(), F.struct("inside", (-F.col("m.start")).alias("start")))
    per_bucket = inside.groupBy("k", "bucket").agg(F.max(peak).alias("peak"), F.sum(F.when(F.col("m.start").isNotNull(), F.col("own_n"))).alias("n"))
    found = per_bucket.where(F.col("peak").isNotNull()).groupBy("k").agg(F.max("peak").alias("peak"), F.sum("n").alias("n"))
    return found.select(
        F.col("k").alias(key), F.col("peak.inside").alias("peak_events"), F.timestamp_micros(-F.col("peak.start")).alias("peak_start"), F.col("n").alias("number_events"))
