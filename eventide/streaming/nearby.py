"""Streams that relate an event to those shortly before or after it.

Each micro-batch lands its rows with the watermark it runs under. When all files
are taken, the rows in time meet the few that the last run has left open. What no
later row can change is written; rows that a later one may still need stay in the
checkpoint, which therefore never holds more than the last seconds before the
watermark and what lies after it. A run repeated after a failure replaces its own files.

Rows meet within time slots, so a busy user's rows spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.timecalc import MICROS_PER_SECOND
from eventide.runtime import completed_parts
from eventide.sources.files import COMPANY_EVENT_FILE_SCHEMA, USER_EVENT_FILE_SCHEMA, paced_file_stream
from eventide.streaming.jobs import WATERMARK_DELAY, batch_watermark, beside_state, land_with_watermark, stream_session

SPAN_SECONDS = 5.0
SWITCH_SLOT_SECONDS = 60.0

EVENT_COLUMNS = "event_id BIGINT, user_id STRING, event_time TIMESTAMP, company_id STRING"

# (rows in time and open ones, watermark in microseconds) -> (finished rows, rows to keep)
Step = Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]


def _micros(time: Column | str) -> Column:
    return F.unix_micros(time)


def _slot(time: Column | str, slot_us: int) -> Column:
    return F.floor(_micros(time) / F.lit(slot_us))


def _carry_on(spark: SparkSession, output: str, checkpoint: str, columns: str, step: Step) -> None:
    """Apply ``step`` to the rows landed since the last time and those left open then.
    ``known`` tells the latter."""
    landed, settled = completed_parts(spark, f"{checkpoint}/rows", "batch_id"), completed_parts(spark, f"{checkpoint}/open", "upto")
    before = settled[-1] if settled else -1
    if not landed or landed[-1] <= before:
        return
    rows = spark.read.schema(f"{columns}, batch_id BIGINT, is_late BOOLEAN").parquet(f"{checkpoint}/rows")
    rows = rows.where((F.col("batch_id") > before) & ~F.col("is_late")).drop("batch_id", "is_late").withColumn("known", F.lit(False))
    if settled:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{checkpoint}/open/upto={before}").withColumn("known", F.lit(True)))
    finished, kept = step(rows, 1000 * batch_watermark(spark, checkpoint, landed[-1]))
    finished.write.mode("overwrite").parquet(f"{output}/after={before}")
    kept.write.mode("overwrite").parquet(f"{checkpoint}/open/upto={landed[-1]}")


# --- company switches ---------------------------------------------------------


def company_switches(events: DataFrame, span_seconds: float = SPAN_SECONDS, slot_seconds: float = SWITCH_SLOT_SECONDS) -> DataFrame:
    """Events whose user was at another company in the event before, at most
    ``span_seconds`` earlier, with that company as ``from_company_id``.

    Events with equal times are in order of their ids. User, time and company may not be NULL."""
    span, slot = (int(round(s * MICROS_PER_SECOND)) for s in (span_seconds, max(slot_seconds, span_seconds)))
    # The last events of a slot also open the next one, where they are only looked back at.
    own, reached = _slot("event_time", slot), _slot(F.timestamp_micros(_micros("event_time") + span), slot)
    rows = events.select("*", own.alias("own"), F.explode(F.array_distinct(F.array(own, reached))).alias("slot"))
    last = F.lag(F.struct("event_time", "company_id")).over(Window.partitionBy("user_id", "slot").orderBy("event_time", "event_id"))
    rows = rows.withColumn("last", last).where("own = slot").where(F.col("last.company_id") != F.col("company_id"))
    rows = rows.where(_micros("event_time") - _micros("last.event_time") <= span)
    return rows.select(*events.columns, F.col("last.company_id").alias("from_company_id"))


def run_company_switches(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    span_seconds: float = SPAN_SECONDS,
    delay: str = WATERMARK_DELAY,
    partitions: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Land each ``company_switches`` row of a company event stream once, as soon as
    the watermark has passed it, so that no late event can come between.

    Rows without a user, time or company are passed over, repeated event ids count once.
    Of a user who is behind the watermark only the last event is kept, and only while
    it is less than ``span_seconds`` old."""
    span = int(round(span_seconds * MICROS_PER_SECOND))
    events = paced_file_stream(stream_session(spark, partitions), source, COMPANY_EVENT_FILE_SCHEMA, file_format)
    timed = events.where("event_time IS NOT NULL").select("event_id", "user_id", "event_time", "company_id").withWatermark("event_time", delay)
    query = land_with_watermark(spark, timed, f"{checkpoint}/rows", checkpoint)

    def step(rows: DataFrame, now: int) -> tuple[DataFrame, DataFrame]:
        rows = rows.where("user_id IS NOT NULL AND company_id IS NOT NULL").dropDuplicates(["event_id"])
        rows = rows.withColumn("passed", F.coalesce("passed", F.lit(False))).drop("known")
        at = _micros("event_time")
        final = company_switches(rows, span_seconds).where((at <= now) & ~F.col("passed"))
        last = rows.where((at <= now) & (at + span > now)).groupBy("user_id").agg(F.max(F.struct("event_time", "event_id", "company_id")).alias("e"))
        kept = rows.where(at > now).unionByName(last.select("e.event_id", "user_id", "e.event_time", "e.company_id", F.lit(True).alias("passed")))
        return final.drop("passed"), kept

    # ``passed`` marks the open events that the watermark had passed, whose switches are landed.
    _carry_on(spark, output, checkpoint, f"{EVENT_COLUMNS}, passed BOOLEAN", step)
    return query


# --- user events and the company events around them ---------------------------


def _around(users: DataFrame, companies: DataFrame, span: int, how: str) -> DataFrame:
    """Join user events with the company events of the same user up to ``span`` microseconds away."""
    slot = _slot("event_time", span)
    near = companies.select(
        F.col("event_id").alias("company_event_id"), F.col("event_time").alias("company_event_time"), "company_id",
        F.col("user_id").alias("_user"), F.col("known").alias("_known"), F.explode(F.array(slot - 1, slot, slot + 1)).alias("_near"))
    users = users.drop("company_id").withColumn("_slot", slot)
    close = F.abs(_micros("event_time") - _micros("company_event_time")) <= span
    return users.join(near, (F.col("user_id") == F.col("_user")) & (F.col("_slot") == F.col("_near")) & close, how)


def run_company_attribution(
    spark: SparkSession,
    user_source: str,
    company_source: str,
    output: str,
    checkpoint: str,
    span_seconds: float = SPAN_SECONDS,
    delay: str = WATERMARK_DELAY,
    partitions: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Pair user events with the company events of the same user at most
    ``span_seconds`` before or after, whichever arrives first.

    Each micro-batch takes one file of either stream. The slower stream sets the
    watermark. A user event without a partner is landed with NULL company columns
    once none can come any more. Rows without a time take no part, and events
    without a user have no partner. Repeated rows pair each time."""
    s, span = stream_session(spark, partitions), int(round(span_seconds * MICROS_PER_SECOND))
    s.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")

    def side(source: str, schema: str, company_id: Column, of_company: bool) -> DataFrame:
        rows = paced_file_stream(s, source, schema, file_format).where("event_time IS NOT NULL")
        return rows.withWatermark("event_time", delay).select("event_id", "user_id", "event_time", company_id.alias("company_id"), F.lit(of_company).alias("of_company"))

    users = side(user_source, USER_EVENT_FILE_SCHEMA, F.lit(None).cast("string"), False)
    both = users.unionByName(side(company_source, COMPANY_EVENT_FILE_SCHEMA, F.col("company_id"), True))
    query = land_with_watermark(spark, beside_state(both.withColumn("paired", F.lit(False)), partitions), f"{checkpoint}/rows", checkpoint)

    def step(rows: DataFrame, now: int) -> tuple[DataFrame, DataFrame]:
        users, companies = rows.where("NOT of_company"), rows.where("of_company")
        is_open = _micros("event_time") + span > now
        pairs = _around(users, companies, span, "left")
        alone = F.col("company_event_time").isNull()
        finished = pairs.where((~alone & ~(F.col("known") & F.col("_known"))) | (alone & ~F.col("paired") & ~is_open))
        waiting = users.where(is_open)
        kept = companies.where(is_open).unionByName(waiting.where("paired"))
        for how, paired in (("left_semi", True), ("left_anti", False)):
            part = _around(waiting.where("NOT paired"), companies, span, how).withColumn("paired", F.lit(paired))
            kept = kept.unionByName(part.withColumn("company_id", F.lit(None).cast("string")).drop("_slot"))
        return finished.select("event_id", "user_id", "event_time", "company_event_id", "company_event_time", "company_id"), kept.drop("known")

    _carry_on(spark, output, checkpoint, f"{EVENT_COLUMNS}, of_company BOOLEAN, paired BOOLEAN", step)
    return query
