"""Structured Streaming jobs over landed event files.

Every job reads a folder of landed files one file per micro-batch, keeps its
progress, watermark and state in a checkpoint folder, and writes each output
exactly once: the Parquet file sink commits files per batch in its own log,
and callback sinks overwrite a folder keyed by the batch id, so a batch
replayed after a failure replaces its own files. Running a job again with the
same checkpoint resumes after the last committed batch.

Jobs run in a child session of the caller's, so their settings (UTC session
time, state partitions, no-data batches) do not leak into the caller's.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions.timecalc import MICROS_PER_SECOND
from eventide.runtime import completed_parts, read_small_file, write_small_file
from eventide.operators import enrich, sessions as sess, store
from eventide.sinks.writers import print_rows
from eventide.sources import csv as csvsrc
from eventide.sources.files import COMPANY_EVENT_FILE_SCHEMA, USER_EVENT_FILE_SCHEMA, paced_file_stream
from eventide.streaming.stateful import (
    gap_session_state,
    timer_session_state,
)

GAP_SECONDS = 5.0
WATERMARK_DELAY = "1 second"

SESSION_OUTPUT = "user_id STRING, first_event_time TIMESTAMP, last_event_time TIMESTAMP, number_events BIGINT"
GAP_STATE = "firsts ARRAY<BIGINT>, lasts ARRAY<BIGINT>, counts ARRAY<BIGINT>"
TIMER_STATE = "first_us BIGINT, last_us BIGINT, n BIGINT, timer_ms BIGINT"
LANDED_ROWS = "event_id BIGINT, file_no INT, user_id STRING, event_time TIMESTAMP, watermark TIMESTAMP, watermark_before TIMESTAMP, batch_id BIGINT, is_late BOOLEAN"
LATE_COLUMNS = ["event_id", "file_no", "user_id", "event_time"]
JOIN_COLUMNS = ["event_id", "user_id", "event_time", "company_id", "file_no", "id", "size"]


# Spark's other way of writing a checkpoint's small files asks the file system several times more for each.
CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
# The least part of a landed file that is worth a task of its own.
FILE_PART_BYTES = 1 << 20
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_session(
    spark: SparkSession,
    state_partitions: int | None = None,
    no_data_batches: bool = True,
    large_state: bool = False,
) -> SparkSession:
    """A child session for one streaming job.

    ``state_partitions`` fixes the number of state store partitions when the
    checkpoint is created (later runs keep the checkpoint's). With
    ``no_data_batches`` off, Spark runs a batch only when a file lands.
    ``large_state`` is for jobs whose state grows with the whole input: it
    keeps state in RocksDB on local disk instead of executor memory and
    checkpoints only each batch's changes. The provider is fixed when the
    checkpoint is created, so it applies to new checkpoints only."""
    child = spark.newSession()
    child.conf.set("spark.sql.session.timeZone", "UTC")
    child.conf.set("spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILES)
    # A batch is one file: several tasks share a large one, which holds up the next file otherwise.
    child.conf.set("spark.sql.files.openCostInBytes", str(FILE_PART_BYTES))
    child.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # Planning a batch again midway would take longer than it saves.
    child.conf.set("spark.sql.adaptive.enabled", "false")
    if state_partitions:
        child.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    if state_partitions == 1:
        # Compiling a batch's plan would take longer than running it on so few rows.
        child.conf.set("spark.sql.codegen.wholeStage", "false")
    child.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true" if no_data_batches else "false")
    if large_state:
        child.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        child.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        # Counting the state's rows would look up every key once more.
        child.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    return child


def beside_state(events: DataFrame, state_partitions: int | None) -> DataFrame:
    """The rows of a stream, read by the task that holds the state if there is only one.

    A micro-batch then needs neither a shuffle nor a second stage, which take longer than
    its rows do. With more state partitions the rows are read and dealt in parallel."""
    return events.coalesce(1) if state_partitions == 1 else events


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process every landed file."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


# --- gap sessions -------------------------------------------------------------


def gap_session_stream(events: DataFrame, gap_seconds: float = GAP_SECONDS, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Gap sessions of a user event stream, each emitted once when the
    watermark reaches its last event plus the gap. Rows at or below the
    current watermark are dropped as late; open sessions stay in state."""
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    timed = events.where(F.col("event_time").isNotNull()).select("user_id", "event_time")
    return (
        timed.withWatermark("event_time", delay)
        .groupBy("user_id")
        .applyInPandasWithState(
            gap_session_state(gap_us, ["user_id"]), SESSION_OUTPUT, GAP_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )


def _closed_at(watermark_us: int, gap_us: int) -> Callable[[DataFrame, DataFrame | None], DataFrame]:
    def sessions(rows: DataFrame, open_before: DataFrame | None) -> DataFrame:
        points = rows.select("user_id", F.unix_micros("event_time").alias("us"), F.lit(1).cast("bigint").alias("n"))
        if open_before is not None:
            first, last = F.unix_micros("first_event_time"), F.unix_micros("last_event_time")
            # An open session goes on as points no further apart than the gap, of which the first has all its events.
            covering = F.posexplode(F.concat(F.sequence(first, last, F.lit(gap_us)), F.array(last))).alias("k", "us")
            points = points.unionByName(open_before.select("user_id", "number_events", covering).select(
                "user_id", "us", F.when(F.col("k") == 0, F.col("number_events")).otherwise(F.lit(0)).alias("n")))
        chained = sess.chain_points(points, gap_us / MICROS_PER_SECOND)
        return chained.withColumn("closed", F.unix_micros("last_event_time") + F.lit(gap_us) <= F.lit(watermark_us))

    return sessions


def run_gap_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    gap_seconds: float = GAP_SECONDS,
    delay: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Sessionize the landed user event files into ``output`` (Parquet).

    Each file is one micro-batch, which lands the rows that its watermark lets
    pass. When all files are taken, their rows and the sessions left open by the
    last run are chained at once: what the last file's watermark closes is
    written, the rest stays in the checkpoint; see ``open_sessions``."""
    query = run_late_split(spark, source, f"{checkpoint}/rows", checkpoint, delay, state_partitions, file_format)
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    _settle(spark, output, checkpoint, lambda watermark_ms: _closed_at(watermark_ms * 1000, gap_us))
    return query


def _settle(spark: SparkSession, output: str, checkpoint: str, merge_at: Callable[[int], Callable[[DataFrame, DataFrame | None], DataFrame]]) -> None:
    """Merge the rows landed since the last time with the sessions left open then.

    ``merge_at(watermark_ms)`` gives the function that does it; its result has a
    column ``closed``. Closed sessions go to the part of ``output`` named for the
    batch up to which everything was settled before, so a run repeated after a
    failure replaces its own files. The open ones, written last, complete the step."""
    landed, settled = completed_parts(spark, f"{checkpoint}/rows", "batch_id"), completed_parts(spark, f"{checkpoint}/open", "upto")
    before = settled[-1] if settled else -1
    if not landed or landed[-1] <= before:
        return
    rows = landed_rows(spark, f"{checkpoint}/rows").where((F.col("batch_id") > before) & ~F.col("is_late"))
    open_before = spark.read.parquet(f"{checkpoint}/open/upto={before}") if settled else None
    sessions = merge_at(batch_watermark(spark, checkpoint, landed[-1]))(rows, open_before).persist()
    closed = sessions.where("closed").select("user_id", "first_event_time", "last_event_time", "number_events")
    closed.write.mode("overwrite").parquet(f"{output}/after={before}")
    sessions.where("NOT closed").drop("closed").write.mode("overwrite").parquet(f"{checkpoint}/open/upto={landed[-1]}")
    sessions.unpersist()


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions that a gap or timer job has left open, read from its checkpoint."""
    last = completed_parts(spark, f"{checkpoint}/open", "upto")[-1]
    return spark.read.parquet(f"{checkpoint}/open/upto={last}").select("user_id", "first_event_time", "last_event_time", "number_events")


# --- file-by-file session table ---------------------------------------------

CHANGE_BUCKET_SECONDS = 3600.0
FRAGMENT = "struct<_s: bigint, _e: bigint, _n: bigint, last_file_no: int>"


def session_fragment_stream(events: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Keep what makes up the gap sessions of everything seen so far in state,
    merging every new row whatever its age.

    Events of one user within a slot as long as the gap always share a session, so
    one fragment a slot (first time, last time, count and greatest file number) is
    enough, and a user with a third of all rows spreads over many keys and state
    partitions. Emits the fragments that each micro-batch changes (update mode)."""
    us = F.unix_micros("event_time")
    timed = events.where(F.col("event_time").isNotNull()).select("user_id", "file_no", us.alias("us"))
    return timed.groupBy("user_id", _span_start("us", gap_seconds).alias("slot_us")).agg(
        F.min("us").alias("_s"), F.max("us").alias("_e"), F.count(F.lit(1)).alias("_n"), F.max("file_no").alias("last_file_no"))


def _span_start(us: str, seconds: float) -> Column:
    return F.col(us) - F.pmod(F.col(us), F.lit(max(1, int(round(seconds * MICROS_PER_SECOND)))))


def run_incremental_sessions(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    changes: str | None = None,
    gap_seconds: float = GAP_SECONDS,
    bucket_seconds: float = CHANGE_BUCKET_SECONDS,
    state_partitions: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Maintain the session table file by file: each landed file is one
    micro-batch that merges its rows into the table kept in the checkpoint's
    state store. The checkpoint records the files taken, so a stopped run
    resumes at the next file. ``changes``, when given, receives the (user,
    bucket) keys each file touched, with the number of ``fragments`` it changed
    there, for downstream jobs that refresh only those."""
    s = stream_session(spark, state_partitions, large_state=True)
    events = paced_file_stream(s, source, USER_EVENT_FILE_SCHEMA, file_format)
    touched = session_fragment_stream(beside_state(events, state_partitions), gap_seconds)

    def sink(batch: DataFrame, batch_id: int) -> None:
        bucket = (_span_start("_s", bucket_seconds) / F.lit(bucket_seconds * MICROS_PER_SECOND)).cast("bigint")
        keys = batch.groupBy("user_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("fragments"))
        keys.write.mode("overwrite").parquet(batch_folder(changes, batch_id))

    writer = touched.writeStream.foreachBatch(sink) if changes else touched.writeStream.format("noop")
    writer = writer.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return run_until_caught_up(writer.start())


def incremental_session_table(
    spark: SparkSession,
    checkpoint: str,
    gap_seconds: float = GAP_SECONDS,
    batch_id: int | None = None,
) -> DataFrame:
    """The session table of a file-by-file job, as of its last committed file
    or of micro-batch ``batch_id``: one row per session with ``last_file_no``,
    the greatest file number among its rows.

    The fragments are read from the state store in parallel and chained
    by the gap rule, so a session that crosses slots comes out whole."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", int(batch_id))
    # The store names fields by their function, so two have the same name: only their order tells them apart.
    fragments = reader.load(checkpoint).select(F.col("key.user_id").alias("user_id"), F.col("value").cast(FRAGMENT).alias("_f"))
    blocks = fragments.select("user_id", "_f.*", F.lit(False).alias("_st"))
    sessions = store.chain_intervals(blocks, "user_id", gap_seconds, carry_max=["last_file_no"])
    return sessions.select("user_id", "first_event_time", "last_event_time", "number_events", "last_file_no")


# --- timer sessions -----------------------------------------------------------


def timer_session_stream(events: DataFrame, timeout_seconds: float = GAP_SECONDS, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per-user sessions closed by an event-time timer set ``timeout_seconds``
    past the watermark of the last batch with rows for the user."""
    timeout_ms = int(round(timeout_seconds * 1000))
    timed = events.where(F.col("event_time").isNotNull()).select("user_id", "event_time")
    return (
        timed.withWatermark("event_time", delay)
        .groupBy("user_id")
        .applyInPandasWithState(
            timer_session_state(timeout_ms, ["user_id"]), SESSION_OUTPUT, TIMER_STATE, "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _fired_at(watermark_ms: int, timeout_ms: int) -> Callable[[DataFrame, DataFrame | None], DataFrame]:
    def sessions(rows: DataFrame, open_before: DataFrame | None) -> DataFrame:
        own = F.coalesce(F.unix_millis("watermark"), F.lit(0))
        seen = rows.groupBy("user_id", "batch_id").agg(
            F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"), F.count(F.lit(1)).alias("number_events"),
            F.max(own).alias("set_at"), F.max(F.coalesce(F.unix_millis("watermark_before"), F.lit(0))).alias("quiet_until"))
        if open_before is not None:
            seen = seen.unionByName(open_before, allowMissingColumns=True)
        by_user = Window.partitionBy("user_id").orderBy("batch_id")
        # Watermarks never fall: a timer fires if the last batch before the user's next rows is past it.
        fires = F.coalesce(F.lead("quiet_until").over(by_user), F.lit(watermark_ms)) > F.col("set_at") + F.lit(timeout_ms)
        seen = seen.withColumn("fires", fires.cast("int"))
        earlier = by_user.rowsBetween(Window.unboundedPreceding, -1)
        return seen.withColumn("run", F.coalesce(F.sum("fires").over(earlier), F.lit(0))).groupBy("user_id", "run").agg(
            F.min("first_event_time").alias("first_event_time"), F.max("last_event_time").alias("last_event_time"), F.sum("number_events").alias("number_events"),
            F.max("batch_id").alias("batch_id"), F.max("set_at").alias("set_at"), (F.max("fires") == 1).alias("closed")).drop("run")

    return sessions


def run_timer_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    timeout_seconds: float = GAP_SECONDS,
    delay: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Land the sessions that ``timer_session_stream`` describes in ``output``.

    Each file is one micro-batch, which lands its rows with the batch's watermark
    and marks those that it rejects (``late_rows`` of ``checkpoint``/rows). When all
    files are taken, the timers of all batches are worked out at once from these
    watermarks; states that have not fired stay in the checkpoint."""
    query = run_late_split(spark, source, f"{checkpoint}/rows", checkpoint, delay, state_partitions, file_format)
    _settle(spark, output, checkpoint, lambda watermark_ms: _fired_at(watermark_ms, int(round(timeout_seconds * 1000))))
    return query


# --- landed CSV files ---------------------------------------------------------


def run_csv_ingest(spark: SparkSession, source: str, feed: str, output: str, checkpoint: str, with_file_name: bool = False) -> StreamingQuery:
    """Land the rows of a feed's CSV files in ``output`` (Parquet), on request with
    their ``file_name``. Each run takes all files that are new since the last one
    in a single micro-batch."""
    rows = csvsrc.csv_stream_scan(stream_session(spark), source, feed, with_file_name=with_file_name)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", output)
    return run_until_caught_up(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# --- late rows ----------------------------------------------------------------


def batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """The watermark (milliseconds since 1970; 0: none yet) a micro-batch runs
    under, as the stream's own log of started batches has it."""
    if batch_id < 0:
        return 0
    return json.loads(read_small_file(spark, f"{checkpoint}/offsets/{batch_id}").splitlines()[1])["batchWatermarkMs"]


def run_late_split(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    delay: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Part the timed user events into those in time and those behind the watermark.

    Each landed file is one micro-batch. A row at or below the batch's watermark is
    late; ``kept_rows`` and ``late_rows`` read the two sides of ``output``."""
    s = stream_session(spark, state_partitions)
    events = paced_file_stream(s, source, USER_EVENT_FILE_SCHEMA, file_format)
    timed = events.where(F.col("event_time").isNotNull()).select(*LATE_COLUMNS).withWatermark("event_time", delay)
    return land_with_watermark(spark, timed, output, checkpoint)


def land_with_watermark(spark: SparkSession, timed: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Land the rows of a stream that has a watermark but no state.

    Each micro-batch's rows get the batch's watermark, the one of the batch before,
    and ``is_late``: whether their ``event_time`` is at or below the former."""

    last: dict[int, int] = {}  # the batch before and its watermark, so that none is read twice

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = last.pop(batch_id - 1) if batch_id - 1 in last else batch_watermark(spark, checkpoint, batch_id - 1)
        last[batch_id] = batch_watermark(spark, checkpoint, batch_id)
        own, before = (f"timestamp_millis({w})" if w else "CAST(NULL AS TIMESTAMP)" for w in (last[batch_id], earlier))
        # One text instead of many column objects, whose making would take longer than a small file's rows.
        marked = batch.selectExpr("*", f"{own} AS watermark", f"{before} AS watermark_before", f"coalesce(event_time <= {own}, false) AS is_late")
        marked.write.mode("overwrite").parquet(batch_folder(output, batch_id))

    writer = timed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return run_until_caught_up(writer.start())


def landed_rows(spark: SparkSession, output: str) -> DataFrame:
    """All rows of ``run_late_split`` with ``is_late`` and the watermarks of their batch and of the one before."""
    return spark.read.schema(LANDED_ROWS).parquet(output)


def kept_rows(spark: SparkSession, output: str) -> DataFrame:
    return landed_rows(spark, output).where(~F.col("is_late")).select(*LATE_COLUMNS)


def late_rows(spark: SparkSession, output: str) -> DataFrame:
    """The rejected rows, each with the watermark that rejected it."""
    return landed_rows(spark, output).where("is_late").select(*LATE_COLUMNS, "watermark")


# --- per-batch jobs -----------------------------------------------------------


def run_backfill_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    gap_seconds: float = GAP_SECONDS,
    clock: str = "arrived_at",
    partitions: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Sessionize each landed file on its own and land at once the sessions
    already expired at the file's clock (``clock`` column, the landing time).

    No state links batches, so a session spanning two files comes out in
    pieces, and nothing is dropped as late."""
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    s = stream_session(spark, partitions)
    events = paced_file_stream(s, source, USER_EVENT_FILE_SCHEMA, file_format)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if partitions == 1:
            batch = batch.coalesce(1)  # which spares the shuffles
        pieces = sess.gap_sessions_in_batch(batch, keys=("file_no", clock, "user_id"), gap_seconds=gap_seconds)
        expired = pieces.where(F.unix_micros("last_event_time") + F.lit(gap_us) <= F.unix_micros(clock))
        expired.select("file_no", "user_id", "first_event_time", "last_event_time", "number_events").write.mode(
            "overwrite"
        ).parquet(batch_folder(output, batch_id))

    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return run_until_caught_up(writer.start())


def show_top_rows(batch: DataFrame, batch_id: int, n: int = 20) -> None:
    """Print a micro-batch as the enrichment job displays it: ordered by user
    id, first ``n`` rows."""
    print(f"batch {batch_id}, first {n} rows by user_id:")
    batch.orderBy(F.col("user_id").asc_nulls_first()).show(n, truncate=False)


def run_company_join(
    spark: SparkSession,
    source: str,
    companies_csv: str,
    output: str,
    checkpoint: str,
    display: Callable[[DataFrame, int], None] | None = show_top_rows,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Enrich company events, one landed file per micro-batch, with the
    static company table read from headered CSV (``id STRING, size INT``)."""
    s = stream_session(spark)
    events = paced_file_stream(s, source, COMPANY_EVENT_FILE_SCHEMA, file_format)
    # Kept while the job runs, so that no micro-batch reads the table again.
    companies = csvsrc.csv_static_scan(s, companies_csv, csvsrc.COMPANY_SCHEMA).persist()
    joined = enrich.stream_static_join(events, companies).select(*JOIN_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output, batch_id))
        if display is not None:
            # From the landed files: keeping a large batch in memory takes longer than reading what is shown.
            display(s.read.schema(batch.schema).parquet(batch_folder(output, batch_id)), batch_id)

    writer = joined.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    try:
        return run_until_caught_up(writer.start())
    finally:
        companies.unpersist()


def run_company_traffic(
    spark: SparkSession,
    source: str,
    companies: DataFrame,
    output: str,
    checkpoint: str,
    display: Callable[[DataFrame], None] = print_rows,
    delay: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Events per hour and known company, landed and shown once the hour is final.

    Each landed file is one micro-batch. An hour is final when the watermark reaches
    its end; until then a row counts however late it comes. Open hours stay in the
    checkpoint. Only final counts meet the company table, so rows of unknown
    companies move the watermark like all others, and an id listed twice counts once.
    """
    s = stream_session(spark, state_partitions)
    # Rows are late by the watermark of their own batch, not of the one before.
    s.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    events = paced_file_stream(s, source, COMPANY_EVENT_FILE_SCHEMA, file_format).select("event_time", "company_id")
    hours = beside_state(events.withWatermark("event_time", delay), state_partitions).groupBy(F.window("event_time", "1 hour").alias("w"), "company_id").agg(F.count(F.lit(1)).alias("events"))
    known = companies.select(F.col("id").alias("company_id")).distinct().checkpoint()

    def sink(batch: DataFrame, batch_id: int) -> None:
        final = batch.join(known, "company_id", "left_semi").select(F.col("w.start").alias("hour"), "company_id", "events")
        final.write.mode("overwrite").parquet(batch_folder(output, batch_id))
        display(s.read.schema(final.schema).parquet(batch_folder(output, batch_id)))

    writer = hours.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return run_until_caught_up(writer.start())


def run_running_state(
    spark: SparkSession, source: str, output: str, checkpoint: str, state_partitions: int | None = None, file_format: str = "parquet"
) -> StreamingQuery:
    """Fold each batch into per-user (first, last, count) state and land the
    rows updated by each batch."""
    s = stream_session(spark, state_partitions)
    events = paced_file_stream(s, source, USER_EVENT_FILE_SCHEMA, file_format)
    state = (
        beside_state(events, state_partitions).where(F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count(F.lit(1)).alias("number_events"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output, batch_id))

    writer = state.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    return run_until_caught_up(writer.start())


def final_state(updates: DataFrame) -> DataFrame:
    """The last update of every user across all batches."""
    latest = updates.groupBy("user_id").agg(
        F.max_by(F.struct("first_event_time", "last_event_time", "number_events"), F.col("batch_id")).alias("_s")
    )
    return latest.select("user_id", "_s.first_event_time", "_s.last_event_time", "_s.number_events")


def run_row_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, state_partitions: int | None = None, file_format: str = "parquet"
) -> StreamingQuery:
    """Land, per micro-batch, the rows it handed to the callback per file; the
    batch id is in the folder names, see ``landed_row_counts``."""
    s = stream_session(spark, state_partitions)
    events = paced_file_stream(s, source, USER_EVENT_FILE_SCHEMA, file_format).select("file_no")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # One task counts a file by a single column, and the driver lands the one row that gives:
        # a shuffle and a write by tasks would take longer than all the rest.
        counts = batch.coalesce(1).groupBy("file_no").agg(F.count(F.lit(1)).alias("rows")).toArrow()
        content = io.BytesIO()
        pq.write_table(counts, content)
        write_small_file(spark, f"{batch_folder(output, batch_id)}/counts.parquet", content.getvalue())

    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return run_until_caught_up(writer.start())


def landed_row_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(file_no, batch_id, rows)`` as ``run_row_counts`` landed them."""
    return spark.read.parquet(output).select("file_no", F.col("batch_id").cast("bigint").alias("batch_id"), "rows")


def run_dedupe(
    spark: SparkSession, source: str, output: str, checkpoint: str, state_partitions: int | None = None, file_format: str = "parquet"
) -> StreamingQuery:
    """Pass each event id the first time it is seen. Seen ids stay in the
    checkpointed state for as long as the job runs, so a repeat is caught
    however late it arrives; they live in RocksDB, as they grow with the
    input."""
    s = stream_session(spark, state_partitions, large_state=True)
    events = paced_file_stream(s, source, USER_EVENT_FILE_SCHEMA, file_format)
    writer = (
        beside_state(events, state_partitions).dropDuplicates(["event_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return run_until_caught_up(writer.start())
