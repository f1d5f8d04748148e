"""Named batch jobs over a folder of tables.

Each job takes the Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the result as a DataFrame. Jobs that
also land a side table (quarantine, dropped events, the merged store) write it
under the shared checkpoint folder before returning.

Session jobs use the 5-second inactivity gap of the session jobs; the clock
jobs take the report clock ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import corrections, enrich, events as ev, lateness, peaks, session_stats as stats, sessions as sess, store
from eventide.runtime import fresh_folder
from eventide.sinks.writers import TIMESTAMP_FORMAT, csv_sink
from eventide.sources import csv as csvsrc, landing, tables

GAP_SECONDS = 5.0
# Clock of the expiry reports: sessions idle for a full gap before it are closed.
DEFAULT_AS_OF = "2025-03-30 12:00:00"

SESSION_OUT = ["user_id", "first_event_time", "last_event_time", "number_events"]
EVENT_COLS = ["event_id", "file_no", "user_id", "event_time"]


def _sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sess.gap_sessions(tables.user_events(spark, folder), gap_seconds=GAP_SECONDS).select(*SESSION_OUT)


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return sess.tag_sessions(tables.user_events(spark, folder), gap_seconds=GAP_SECONDS)


# --- events -----------------------------------------------------------------


def project_events(spark: SparkSession, folder: str) -> DataFrame:
    """user_id and event_time of every event row, unchanged."""
    return ev.project_events(tables.user_events(spark, folder))


def user_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First time, last time and timed rows per user, ignoring gaps."""
    return ev.user_event_summary(tables.user_events(spark, folder))


def ordered_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's rows numbered in time order, NULL times last."""
    return ev.ordered_user_events(tables.user_events(spark, folder))


def event_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the same user's previous event."""
    return ev.event_time_gaps(tables.user_events(spark, folder))


def session_break_flags(spark: SparkSession, folder: str) -> DataFrame:
    """1 where an event starts a new session, else 0."""
    return ev.session_break_flags(tables.user_events(spark, folder), gap_seconds=GAP_SECONDS)


def duplicate_event_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids delivered more than once, with copies and files."""
    return ev.duplicate_deliveries(tables.user_events(spark, folder))


def dedupe_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event id, the copy from the earliest file."""
    return ev.dedupe_first_delivery(tables.user_events(spark, folder))


def clock_skew_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events stamped later than their file landed."""
    return ev.clock_skew_events(tables.user_events(spark, folder))


def file_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: its rows, greatest event time, the watermark the
    streams process it under and the rows that watermark rejects."""
    return lateness.file_watermarks(tables.user_events(spark, folder))


def late_rows_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and candidate watermark delay (0 s to 1 h): the
    watermark the file would be processed under and the rows it would reject,
    to choose the delay from the data."""
    return lateness.late_rows_by_delay(tables.user_events(spark, folder))


def late_rows_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: timed rows, the rows the per-file watermark rejects and the
    files they came in, to find the producers that send late data."""
    return lateness.late_rows_by_user(tables.user_events(spark, folder))


def user_peak_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's busiest 60 seconds, which show load tests and bots."""
    return peaks.busiest_spans(tables.user_events(spark, folder))


def out_of_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Events older than a later event of the user already seen in an earlier file."""
    return ev.out_of_order_arrivals(tables.user_events(spark, folder))


def hourly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: events and distinct users."""
    return ev.hourly_active_users(tables.user_events(spark, folder))


def approx_hourly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: estimated distinct users."""
    return ev.approx_hourly_active_users(tables.user_events(spark, folder))


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of landing delay, to size watermarks."""
    return ev.approx_arrival_delay_quantiles(tables.user_events(spark, folder))


# --- gap sessions -----------------------------------------------------------


def gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's sessions over the full history."""
    return _sessions(spark, folder)


def session_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each timed event with its user's session number from 0."""
    return _tagged(spark, folder).select(*EVENT_COLS, "session_id")


def session_last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Each timed event with the time of its session's last event."""
    return _tagged(spark, folder).select(*EVENT_COLS, "session_last")


def session_ongoing_flags(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each timed event with whether its session is still open at ``as_of``."""
    tagged = _tagged(spark, folder)
    return tagged.select(
        *EVENT_COLS, "session_id", stats.ongoing_flag("session_last", as_of, GAP_SECONDS).alias("is_ongoing")
    )


def expired_session_events(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Events of sessions already closed at ``as_of``."""
    tagged = _tagged(spark, folder)
    return tagged.where(~stats.ongoing_flag("session_last", as_of, GAP_SECONDS)).select(*EVENT_COLS, "session_id")


def ongoing_session_events(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw events of sessions still open at ``as_of``, to carry into state."""
    tagged = _tagged(spark, folder)
    return tagged.where(stats.ongoing_flag("session_last", as_of, GAP_SECONDS)).select(*EVENT_COLS)


def expired_sessions_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Summaries of the sessions already closed at ``as_of``."""
    return stats.expired_as_of(_sessions(spark, folder), as_of, GAP_SECONDS)


def user_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: sessions, events, first and last time, total and longest duration."""
    return stats.user_session_stats(_sessions(spark, folder))


def daily_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of session start: sessions, events, users, averages."""
    return stats.daily_session_stats(_sessions(spark, folder))


def session_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per number of events."""
    return stats.session_length_distribution(_sessions(spark, folder))


def inter_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle time between one session of a user and the next."""
    return ev.inter_session_gaps(tables.user_events(spark, folder), gap_seconds=GAP_SECONDS)


def idle_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Idle gaps between sessions per UTC hour of day and gap-length class."""
    return stats.idle_gap_histogram(inter_session_gaps(spark, folder), gap_seconds=GAP_SECONDS)


def session_gap_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and events per session for each candidate inactivity gap,
    to choose the gap from the data."""
    return ev.gap_sensitivity(tables.user_events(spark, folder))


def concurrent_sessions_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC minute, the sessions active in it."""
    return stats.concurrent_sessions_per_minute(_sessions(spark, folder))


def top_users_by_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 users with the most sessions."""
    return stats.top_keys_by_sessions(_sessions(spark, folder), n=20)


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration."""
    return stats.approx_duration_quantiles(_sessions(spark, folder))


def sessions_spanning_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose events came in more than one input file."""
    return stats.sessions_spanning_files(_tagged(spark, folder))


# --- enrichment -------------------------------------------------------------


def company_event_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every company event paired with the matching company rows."""
    joined = enrich.company_event_join(tables.company_events(spark, folder), tables.companies(spark, folder))
    return joined.select("event_id", "user_id", "event_time", "company_id", "file_no", "id", "size")


def batch_top20_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per input file, the first 20 joined rows in display order."""
    joined = company_event_join(spark, folder)
    top = enrich.batch_top_n(joined, "file_no", 20)
    return top.select("file_no", "rank", "event_id", "user_id", "event_time", "company_id", "id", "size")


def unmatched_company_events(spark: SparkSession, folder: str) -> DataFrame:
    """Company events the join drops, with the reason; landed as a side table."""
    dropped = enrich.unmatched_company_events(tables.company_events(spark, folder), tables.companies(spark, folder))
    dropped = dropped.select("event_id", "user_id", "event_time", "company_id", "file_no", "reason")
    side = fresh_folder(spark, "unmatched_company_events")
    dropped.write.mode("overwrite").parquet(side)
    return spark.read.parquet(side)


def duplicate_company_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Company ids listed more than once, with their sizes."""
    return enrich.duplicate_company_ids(tables.companies(spark, folder))


def company_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per known company: events, users, first and last time."""
    return enrich.company_activity(tables.company_events(spark, folder), tables.companies(spark, folder))


def approx_company_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per known company: estimated distinct users."""
    return enrich.approx_company_reach(tables.company_events(spark, folder), tables.companies(spark, folder))


def company_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Gap sessions per user and known company."""
    return enrich.company_event_sessions(
        tables.company_events(spark, folder), tables.companies(spark, folder), gap_seconds=GAP_SECONDS
    )


def company_size_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Gap sessions per (user, known company), totalled per company size band."""
    return enrich.company_size_sessions(
        tables.company_events(spark, folder), tables.companies(spark, folder), gap_seconds=GAP_SECONDS
    )


# --- session store ----------------------------------------------------------


def session_store_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The store with re-delivered rows collapsed."""
    return store.dedupe_store(tables.session_store(spark, folder))


def session_store_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that break the store's rules, one row per problem."""
    return store.validate_store(tables.session_store(spark, folder))


def session_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The store after merging the event history into it, rewritten in ranges of
    user and first time, so that a busy user's sessions spread over files."""
    merged = store.upsert_store(
        tables.session_store(spark, folder), tables.user_events(spark, folder), gap_seconds=GAP_SECONDS
    )
    target = fresh_folder(spark, "session_store")
    merged.repartitionByRange("user_id", "first_event_time").sortWithinPartitions("user_id", "first_event_time").write.mode(
        "overwrite"
    ).parquet(target)
    return spark.read.parquet(target)


# --- landed files -----------------------------------------------------------


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """The time text of every landed data line, parsed to UTC or NULL."""
    return landing.parse_line_times(tables.landing_lines(spark, folder))


def landing_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with its status; defective lines are quarantined."""
    classified = landing.classify_lines(tables.landing_lines(spark, folder))
    side = fresh_folder(spark, "quarantine")
    lines = tables.landing_lines(spark, folder)
    status = landing.line_status(F.col("line"), F.col("line_no"), F.col("feed"))
    lines.select("file_name", "line_no", "feed", "line", status.alias("status")).where(
        F.col("status").isin(landing.DEFECTS)
    ).write.mode("overwrite").parquet(side)
    return classified


def landing_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """One quality row per landed file, in the order a file stream takes them."""
    return landing.file_report(tables.landing_lines(spark, folder)).orderBy("feed", "modified_at", "file_name")


def header_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose first line is not the expected header."""
    return landing.header_mismatches(tables.landing_lines(spark, folder))


def file_replay_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's position in its feed's replay order."""
    return landing.replay_order(tables.landing_lines(spark, folder)).select(
        "file_name", "feed", "modified_at", "replay_position"
    )


# --- CSV round trips --------------------------------------------------------


def companies_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The company table landed as headered CSV and read back with its schema."""
    target = fresh_folder(spark, "companies_csv")
    csv_sink(tables.companies(spark, folder), target, mode="overwrite")
    return csvsrc.csv_static_scan(spark, target, csvsrc.COMPANY_SCHEMA)


SESSION_CSV_SCHEMA = (
    "user_id STRING, first_event_time TIMESTAMP, last_event_time TIMESTAMP, number_events BIGINT"
)


def export_sessions_csv(sessions: DataFrame, target: str) -> None:
    """Land sessions as headered CSV, one sub-folder per export batch.

    A batch is the UTC day the sessions start on, numbered in days since the
    epoch. Only the batches present are overwritten, so a replayed batch
    replaces its files instead of adding copies."""
    batch = F.floor(F.unix_micros("first_event_time") / F.lit(86_400_000_000)).cast("int")
    out = sessions.select(*SESSION_OUT, batch.alias("batch_id"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("batch_id")
        .csv(target)
    )


def sessions_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Closed gap sessions landed as CSV and read back, to the microsecond."""
    target = fresh_folder(spark, "sessions_csv")
    export_sessions_csv(_sessions(spark, folder), target)
    back = (
        spark.read.option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("recursiveFileLookup", True)
        .schema(SESSION_CSV_SCHEMA)
        .csv(target)
    )
    return back


# --- users over time --------------------------------------------------------


def weekly_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users of each weekly cohort who come back in each later week."""
    return stats.weekly_retention(tables.user_events(spark, folder))


def sessions_with_last_company(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap session with the known company its user was last seen at."""
    return enrich.last_known_company(
        _sessions(spark, folder), tables.company_events(spark, folder), tables.companies(spark, folder)
    )


def emitted_session_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What late events change in the sessions that the gap-session stream has emitted.

    The emitted sessions, the corrections and the corrected table are written; the
    corrections are returned."""
    target = fresh_folder(spark, "session_corrections")
    events = lateness.mark_late(tables.user_events(spark, folder))
    events.write.parquet(f"{target}/events")
    events = spark.read.parquet(f"{target}/events")
    newest = F.unix_millis(F.max("event_time")) - F.lit(int(lateness.DEFAULT_DELAY_SECONDS * 1000))
    end_us = (events.agg(newest).first()[0] or 0) * 1000
    closed = F.unix_micros("last_event_time") + F.lit(int(GAP_SECONDS * 1_000_000)) <= F.lit(end_us)
    for name, rows in (("emitted", events.where("NOT is_late")), ("true", events)):
        sess.gap_sessions(rows, gap_seconds=GAP_SECONDS).select(*SESSION_OUT).where(closed).write.parquet(f"{target}/{name}")
    emitted = spark.read.parquet(f"{target}/emitted")
    corrections.session_changes(emitted, spark.read.parquet(f"{target}/true")).write.parquet(f"{target}/corrections")
    found = spark.read.parquet(f"{target}/corrections")
    corrections.apply_changes(emitted, found).write.parquet(f"{target}/corrected")
    return found
