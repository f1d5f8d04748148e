"""Enrichment of company events with the static company table.

Keys match as exact text: no trimming and no numeric reading, so ``07`` and
`` 7`` do not match ``7``; a NULL key matches nothing. The company table is a
dimension: it is broadcast when its row count is under a checked bound, and
joined by shuffle (with adaptive skew handling for the busiest company)
beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sessions import DEFAULT_GAP_SECONDS, gap_sessions

# A dimension up to this many rows is sent whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def _dimension(dim: DataFrame, broadcast_max_rows: int) -> DataFrame:
    """The dimension, marked for broadcast only after counting its rows."""
    if dim.count() <= broadcast_max_rows:
        return F.broadcast(dim)
    return dim


def company_event_join(
    events: DataFrame,
    companies: DataFrame,
    key: str = "company_id",
    dim_key: str = "id",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner equi-join of events with the dimension; an id listed twice
    pairs the event with each copy."""
    dim = _dimension(companies, broadcast_max_rows)
    return events.join(dim, events[key] == dim[dim_key], "inner")


def stream_static_join(stream: DataFrame, companies: DataFrame, key: str = "company_id", dim_key: str = "id") -> DataFrame:
    """The same join with a streaming left side: stateless, no watermark.

    Spark re-plans it per micro-batch and broadcasts the static side when
    its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``."""
    return stream.join(companies, stream[key] == companies[dim_key], "inner")


def unmatched_company_events(
    events: DataFrame, companies: DataFrame, key: str = "company_id", dim_key: str = "id",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Events the inner join drops, with ``reason`` ``null_company`` or ``unknown_company``."""
    ids = _dimension(companies.select(F.col(dim_key).alias("_id")).distinct(), broadcast_max_rows)
    dropped = events.join(ids, events[key] == ids["_id"], "left_anti")
    reason = F.when(F.col(key).isNull(), F.lit("null_company")).otherwise(F.lit("unknown_company"))
    return dropped.withColumn("reason", reason)


def matching_events(
    events: DataFrame, companies: DataFrame, key: str = "company_id", dim_key: str = "id",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Events whose key is in the dimension, each once however often it is listed."""
    ids = _dimension(companies.select(F.col(dim_key).alias("_id")).distinct(), broadcast_max_rows)
    return events.join(ids, events[key] == ids["_id"], "left_semi")


def known_ids_only(
    events: DataFrame, companies: DataFrame, key: str = "company_id", dim_key: str = "id",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """All events, with NULL in place of every key that the dimension doesn't have."""
    ids = _dimension(companies.select(F.col(dim_key).alias("_id")).distinct(), broadcast_max_rows)
    return events.join(ids, events[key] == ids["_id"], "left").withColumn(key, F.col("_id")).drop("_id")


def duplicate_company_ids(companies: DataFrame, dim_key: str = "id") -> DataFrame:
    """Ids listed more than once, with their copies and the sizes they carry."""
    return (
        companies.groupBy(dim_key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("size").alias("sizes"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
        )
        .where(F.col("copies") > 1)
    )


def company_activity(events: DataFrame, companies: DataFrame, key: str = "company_id") -> DataFrame:
    """Per known company: matching events, distinct users, first and last time."""
    return (
        matching_events(events, companies, key)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_id").alias("users"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def approx_company_reach(events: DataFrame, companies: DataFrame, key: str = "company_id", rsd: float = 0.03) -> DataFrame:
    """Per known company: HyperLogLog++ estimate of distinct users."""
    return (
        matching_events(events, companies, key)
        .groupBy(key)
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def company_event_sessions(
    events: DataFrame, companies: DataFrame, key: str = "company_id", gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Gap sessions per (user, known company)."""
    matched = matching_events(events, companies, key)
    sessions = gap_sessions(matched, keys=("user_id", key), gap_seconds=gap_seconds)
    return sessions.select("user_id", key, "first_event_time", "last_event_time", "number_events")


# Head-count bands, as (lower bound, label) from the largest down; a size
# below the last bound falls in "under 100", a NULL size in "unknown".
SIZE_BANDS = ((10000, "10000+"), (1000, "1000-9999"), (500, "500-999"), (100, "100-499"))
SMALLEST_BAND = "under 100"
UNKNOWN_BAND = "unknown"


def size_band(size: Column) -> Column:
    """The head-count band label of ``size``."""
    band = F.when(size.isNull(), F.lit(UNKNOWN_BAND))
    for floor, label in SIZE_BANDS:
        band = band.when(size >= floor, F.lit(label))
    return band.otherwise(F.lit(SMALLEST_BAND))


def company_size_sessions(
    events: DataFrame,
    companies: DataFrame,
    key: str = "company_id",
    dim_key: str = "id",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Per company size band: ``sessions``, distinct ``users`` and ``events``
    of the gap sessions per (user, known company).

    A session counts in the band of each of its company's rows, once per
    band, so an id listed twice with sizes in two bands counts in both.
    The sessions are joined to the distinct (id, band) pairs, a dimension
    broadcast under a checked row bound; the band totals are combined per
    task before the shuffle, and distinct users are counted per (band, user)
    first, so a band holding most sessions never lands in one task whole."""
    sessions = company_event_sessions(events, companies, key, gap_seconds)
    bands = _dimension(
        companies.select(F.col(dim_key).alias("_id"), size_band(F.col("size")).alias("size_band")).distinct(),
        broadcast_max_rows,
    )
    return (
        sessions.join(bands, sessions[key] == bands["_id"])
        .groupBy("size_band")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.countDistinct("user_id").alias("users"),
            F.sum("number_events").cast("bigint").alias("events"),
        )
    )


def batch_top_n(
    joined: DataFrame, batch_col: str = "file_no", n: int = 20, order=None
) -> DataFrame:
    """The first ``n`` rows of each batch in display order, with ``rank``.

    A row-number filter over a window is planned as a per-task top-n before
    the shuffle, so a large batch never moves whole."""
    if order is None:
        order = [F.col("user_id").asc_nulls_first(), F.col("event_id").asc_nulls_first(), F.col("size").asc_nulls_first()]
    w = Window.partitionBy(batch_col).orderBy(*order)
    return joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def last_known_company(
    sessions: DataFrame, events: DataFrame, companies: DataFrame, bucket_seconds: int = 21_600
) -> DataFrame:
    """Sessions with the known company their user was last seen at when they
    began, when that was, and the company's size.

    The latest event is found within (user, time bucket) first. Earlier buckets
    add one row each, so no task gets all rows of a busy user."""
    sizes = companies.where("id IS NOT NULL").groupBy(F.col("id").alias("company_id")).agg(F.min("size").alias("size"))
    seen = matching_events(events, companies).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    latest = F.struct(F.col("event_time").alias("at"), "event_id", "company_id")
    rows = sessions.select("user_id", F.unix_micros("first_event_time").alias("_us"), F.struct(*sessions.columns).alias("_session")).unionByName(
        seen.select("user_id", F.unix_micros("event_time").alias("_us"), latest.alias("_seen")), allowMissingColumns=True
    )
    rows = rows.withColumn("_bucket", F.floor(F.col("_us") / (bucket_seconds * 1_000_000)))
    upto = Window.partitionBy("user_id", "_bucket").orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("user_id", "_bucket").agg(F.max("_seen").alias("_top"))
    carried = buckets.select(F.col("user_id").alias("_user"), F.col("_bucket").alias("_b"), F.max("_top").over(before).alias("_earlier"))
    found = rows.withColumn("_own", F.max("_seen").over(upto)).where("_session IS NOT NULL")
    found = found.join(carried, (F.col("user_id") == F.col("_user")) & (F.col("_bucket") == F.col("_b")), "left")
    last = F.coalesce("_own", "_earlier")
    named = found.select("_session.*", last["company_id"].alias("company_id"), last["at"].alias("company_seen_at"))
    return named.join(sizes, "company_id", "left").select(*sessions.columns, "company_id", "company_seen_at", "size")
