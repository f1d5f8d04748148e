"""From landed CSV files to finished session tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.enrich import known_ids_only
from eventide.operators.sessions import DEFAULT_GAP_SECONDS, tag_sessions
from eventide.sources.csv import FEED_COLUMNS, read_feed


def sessions_from_files(spark: SparkSession, landing_root: str, companies: DataFrame, output: str, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Gap sessions over both event feeds, with the known companies seen in each.

    Reads ``<landing_root>/<feed>/`` once and writes three tables under ``output``:
    ``rows/quarantined=true`` holds the rows without a valid time, with their file
    and time text, ``rows/quarantined=false`` all others, and ``sessions`` the
    result, which is returned. ``companies`` is sorted and empty if a session has none.
    """
    feeds = [read_feed(spark, f"{landing_root}/{feed}", feed, with_file_name=True, with_time_text=True) for feed in FEED_COLUMNS]
    rows = feeds[0]
    for feed in feeds[1:]:
        rows = rows.unionByName(feed, allowMissingColumns=True)
    rows.withColumn("quarantined", F.col("event_time").isNull()).write.partitionBy("quarantined").parquet(f"{output}/rows")

    timed = spark.read.schema(rows.withColumn("quarantined", F.lit(False)).schema).parquet(f"{output}/rows").where("NOT quarantined")
    events = known_ids_only(timed.select("user_id", "event_time", "company_id"), companies)
    sessions = tag_sessions(events, gap_seconds=gap_seconds).groupBy("user_id", F.col("session_first").alias("first_event_time")).agg(
        F.max("session_last").alias("last_event_time"), F.count(F.lit(1)).alias("number_events"), F.array_sort(F.collect_set("company_id")).alias("companies"))
    sessions.write.parquet(f"{output}/sessions")
    return spark.read.parquet(f"{output}/sessions")
