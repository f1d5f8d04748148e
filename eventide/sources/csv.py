"""CSV readers for landed event files and the static company table.

Schemas are declared, never inferred; columns bind by position whatever a
header says. The time field is read as text and parsed strictly by
:func:`eventide.functions.parse_event_time`, because Spark's lenient timestamp
reading accepts dates alone and other text that is not a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from eventide.functions.timeparse import parse_event_time, strip_quotes
from eventide.sinks.writers import TIMESTAMP_FORMAT

# Declared schemas of the landed feeds and the company table.
USER_EVENT_SCHEMA = "user_id STRING, event_time TIMESTAMP"
COMPANY_EVENT_SCHEMA = "user_id STRING, event_time TIMESTAMP, company_id STRING"
COMPANY_SCHEMA = "id STRING, size INT"

FEED_COLUMNS = {
    "user_events": ["user_id", "event_time"],
    "company_events": ["user_id", "event_time", "company_id"],
}


def _raw_rows(reader: DataFrameReader | DataStreamReader, path: str, columns: list[str], file_name: Column | None) -> DataFrame:
    """The fields of all lines but the first of every file, as text.

    Lines end at line feeds only, and the first is told by its place, not by what
    it holds. Spark's CSV reader can do neither, so a file is read whole (it must
    stay below 2 GB) and cut here. Fields are split on every comma; enclosing
    quotes are removed afterwards."""
    files = reader.text(path, wholetext=True)
    kept = [file_name.alias("file_name")] if file_name is not None else []
    lines = F.filter(F.split("value", "\n"), lambda line, place: (place > 0) & (line != ""))
    fields = F.split("line", ",")
    rows = files.select(F.explode(lines).alias("line"), *kept)
    return rows.select(*[F.get(fields, k).alias(c) for k, c in enumerate(columns)], *[c for c in rows.columns if c != "line"])


def _typed(raw: DataFrame, columns: list[str]) -> DataFrame:
    out = []
    for c in columns:
        value = strip_quotes(F.col(c))
        value = F.when(value != "", value)
        if c == "event_time":
            value = parse_event_time(value)
        out.append(value.alias(c))
    return raw.select(*out, *[c for c in raw.columns if c not in columns])


def read_feed(spark: SparkSession, path: str, feed: str, with_file_name: bool = False, with_time_text: bool = False) -> DataFrame:
    """Landed CSV files of a feed as typed rows (``event_time`` TIMESTAMP, UTC).

    Line 0 of every file is skipped as a header whatever it holds, empty lines
    are skipped, missing or empty fields are NULL and extra fields ignored.
    ``time_text``, on request, is the time field as the file has it."""
    columns = FEED_COLUMNS[feed]
    raw = _raw_rows(spark.read, path, columns, _file_name(feed) if with_file_name else None)
    return _typed(raw.withColumn("time_text", F.col("event_time")) if with_time_text else raw, columns)


def _file_name(feed: str) -> Column:
    return F.concat(F.lit(f"{feed}/"), F.substring_index("_metadata.file_path", "/", -1))


def csv_stream_scan(
    spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None, with_file_name: bool = False
) -> DataFrame:
    """Watch a folder of landed CSV files of a feed as a typed stream, on request
    with each row's ``file_name`` (``<feed>/<file>``).

    ``max_files_per_trigger`` paces the stream (1 takes one file per
    micro-batch); files are taken in modification-time order."""
    columns = FEED_COLUMNS[feed]
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _typed(_raw_rows(reader, path, columns, _file_name(feed) if with_file_name else None), columns)


def csv_static_scan(spark: SparkSession, path: str, schema: str = COMPANY_SCHEMA) -> DataFrame:
    """A headered CSV folder as a typed table, columns bound by position."""
    return (
        spark.read.option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .schema(schema)
        .csv(path)
    )


def ingest_feed(spark: SparkSession, landing_root: str, feed: str, table_path: str) -> DataFrame:
    """Read the landed CSV files of a feed (``<landing_root>/<feed>/*.csv``)
    with the declared schema and write them to ``table_path`` as typed rows
    with their file name (``<feed>/<file>``). Returns the written table."""
    root = landing_root.rstrip("/")
    rows = read_feed(spark, f"{root}/{feed}", feed, with_file_name=True)
    rows.select("file_name", *FEED_COLUMNS[feed]).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
