"""Quality checks over landed CSV lines, before any file is parsed.

Works on a line table (file name, feed, modification time, line number, line
text), so every check is a native column expression or a grouped aggregate,
and each file's lines are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timeparse import is_valid_event_time, parse_event_time, strip_quotes
from eventide.operators.ordering import number_rows

# Files are numbered per feed in day buckets of modification time, so a feed
# with many files is not ordered in one task.
FILE_BUCKET_SECONDS = 86_400.0

# Expected header and field count of each feed.
FEED_HEADERS = {
    "user_events": "user_id,event_time",
    "company_events": "user_id,event_time,company_id",
}
FEED_FIELDS = {"user_events": 2, "company_events": 3}

# Line statuses, in the order the rules are tried.
STATUSES = ["header", "blank", "missing_field", "extra_field", "null_user", "bad_time", "null_company", "ok"]
DEFECTS = ["missing_field", "extra_field", "null_user", "bad_time", "null_company"]


def _map_lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[key]


def expected_header(feed: Column) -> Column:
    return _map_lookup(FEED_HEADERS, feed)


def expected_fields(feed: Column) -> Column:
    return _map_lookup(FEED_FIELDS, feed)


def split_fields(line: Column) -> Column:
    """The line split on every comma, empty fields kept."""
    return F.split(line, ",", -1)


def field(line: Column, i: int) -> Column:
    """Field ``i`` (from 0) with enclosing quotes removed; NULL if missing."""
    parts = split_fields(line)
    return F.when(F.size(parts) > i, strip_quotes(F.get(parts, i)))


def line_status(line: Column, line_no: Column, feed: Column) -> Column:
    """The first status rule that applies to a landed line."""
    n = F.size(split_fields(line))
    want = expected_fields(feed)
    return (
        F.when(line_no == 0, "header")
        .when(line == "", "blank")
        .when(n < want, "missing_field")
        .when(n > want, "extra_field")
        .when(field(line, 0) == "", "null_user")
        .when(~is_valid_event_time(field(line, 1)), "bad_time")
        .when((want >= 3) & (field(line, 2) == ""), "null_company")
        .otherwise("ok")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status``."""
    return lines.select(
        "file_name", "line_no", "feed", line_status(F.col("line"), F.col("line_no"), F.col("feed")).alias("status")
    )


def quarantine(classified_lines: DataFrame) -> DataFrame:
    """The defective lines, with their status."""
    return classified_lines.where(F.col("status").isin(DEFECTS))


def parse_line_times(lines: DataFrame) -> DataFrame:
    """Data lines with their time text and the parsed UTC time."""
    data = lines.where((F.col("line_no") >= 1) & (F.col("line") != ""))
    text = field(F.col("line"), 1)
    return data.select("file_name", "line_no", text.alias("time_text"), parse_event_time(text).alias("event_time"))


def file_report(lines: DataFrame) -> DataFrame:
    """One quality row per landed file: header check, data, good and bad lines."""
    status = line_status(F.col("line"), F.col("line_no"), F.col("feed"))
    is_data = (F.col("line_no") >= 1) & (F.col("line") != "")
    header_ok = (F.col("line_no") == 0) & (F.col("line") == expected_header(F.col("feed")))
    report = lines.groupBy("file_name", "feed", "modified_at").agg(
        F.coalesce(F.max(header_ok), F.lit(False)).alias("header_ok"),
        F.count(F.when(is_data, 1)).alias("data_lines"),
        F.count(F.when(is_data & (status == "ok"), 1)).alias("ok_lines"),
    )
    return report.withColumn("bad_lines", F.col("data_lines") - F.col("ok_lines")).select(
        "file_name", "feed", "modified_at", "header_ok", "data_lines", "ok_lines", "bad_lines"
    )


def header_mismatches(lines: DataFrame) -> DataFrame:
    """Files whose line 0 is not the feed's header, flagging real data there."""
    first = lines.where(F.col("line_no") == 0)
    mismatched = first.where(F.col("line") != expected_header(F.col("feed")))
    parts = split_fields(F.col("line"))
    looks_like_data = (
        (F.size(parts) == expected_fields(F.col("feed")))
        & (F.get(parts, 0) != "")
        & is_valid_event_time(field(F.col("line"), 1))
    )
    return mismatched.select(
        "file_name", "feed", F.col("line").alias("first_line"), F.coalesce(looks_like_data, F.lit(False)).alias("looks_like_data")
    )


def replay_order(lines: DataFrame) -> DataFrame:
    """Each file's position within its feed in the order a file stream takes
    files: by modification time, then name."""
    files = lines.select("file_name", "feed", "modified_at").distinct()
    return number_rows(
        files, ["feed"], "modified_at", ["file_name"], name="replay_position", bucket_seconds=FILE_BUCKET_SECONDS
    )
