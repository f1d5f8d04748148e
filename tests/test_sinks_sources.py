"""Streaming CSV scans and the console and per-batch sinks, over small
landed CSV files written by the test."""

import glob
import os
import time

from eventide.sinks import console_sink, foreach_batch_sink, write_batch_parquet
from eventide.sources import csv as csvsrc
from helpers import at, bag

# Made-up landed files: a header, quoted and bare fields, a time with an
# offset, a bad time, an empty user and a blank line.
FILES = [
    ["user_id,event_time", '"1","2025-03-03T00:00:00+00:00"', "2,2025-03-03 00:00:05"],
    ["user_id,event_time", "3,2025-03-03T01:00:00+01:00", "4,not a time", ",2025-03-03T00:00:09Z", ""],
    ["user_id,event_time", "5,2025-03-03T00:00:10.5Z"],
]
WANT = [
    ("1", at(0)), ("2", at(5)), ("3", at(0)), ("4", None), (None, at(9)), ("5", at(10.5)),
]


def _land_csv(folder):
    os.makedirs(folder, exist_ok=True)
    base = int(time.time()) - 1000
    for i, lines in enumerate(FILES):
        path = os.path.join(folder, f"events_{i:03d}.csv")
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (base + i, base + i))


def test_stream_scan_paced_one_file_per_batch(spark, scratch):
    _land_csv(scratch + "/in")
    stream = csvsrc.csv_stream_scan(spark, scratch + "/in", "user_events", max_files_per_trigger=1)
    q = foreach_batch_sink(stream, lambda df, bid: write_batch_parquet(df, scratch + "/out", bid), scratch + "/ck")
    q.awaitTermination()
    out = spark.read.parquet(scratch + "/out")
    assert bag(out.select("user_id", "event_time").collect()) == bag(WANT)
    per_batch = sorted((r.batch_id, r.n) for r in out.groupBy("batch_id").count().withColumnRenamed("count", "n").collect())
    assert per_batch == [(0, 2), (1, 3), (2, 1)]


def test_stream_scan_unpaced_takes_all_new_files(spark, scratch):
    _land_csv(scratch + "/in")
    stream = csvsrc.csv_stream_scan(spark, scratch + "/in", "user_events")
    q = foreach_batch_sink(stream, lambda df, bid: write_batch_parquet(df, scratch + "/out", bid), scratch + "/ck")
    q.awaitTermination()
    batches = {os.path.basename(p) for p in glob.glob(scratch + "/out/batch_id=*")}
    assert batches == {"batch_id=0"}
    assert bag(spark.read.parquet(scratch + "/out").select("user_id", "event_time").collect()) == bag(WANT)


def test_console_sink_runs_and_stops(spark, scratch):
    _land_csv(scratch + "/in")
    q = console_sink(csvsrc.csv_stream_scan(spark, scratch + "/in", "user_events"), scratch + "/ck", numRows="5")
    q.processAllAvailable()
    assert q.lastProgress["sink"]["numOutputRows"] == 6
    q.stop()
    assert not q.isActive


def test_first_line_is_dropped_by_its_place(spark, scratch):
    # Made-up files: a blank first line, a carriage return inside a line, and a line of spaces.
    texts = {"a": "\n1,2025-03-03 01:00:00\n", "b": "user_id,event_time\n2\r3,2025-03-03 01:00:00\n\n", "c": "x\n  \n"}
    os.makedirs(scratch + "/user_events")
    for name, text in texts.items():
        with open(f"{scratch}/user_events/{name}.csv", "w", newline="") as file:
            file.write(text)
    rows = csvsrc.read_feed(spark, scratch + "/user_events", "user_events", with_file_name=True).collect()
    assert sorted((r.file_name, r.user_id, r.event_time is None) for r in rows) == [
        ("user_events/a.csv", "1", False), ("user_events/b.csv", "2\r3", False), ("user_events/c.csv", "  ", True)]
