import datetime as dt
import pathlib

from eventide.plans.landed import sessions_from_files
from eventide.sources import landing
from helpers import at

MOD = dt.datetime(2025, 3, 3, 5, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(f, feed, MOD, n, line) for f, feed, n, line in rows],
        "file_name STRING, feed STRING, modified_at TIMESTAMP, line_no INT, line STRING",
    )


ROWS = [
    ("u/1.csv", "user_events", 0, "user_id,event_time"),
    ("u/1.csv", "user_events", 1, "1,2025-03-03 01:00:00+00:00"),
    ("u/1.csv", "user_events", 2, ""),
    ("u/1.csv", "user_events", 3, "1"),
    ("u/1.csv", "user_events", 4, "1,2025-03-03 01:00:00,x"),
    ("u/1.csv", "user_events", 5, ",2025-03-03 01:00:00"),
    ("u/1.csv", "user_events", 6, "1,yesterday"),
    ("u/1.csv", "user_events", 7, '"2","2025-03-03T01:00:00Z"'),
    ("c/1.csv", "company_events", 0, "uid,ts"),
    ("c/1.csv", "company_events", 1, "1,2025-03-03 01:00:00,"),
    ("c/1.csv", "company_events", 2, "1,2025-03-03 01:00:00,7"),
    ("c/2.csv", "company_events", 0, "5,2025-03-03 01:00:00,7"),
]


def test_statuses(spark):
    got = {(r.file_name, r.line_no): r.status for r in landing.classify_lines(_lines(spark, ROWS)).collect()}
    assert got == {
        ("u/1.csv", 0): "header", ("u/1.csv", 1): "ok", ("u/1.csv", 2): "blank", ("u/1.csv", 3): "missing_field",
        ("u/1.csv", 4): "extra_field", ("u/1.csv", 5): "null_user", ("u/1.csv", 6): "bad_time", ("u/1.csv", 7): "ok",
        ("c/1.csv", 0): "header", ("c/1.csv", 1): "null_company", ("c/1.csv", 2): "ok", ("c/2.csv", 0): "header",
    }


def test_file_report_and_headers(spark):
    report = {r.file_name: r for r in landing.file_report(_lines(spark, ROWS)).collect()}
    assert (report["u/1.csv"].header_ok, report["u/1.csv"].data_lines, report["u/1.csv"].ok_lines) == (True, 6, 2)
    assert (report["c/1.csv"].header_ok, report["c/1.csv"].bad_lines) == (False, 1)
    mismatch = {r.file_name: r.looks_like_data for r in landing.header_mismatches(_lines(spark, ROWS)).collect()}
    assert mismatch == {"c/1.csv": False, "c/2.csv": True}


def test_sessions_from_landed_files(spark, scratch):
    # Made-up files: odd headers, a quoted field, a row without a valid time and one without a user.
    files = {
        "user_events/a.csv": 'user_id,event_time\n"u",2025-03-03 00:00:00\nu,not a time\n,2025-03-03T00:00:01Z\n',
        "user_events/b.csv": "anything\nu,2025-03-03 00:00:10.5,extra\n",
        "company_events/a.csv": "\nu,2025-03-03 00:00:05,7\nu,2025-03-03 01:00:05+01:00,10\nu,2025-03-03 00:00:05,07\nu,2025-03-03 00:00:05\n",
    }
    for name, text in files.items():
        path = pathlib.Path(scratch, "in", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    companies = spark.createDataFrame([("7", 1), ("7", 2), ("10", 3)], "id STRING, size INT")
    got = sessions_from_files(spark, scratch + "/in", companies, scratch + "/out").collect()
    assert sorted(((r.user_id or "", r.first_event_time, r.last_event_time, r.number_events, r.companies) for r in got)) == [
        ("", at(1), at(1), 1, []), ("u", at(0), at(5), 5, ["10", "7"]), ("u", at(10.5), at(10.5), 1, [])]
    refused = spark.read.parquet(scratch + "/out/rows").where("quarantined = 'true'").collect()
    assert [(r.file_name, r.time_text) for r in refused] == [("user_events/a.csv", "not a time")]
