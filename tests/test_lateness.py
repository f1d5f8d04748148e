"""Per-file watermarks against a hand-worked feed."""

import datetime as dt

from eventide.operators import lateness
from helpers import at, events


def test_file_watermarks_by_hand(spark):
    rows = [
        # file 1: first file, so no watermark and nothing late
        (1, "a", 10.0015, 1),
        (2, "b", 3.0, 1),
        # file 2: only a NULL time; watermark from file 1 is 10.001 - 1 = 9.001
        (3, "a", None, 2),
        # file 3: watermark still 9.001 (file 2 adds no time); 9.001 itself is late
        (4, "a", 9.001, 3),
        (5, None, 9.0011, 3),
        (6, "b", 30.0, 3),
        # file 4: watermark 29.0 across the block boundary; 2.0 is late
        (7, "c", 2.0, 4),
        (8, "c", 29.5, 4),
        # file 6: file 5 never landed; watermark still 29.0
        (9, "a", 28.999999, 6),
    ]
    got = lateness.file_watermarks(events(spark, rows), files_per_block=2).collect()
    table = {r.file_no: (r.rows, r.timed_rows, r.max_event_time, r.watermark, r.late_rows) for r in got}

    def ms(seconds):
        return at(0) + dt.timedelta(milliseconds=round(seconds * 1000))

    assert table == {
        1: (2, 2, at(10.0015), None, 0),
        2: (1, 0, None, ms(9.001), 0),
        3: (3, 3, at(30.0), ms(9.001), 1),
        4: (2, 2, at(29.5), ms(29.0), 1),
        6: (1, 1, at(28.999999), ms(29.0), 1),
    }


def test_late_rows_by_delay_by_hand(spark):
    rows = [
        # file 1: first file, no watermark under any delay
        (1, "a", 100.0, 1),
        # file 2: prior max 100; delay 0 rejects 100.0 and 95, delay 5 rejects 95 only
        (2, "a", 100.0, 2),
        (3, "b", 95.0, 2),
        (4, "b", None, 2),
        (5, "c", 99.9, 2),
        # file 3 (next block): prior max still 100; delay 10 rejects 90, not 90.5
        (6, "c", 90.0, 3),
        (7, "c", 90.5, 3),
    ]
    got = lateness.late_rows_by_delay(events(spark, rows), delays_seconds=(0.0, 5.0, 10.0), files_per_block=2)
    table = {(r.file_no, r.delay_seconds): (r.watermark, r.late_rows) for r in got.collect()}
    assert table == {
        (1, 0.0): (None, 0),
        (1, 5.0): (None, 0),
        (1, 10.0): (None, 0),
        (2, 0.0): (at(100.0), 3),
        (2, 5.0): (at(95.0), 1),
        (2, 10.0): (at(90.0), 0),
        (3, 0.0): (at(100.0), 2),
        (3, 5.0): (at(95.0), 2),
        (3, 10.0): (at(90.0), 1),
    }


def test_late_rows_by_delay_agrees_with_file_watermarks(spark):
    rows = [(i, "u%d" % (i % 3), float((i * 37) % 50), 1 + i // 4) for i in range(40)]
    frame = events(spark, rows)
    sweep = {
        r.file_no: (r.watermark, r.late_rows)
        for r in lateness.late_rows_by_delay(frame, delays_seconds=(2.0,), files_per_block=3).collect()
    }
    single = {
        r.file_no: (r.watermark, r.late_rows)
        for r in lateness.file_watermarks(frame, delay_seconds=2.0, files_per_block=3).collect()
    }
    assert sweep == single


def test_late_rows_by_user_by_hand(spark):
    rows = [
        # file 1 sets the watermark for file 2 at 99 s
        (1, "a", 100.0, 1),
        (2, None, 50.0, 1),
        # file 2: a is late once (98.5), b on time, the NULL user late once
        (3, "a", 98.5, 2),
        (4, "a", 120.0, 2),
        (5, "b", 99.5, 2),
        (6, None, 10.0, 2),
        (7, "b", None, 2),
        # file 3 (watermark 119 s): a is late again, in a second file
        (8, "a", 119.0, 3),
        (9, "a", 118.0, 3),
    ]
    got = {r.user_id: (r.timed_rows, r.late_rows, r.late_files) for r in lateness.late_rows_by_user(events(spark, rows), files_per_block=2).collect()}
    assert got == {"a": (5, 3, 2), "b": (1, 0, 0), None: (2, 1, 1)}
