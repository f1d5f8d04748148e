"""Real streaming queries over small landed files built in the test.

Each inner list is one landed file, so one micro-batch; files get rising
modification times because a file stream takes them in that order."""

import datetime as dt
import glob
import os
import random
import time

from pyspark.sql import functions as F

from eventide.sources.files import USER_EVENT_FILE_SCHEMA, paced_file_stream
from eventide.streaming import jobs
from helpers import EVENT_SCHEMA, at, bag, events


def land(spark, folder, batches, start=0):
    """Write each batch of (event_id, user_id, seconds) rows as one Parquet file."""
    base = int(time.time()) - 10_000
    for i, rows in enumerate(batches, start):
        path = os.path.join(folder, f"f{i:05d}")
        df = events(spark, [(eid, uid, sec, i) for eid, uid, sec in rows]) if rows else spark.createDataFrame([], EVENT_SCHEMA)
        df.coalesce(1).write.parquet(path)
        for f in glob.glob(path + "/*.parquet"):
            os.utime(f, (base + i, base + i))
    return os.path.join(folder, "f*")


def _sessions(spark, scratch, batches, delay="1 second", gap=5.0):
    src = land(spark, scratch + "/in", batches)
    jobs.run_gap_sessions(spark, src, scratch + "/out", scratch + "/ck", gap_seconds=gap, delay=delay, state_partitions=2)
    return spark.read.parquet(scratch + "/out").drop("after")


def test_emits_only_closed_sessions(spark, scratch):
    out = _sessions(spark, scratch, [[(1, "a", 0.0), (2, "b", 0.001), (3, "z", 6.0)], []])
    assert bag(out.collect()) == bag([("a", at(0), at(0), 1)])
    open_rows = bag(jobs.open_sessions(spark, scratch + "/ck").collect())
    assert open_rows == bag([("b", at(0.001), at(0.001), 1), ("z", at(6), at(6), 1)])


def test_late_row_bridges_open_sessions(spark, scratch):
    out = _sessions(spark, scratch, [[(1, "a", 0.0), (2, "a", 8.0)], [(3, "a", 4.0)], [(4, "z", 100.0)], []], delay="10 seconds")
    assert bag(out.collect()) == bag([("a", at(0), at(8), 3)])


def test_late_rows_dropped_at_current_watermark(spark, scratch):
    batches = [[(1, "x", 100.0)], [(2, "p", 10.0), (3, "x", 200.0)], [(4, "q", 198.0), (5, "r", 199.5), (6, "x", 300.0)], []]
    out = _sessions(spark, scratch, batches)
    users = sorted(r.user_id for r in out.collect())
    # Watermark before file 2 is 99 s: p is late. Before file 3 it is 199 s: q is late, r is kept.
    assert users == ["r", "x", "x"]


def test_timer_sessions_fire_once(spark, scratch):
    src = land(spark, scratch + "/in", [[(1, "a", 0.0), (2, "a", 60.0)], [(3, "z", 100.0)], [(4, "z", 200.0)], []])
    jobs.run_timer_sessions(spark, src, scratch + "/out", scratch + "/ck", state_partitions=2)
    got = bag(spark.read.parquet(scratch + "/out").drop("after").collect())
    # The first batch runs at watermark 0, so a's timer lies in 1970 and fires in the next batch.
    assert got == bag([("a", at(0), at(60), 2), ("z", at(100), at(200), 2)])


def test_timer_sessions_restart_equals_state_function(spark, scratch):
    rng = random.Random(8)
    # Made-up files of ten users over ten minutes, some rows late, and an empty file to close.
    batches = [[(40 * k + i, rng.choice("abcdefghij"), 30.0 * k + rng.choice([rng.uniform(0, 30), -40.0])) for i in range(rng.randint(1, 12))] for k in range(10)] + [[]]
    src = land(spark, scratch + "/one/in", batches)
    stream = jobs.stream_session(spark, 2, no_data_batches=False)
    rows = paced_file_stream(stream, src, USER_EVENT_FILE_SCHEMA)
    writer = jobs.timer_session_stream(rows).writeStream.format("parquet").option("path", scratch + "/one/out").option("checkpointLocation", scratch + "/one/ck")
    jobs.run_until_caught_up(writer.trigger(availableNow=True).start())
    for part in (slice(0, 4), slice(4, 11)):
        src = land(spark, scratch + "/two/in", batches[part], start=part.start)
        jobs.run_timer_sessions(spark, src, scratch + "/two/out", scratch + "/two/ck", state_partitions=1)
    whole = bag(spark.read.parquet(scratch + "/one/out").collect())
    assert len(whole) > 10 and bag(spark.read.parquet(scratch + "/two/out").drop("after").collect()) == whole
    assert jobs.late_rows(spark, scratch + "/two/ck/rows").count() > 0


def test_gap_sessions_equal_state_function(spark, scratch):
    rng = random.Random(9)
    batches = [[(40 * k + i, rng.choice(["a", "b", None]), 20.0 * k + round(rng.uniform(-5, 20), 1)) for i in range(12)] for k in range(6)] + [[]]
    src = land(spark, scratch + "/in", batches)
    stream = jobs.stream_session(spark, 2)
    writer = jobs.gap_session_stream(paced_file_stream(stream, src, USER_EVENT_FILE_SCHEMA), delay="3 seconds").writeStream.format("parquet")
    jobs.run_until_caught_up(writer.option("path", scratch + "/out").option("checkpointLocation", scratch + "/ck").trigger(availableNow=True).start())
    jobs.run_gap_sessions(spark, src, scratch + "/out2", scratch + "/ck2", delay="3 seconds", state_partitions=1)
    assert bag(spark.read.parquet(scratch + "/out2").drop("after").collect()) == bag(spark.read.parquet(scratch + "/out").collect())


def test_restart_neither_loses_nor_repeats(spark, scratch):
    batches = [[(1, "a", 0.0), (2, "b", 1.0)], [(3, "a", 3.0)], [(4, "a", 20.0), (5, "b", 30.0)], [(6, "c", 90.0)], []]
    whole = _sessions(spark, scratch + "/one", batches)
    first = land(spark, scratch + "/two/in", batches[:2])
    jobs.run_gap_sessions(spark, first, scratch + "/two/out", scratch + "/two/ck", state_partitions=2)
    land(spark, scratch + "/two/in", batches[2:], start=2)
    jobs.run_gap_sessions(spark, first, scratch + "/two/out", scratch + "/two/ck", state_partitions=2)
    assert bag(spark.read.parquet(scratch + "/two/out").drop("after").collect()) == bag(whole.collect())


def test_late_split_and_counts(spark, scratch):
    src = land(spark, scratch + "/in", [[(1, "x", 100.0), (1, "x", 100.0)], [(2, "p", 10.0), (3, "x", 200.0)], [(4, "q", 99.0)]])
    jobs.run_late_split(spark, src, scratch + "/rows", scratch + "/ck", state_partitions=2)
    kept = sorted(r.event_id for r in jobs.kept_rows(spark, scratch + "/rows").collect())
    late = sorted((r.event_id, r.watermark) for r in jobs.late_rows(spark, scratch + "/rows").collect())
    assert kept == [1, 1, 3]
    assert late == [(2, at(99)), (4, at(199))]
    jobs.run_row_counts(spark, src, scratch + "/counts", scratch + "/ck2")
    counts = sorted(tuple(r) for r in spark.read.parquet(scratch + "/counts").select("file_no", "batch_id", "rows").collect())
    assert counts == [(0, 0, 2), (1, 1, 2), (2, 2, 1)]


def test_dedupe_and_running_state(spark, scratch):
    src = land(spark, scratch + "/in", [[(1, "a", 10.0), (1, "a", 10.0)], [(2, "a", 5.0), (1, "a", 10.0)]])
    jobs.run_dedupe(spark, src, scratch + "/d", scratch + "/ck")
    assert sorted((r.event_id, r.file_no) for r in spark.read.parquet(scratch + "/d").collect()) == [(1, 0), (2, 1)]
    jobs.run_running_state(spark, src, scratch + "/s", scratch + "/ck2")
    state = jobs.final_state(spark.read.parquet(scratch + "/s")).collect()
    assert bag(state) == bag([("a", at(5), at(10), 4)])


def _brute_with_files(batches, gap_s=5.0):
    """Gap sessions of every row of every file, with the greatest file number."""
    by_user = {}
    for i, rows in enumerate(batches):
        for _eid, uid, sec in rows:
            if sec is not None:
                by_user.setdefault(uid, []).append((round(sec * 1_000_000), i))
    gap = round(gap_s * 1_000_000)
    out = []
    for user, ts in by_user.items():
        ts.sort()
        start, prev, n, top = ts[0][0], ts[0][0], 0, -1
        for t, f in ts:
            if n and t - prev > gap:
                out.append((user, at(start / 1e6), at(prev / 1e6), n, top))
                start, n, top = t, 0, -1
            prev, n, top = t, n + 1, max(top, f)
        out.append((user, at(start / 1e6), at(prev / 1e6), n, top))
    return bag(out)


# Made-up rows: hour edges (3600 s), a late row joining two sessions, ties,
# repeats, exactly-5-s gaps, a NULL user and a NULL time.
INCREMENTAL_FILES = [
    [(1, "a", 3597.0), (2, "a", 3601.0), (3, "b", 10.0), (4, None, 0.0), (5, "c", None)],
    [(6, "a", 3612.0), (7, "b", 10.0), (8, "b", 15.0), (9, None, 7.0)],
    [(10, "a", 3606.5), (11, "b", 20.0001), (12, None, 3.5), (13, "d", 7199.0)],
    [(14, "d", 7203.0), (15, "a", 3590.0), (16, "b", 100.0)],
]


def test_incremental_sessions_match_whole_history(spark, scratch):
    src = land(spark, scratch + "/in", INCREMENTAL_FILES)
    jobs.run_incremental_sessions(spark, src, scratch + "/ck", changes=scratch + "/changes", state_partitions=2)
    got = bag(jobs.incremental_session_table(spark, scratch + "/ck").collect())
    assert got == _brute_with_files(INCREMENTAL_FILES)
    # After the first file the table holds the sessions of that file alone.
    first = bag(jobs.incremental_session_table(spark, scratch + "/ck", batch_id=0).collect())
    assert first == _brute_with_files(INCREMENTAL_FILES[:1])
    touched = spark.read.parquet(scratch + "/changes").where("user_id = 'd'").collect()
    base_hour = int(at(0).replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    assert sorted(r.bucket - base_hour for r in touched) == [1, 2]


def test_session_fragments_are_one_row_per_user_and_slot(spark):
    rows = [(1, "a", 0.0, 1), (2, "a", 4.9, 3), (3, "a", 5.0, 2), (4, None, 4.0, 0), (5, None, 1.0, 0), (6, "b", None, 0)]
    found = jobs.session_fragment_stream(events(spark, rows)).select("user_id", F.timestamp_micros("_s"), F.timestamp_micros("_e"), "_n", "last_file_no")
    assert bag(found.collect()) == bag([("a", at(0), at(4.9), 2, 3), ("a", at(5), at(5), 1, 2), (None, at(1), at(4), 2, 0)])


def test_incremental_sessions_resume_at_next_file(spark, scratch):
    src = land(spark, scratch + "/in", INCREMENTAL_FILES[:2])
    jobs.run_incremental_sessions(spark, src, scratch + "/ck", state_partitions=2)
    land(spark, scratch + "/in", INCREMENTAL_FILES[2:], start=2)
    jobs.run_incremental_sessions(spark, src, scratch + "/ck", state_partitions=2)
    got = bag(jobs.incremental_session_table(spark, scratch + "/ck").collect())
    assert got == _brute_with_files(INCREMENTAL_FILES)


# Made-up files: (event id, user, seconds), all landed one hour after the base time.
BACKFILL_FILES = [
    [(1, "a", 0.0), (2, "a", 5.0), (3, "a", 10.5), (4, "b", 3594.9), (5, "b", 3595.1), (6, "c", None)],
    [(7, "a", 1.0), (8, None, 2.0), (9, "b", 3595.0), (10, "a", 15.0)],
    [(11, "a", 12.0)],
]
# By hand: b's session of file 0 ends 4.9 s before the file landed and is still open; a's pieces aren't joined across files.
BACKFILL_SESSIONS = [
    (0, "a", at(0), at(5), 2), (0, "a", at(10.5), at(10.5), 1),
    (1, "a", at(1), at(1), 1), (1, "a", at(15), at(15), 1), (1, None, at(2), at(2), 1), (1, "b", at(3595), at(3595), 1),
    (2, "a", at(12), at(12), 1),
]


def test_backfill_sessions_resume_at_next_file(spark, scratch):
    columns = ["file_no", "user_id", "first_event_time", "last_event_time", "number_events"]
    src = land(spark, scratch + "/in", BACKFILL_FILES[:1])
    jobs.run_backfill_sessions(spark, src, scratch + "/out", scratch + "/ck", partitions=1)
    assert bag(spark.read.parquet(scratch + "/out").select(*columns).collect()) == bag(BACKFILL_SESSIONS[:2])
    land(spark, scratch + "/in", BACKFILL_FILES[1:], start=1)
    jobs.run_backfill_sessions(spark, src, scratch + "/out", scratch + "/ck", partitions=1)
    assert bag(spark.read.parquet(scratch + "/out").select(*columns).collect()) == bag(BACKFILL_SESSIONS)


def test_company_join_shows_and_keeps_every_batch(spark, scratch):
    with open(scratch + "/companies.csv", "w") as file:
        file.write("id,size\n0,10\n0,20\n7,\n")
    schema = "event_id BIGINT, user_id STRING, event_time TIMESTAMP, company_id STRING, file_no INT"
    files = [[(1, "b", at(1), "0", 0), (2, "a", at(2), "07", 0)], [(3, None, None, "7", 1), (4, "c", at(3), None, 1)]]
    shown = []

    def run():
        jobs.run_company_join(spark, scratch + "/in", scratch + "/companies.csv", scratch + "/out", scratch + "/ck",
                              display=lambda batch, k: shown.append((k, batch.count())))

    for k, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(scratch + "/in")
        run()
    got = spark.read.parquet(scratch + "/out").select("event_id", "id", "size").collect()
    assert bag(got) == bag([(1, "0", 10), (1, "0", 20), (3, "7", None)])
    assert shown == [(0, 2), (1, 1)]


def test_checkpoint_files_take_few_file_system_calls(spark):
    manager = jobs.stream_session(spark).conf.get("spark.sql.streaming.checkpointFileManagerClass")
    assert spark._jvm.java.lang.Class.forName(manager).getSimpleName() == "FileSystemBasedCheckpointFileManager"


def test_row_counts_have_long_batch_ids(spark, scratch):
    src = land(spark, scratch + "/in", BACKFILL_FILES[:2])
    jobs.run_row_counts(spark, src, scratch + "/out", scratch + "/ck", state_partitions=1)
    counts = jobs.landed_row_counts(spark, scratch + "/out")
    assert dict(counts.dtypes)["batch_id"] == "bigint"
    assert bag(counts.collect()) == bag([(0, 0, 6), (1, 1, 4)])


def test_row_counts_land_as_one_small_file(spark, scratch):
    src = land(spark, scratch + "/in", BACKFILL_FILES[:2])
    jobs.run_row_counts(spark, src, scratch + "/out", scratch + "/ck", state_partitions=2)
    landed = [os.path.relpath(f, scratch + "/out") for f in glob.glob(scratch + "/out/**/*", recursive=True) if os.path.isfile(f)]
    assert sorted(landed) == ["batch_id=0/counts.parquet", "batch_id=1/counts.parquet"]


def test_late_rows_land_in_one_file_with_the_others(spark, scratch):
    src = land(spark, scratch + "/in", [[(1, "x", 100.0)], [(2, "p", 10.0), (3, "x", 200.0)]])
    jobs.run_late_split(spark, src, scratch + "/rows", scratch + "/ck", state_partitions=1)
    assert len(glob.glob(scratch + "/rows/batch_id=1/**/*.parquet", recursive=True)) == 1
    assert [r.event_id for r in jobs.late_rows(spark, scratch + "/rows").collect()] == [2]


def test_tasks_share_a_large_file(spark, scratch):
    noise = F.xxhash64("id")  # made-up rows that do not compress
    rows = spark.range(80_000).select(
        noise.alias("event_id"), F.hex(noise).alias("user_id"), F.timestamp_micros(F.abs(noise) % 10**15).alias("event_time"), F.lit(0).alias("file_no"), F.current_timestamp().alias("arrived_at"))
    rows.coalesce(1).write.option("parquet.block.size", 1 << 20).parquet(scratch + "/in")
    jobs.run_late_split(spark, scratch + "/in", scratch + "/out", scratch + "/ck")
    assert len(glob.glob(scratch + "/out/batch_id=0/*.parquet")) > 1
    kept = jobs.kept_rows(spark, scratch + "/out")
    assert kept.count() == 80_000 and kept.exceptAll(spark.read.parquet(scratch + "/in").select(*jobs.LATE_COLUMNS)).isEmpty()


def test_batches_are_planned_once(spark):
    assert jobs.stream_session(spark).conf.get("spark.sql.adaptive.enabled") == "false"


def _shuffles(query, capsys):
    """Whether the last micro-batch of a query dealt its rows by a shuffle."""
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStore" in plan or "StreamingDeduplicate" in plan
    return "Exchange" in plan


def test_running_state_reads_a_file_beside_its_state(spark, scratch, capsys):
    src = land(spark, scratch + "/in", [[(1, "a", 10.0), (2, "b", 5.0)], [(3, "a", 7.0)]])
    for partitions in (1, 2):
        query = jobs.run_running_state(spark, src, f"{scratch}/out{partitions}", f"{scratch}/ck{partitions}", state_partitions=partitions)
        assert _shuffles(query, capsys) == (partitions > 1)
        state = jobs.final_state(spark.read.parquet(f"{scratch}/out{partitions}")).collect()
        assert bag(state) == bag([("a", at(7), at(10), 2), ("b", at(5), at(5), 1)])


def test_dedupe_reads_a_file_beside_its_state(spark, scratch, capsys):
    src = land(spark, scratch + "/in", [[(1, "a", 10.0), (1, "a", 10.0)], [(2, "a", 5.0), (1, "a", 10.0)]])
    query = jobs.run_dedupe(spark, src, scratch + "/out", scratch + "/ck", state_partitions=1)
    assert not _shuffles(query, capsys)
    assert sorted((r.event_id, r.file_no) for r in spark.read.parquet(scratch + "/out").collect()) == [(1, 0), (2, 1)]


def test_incremental_sessions_read_a_file_beside_their_state(spark, scratch, capsys):
    src = land(spark, scratch + "/in", INCREMENTAL_FILES)
    query = jobs.run_incremental_sessions(spark, src, scratch + "/ck", state_partitions=1)
    assert not _shuffles(query, capsys)
    assert bag(jobs.incremental_session_table(spark, scratch + "/ck").collect()) == _brute_with_files(INCREMENTAL_FILES)


def test_top_rows_are_printed(spark, capsys):
    jobs.show_top_rows(spark.createDataFrame([("b",), ("a",)], "user_id string"), 3, n=1)
    out = capsys.readouterr().out
    assert "batch 3" in out and "|a" in out and "|b" not in out


def test_csv_files_are_taken_once(spark, scratch):
    os.makedirs(scratch + "/in")
    # Made-up files; the second lands between the two runs.
    for name, user in (("a", "1"), ("b", "2")):
        with open(f"{scratch}/in/{name}.csv", "w") as file:
            file.write(f"user_id,event_time\n{user},2025-03-03T00:00:05+00:00\n")
        jobs.run_csv_ingest(spark, scratch + "/in", "user_events", scratch + "/out", scratch + "/ck")
    assert bag(spark.read.parquet(scratch + "/out").collect()) == bag([("1", at(5)), ("2", at(5))])


def test_company_hours_are_counted_and_shown_once_final(spark, scratch, capsys):
    schema = "event_id BIGINT, user_id STRING, event_time TIMESTAMP, company_id STRING, file_no INT"
    companies = spark.createDataFrame([("7", 1), ("7", 2), ("8", 3)], "id string, size int")
    # Made-up files. The first hour ends when the third file is due: its late row no longer counts.
    files = [
        [(1, "a", at(10), "7", 0), (1, "a", at(10), "7", 0), (2, "a", at(3000), "07", 0), (3, "a", None, "7", 0)],
        [(4, "a", at(20), "8", 1), (5, "b", at(3601.5), None, 1)],
        [(6, "a", at(3599), "7", 2), (7, "a", at(3602), "7", 2)],
        [(8, "b", at(9000), "8", 3)],
    ]
    shown = []
    for k, rows in enumerate(files):
        path = f"{scratch}/in/f{k}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        if k in (1, 3):  # two files a run, so that the second resumes the first
            query = jobs.run_company_traffic(
                spark, scratch + "/in/f*", companies, scratch + "/out", scratch + "/ck", lambda rows: shown.extend(rows.collect()), state_partitions=1)
            assert not _shuffles(query, capsys)
    landed = spark.read.parquet(scratch + "/out").select("hour", "company_id", "events").collect()
    assert bag(landed) == bag(shown) == bag([(at(0), "7", 2), (at(0), "8", 1), (at(3600), "7", 1)])


def test_each_watermark_is_read_once(spark, scratch, monkeypatch):
    read, plain = [], jobs.batch_watermark
    monkeypatch.setattr(jobs, "batch_watermark", lambda s, checkpoint, k: read.append(k) or plain(s, checkpoint, k))
    src = land(spark, scratch + "/in", [[(1, "x", 100.0)], [(2, "p", 10.0), (3, "x", 200.0)], [(4, "q", 199.0), (5, "q", 300.0)]])
    jobs.run_late_split(spark, src, scratch + "/rows", scratch + "/ck", state_partitions=1)
    assert sorted(read) == [-1, 0, 1, 2]
    marks = jobs.landed_rows(spark, scratch + "/rows").select("event_id", "watermark_before", "watermark", "is_late").collect()
    assert bag(marks) == bag([(1, None, None, False), (2, None, at(99), True), (3, None, at(99), False), (4, at(99), at(199), True), (5, at(99), at(199), False)])


def test_company_join_shows_the_landed_rows(spark, scratch):
    with open(scratch + "/companies.csv", "w") as file:
        file.write("id,size\n7,10\n")
    rows = [(1, "b", at(1), "7", 0), (2, "a", at(2), "8", 0)]
    spark.createDataFrame(rows, "event_id BIGINT, user_id STRING, event_time TIMESTAMP, company_id STRING, file_no INT").coalesce(1).write.parquet(scratch + "/in")
    shown = []
    jobs.run_company_join(spark, scratch + "/in", scratch + "/companies.csv", scratch + "/out", scratch + "/ck",
                          display=lambda batch, k: shown.append((batch.inputFiles(), batch.collect())))
    (files, batch), = shown
    assert files and all("/out/batch_id=0/" in f for f in files)
    assert bag(batch) == bag([(1, "b", at(1), "7", 0, "7", 10)])
