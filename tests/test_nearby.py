"""Streams over events that lie close together, against plain Python."""

import glob
import os
import random
import time

from eventide.sources.files import COMPANY_EVENT_FILE_SCHEMA, USER_EVENT_FILE_SCHEMA
from eventide.streaming import nearby
from helpers import BASE, at, bag

SPAN = 5.0


def land(spark, folder, schema, batches, start=0):
    """Write each batch of (event_id, user_id, seconds[, company_id]) rows as one file."""
    base = int(time.time()) - 10_000
    for i, rows in enumerate(batches, start):
        values = {"file_no": i, "arrived_at": BASE}
        names = [c.split()[0] for c in schema.replace("`", "").split(", ")]
        data = [{"event_id": r[0], "user_id": r[1], "event_time": at(r[2]), "company_id": r[3] if len(r) > 3 else None} | values for r in rows]
        df = spark.createDataFrame([tuple(d[n] for n in names) for d in data], schema)
        path = os.path.join(folder, f"f{i:05d}")
        df.coalesce(1).write.parquet(path)
        for f in glob.glob(path + "/*.parquet"):
            os.utime(f, (base + i, base + i))
    return os.path.join(folder, "f*")


def kept(batches, watermarks):
    return [r for rows, w in zip(batches, watermarks) for r in rows if r[2] is not None and (w is None or r[2] > w)]


def marks(*feeds):
    """The watermark of each batch: the slowest feed's greatest time so far, less 1 s."""
    out, tops = [], [None] * len(feeds)
    for rows in zip(*feeds):
        out.append(None if None in tops else round(min(tops) - 1, 3))
        for k, feed_rows in enumerate(rows):
            tops[k] = max([r[2] for r in feed_rows if r[2] is not None] + ([tops[k]] if tops[k] is not None else []), default=None)
    return out


def made_up_batches(seed, companies, files=7):
    """Made-up files in whole tenths of seconds, with late, repeated, timeless and anonymous rows."""
    rng = random.Random(seed)
    batches = []
    for k in range(files):
        rows = []
        for i in range(rng.randint(1, 25)):
            seconds = rng.choice([round(12 * k + rng.randint(-40, 140) / 10, 1)] * 9 + [None])
            rows.append((1000 * k + i, rng.choice(["a", "a", "b", None]), seconds) + ((rng.choice(["1", "2", "07", None]),) if companies else ()))
        batches.append(rows + rows[:1])
    return batches + [[]]


def test_company_switches_over_a_restart(spark, scratch):
    batches = made_up_batches(3, True)
    watermarks = marks(batches)
    for part in (slice(0, 3), slice(3, None)):
        source = land(spark, scratch + "/in", COMPANY_EVENT_FILE_SCHEMA, batches[part], start=part.start)
        nearby.run_company_switches(spark, source, scratch + "/out", scratch + "/ck", partitions=1)
    rows = sorted({r for r in kept(batches, watermarks) if r[1] and r[3]}, key=lambda r: (r[2], r[0]))
    want, last = [], {}
    for event_id, user, seconds, company in rows:
        before = last.get(user)
        if before and before[1] != company and round(seconds - before[0], 3) <= SPAN and seconds <= watermarks[-1]:
            want.append((event_id, user, at(seconds), before[1], company))
        last[user] = (seconds, company)
    got = spark.read.parquet(scratch + "/out").select("event_id", "user_id", "event_time", "from_company_id", "company_id").collect()
    assert len(want) > 10 and bag(got) == bag(want)
    open_rows = spark.read.parquet(scratch + "/ck/open").where("upto = 7").collect()
    assert min(r.event_time for r in open_rows) > at(watermarks[-1] - SPAN)


def test_a_switch_is_found_across_slot_edges(spark):
    rows = [(k, "a", at(k * SPAN), str(k % 2)) for k in range(40)]
    events = spark.createDataFrame(rows, nearby.EVENT_COLUMNS)
    got = nearby.company_switches(events, SPAN, slot_seconds=10).collect()
    assert sorted(r.event_id for r in got) == list(range(1, 40))
    assert nearby.company_switches(events, SPAN - 0.001).count() == 0


def test_attribution_over_a_restart(spark, scratch):
    users, companies = made_up_batches(4, False), made_up_batches(5, True)
    watermarks = marks(users, companies)
    for part in (slice(0, 4), slice(4, None)):
        sources = [
            land(spark, f"{scratch}/{name}", schema, feed[part], start=part.start)
            for name, schema, feed in (("users", USER_EVENT_FILE_SCHEMA, users), ("companies", COMPANY_EVENT_FILE_SCHEMA, companies))]
        nearby.run_company_attribution(spark, *sources, scratch + "/out", scratch + "/ck", partitions=1)
    want = []
    for event_id, user, seconds in kept(users, watermarks):
        near = [c for c in kept(companies, watermarks) if user and c[1] == user and round(abs(c[2] - seconds), 3) <= SPAN]
        want += [(event_id, user, at(seconds), c[0], at(c[2]), c[3]) for c in near]
        if not near and seconds + SPAN <= watermarks[-1]:
            want.append((event_id, user, at(seconds), None, None, None))
    got = spark.read.parquet(scratch + "/out").drop("after").collect()
    assert sum(w[3] is None for w in want) > 3 and len(want) > 50 and bag(got) == bag(want)
    open_rows = spark.read.parquet(scratch + "/ck/open").where("upto = 7").collect()
    assert all(r.event_time > at(watermarks[-1] - SPAN) for r in open_rows)


def test_attribution_lands_both_small_files_at_once(spark, scratch):
    sources = [
        land(spark, f"{scratch}/{name}", schema, made_up_batches(seed, seed == 5)[:2])
        for seed, name, schema in ((4, "users", USER_EVENT_FILE_SCHEMA), (5, "companies", COMPANY_EVENT_FILE_SCHEMA))]
    nearby.run_company_attribution(spark, *sources, scratch + "/out", scratch + "/ck", partitions=1)
    assert len(glob.glob(scratch + "/ck/rows/batch_id=0/*.parquet")) == 1
