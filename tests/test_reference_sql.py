"""Batch jobs against their plain-SQL statements (DuckDB) on the small tables."""

import os

import duckdb
import pytest

from eventide.plans import batch, reference_sql
from helpers import bag

TABLES = ["user_events", "company_events", "companies", "landing_lines", "session_store"]


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, duck, name):
    con, folder = duck
    got = bag(getattr(batch, name)(spark, folder).collect())
    want = bag(con.execute(reference_sql.reference_sql(name)).fetchall())
    assert got == want


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    """Tables with NULLs, repeated rows and repeated keys, beside the scale folders."""
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql_on_odd_tables(spark, odd_duck, name):
    con, folder = odd_duck
    got = bag(getattr(batch, name)(spark, folder).collect())
    want = bag(con.execute(reference_sql.reference_sql(name)).fetchall())
    assert got == want


def test_approximate_jobs_within_bounds(spark, duck):
    con, folder = duck
    exact = dict(con.execute(reference_sql.reference_sql("hourly_active_users").replace("count(*) AS events, ", "")).fetchall())
    approx = {r.hour: r.approx_users for r in batch.approx_hourly_active_users(spark, folder).collect()}
    import datetime as dt

    exact = {k.astimezone(dt.timezone.utc).replace(tzinfo=None): v for k, v in exact.items()}
    assert set(approx) == set(exact)
    assert all(abs(approx[h] - exact[h]) <= 0.25 * exact[h] for h in exact)
    durations = sorted(
        r[0] for r in con.execute(
            reference_sql.reference_sql("gap_sessions").replace(
                "SELECT user_id, first_event_time, last_event_time, number_events FROM sessions",
                "SELECT (epoch_us(last_event_time) - epoch_us(first_event_time)) / 1e6 FROM sessions",
            )
        ).fetchall()
    )
    n = len(durations)
    for row in batch.approx_session_duration_quantiles(spark, folder).collect():
        below = sum(1 for d in durations if d < row.duration_seconds)
        at_or_below = sum(1 for d in durations if d <= row.duration_seconds)
        assert below <= (row.q + 0.01) * n and at_or_below >= (row.q - 0.01) * n
