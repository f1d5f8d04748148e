"""Typed readers for the tables the jobs run on.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Each reader selects and casts exactly the declared columns, so Spark prunes the
scan to them and every job sees the same types whatever the writer used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of each table.
USER_EVENTS = {
    "event_id": "bigint",
    "user_id": "string",
    "event_time": "timestamp",
    "file_no": "int",
    "arrived_at": "timestamp",
}
COMPANY_EVENTS = {
    "event_id": "bigint",
    "user_id": "string",
    "event_time": "timestamp",
    "company_id": "string",
    "file_no": "int",
}
COMPANIES = {"id": "string", "size": "int"}
LANDING_LINES = {
    "file_name": "string",
    "feed": "string",
    "modified_at": "timestamp",
    "line_no": "int",
    "line": "string",
}
SESSION_STORE = {
    "batch_id": "bigint",
    "user_id": "string",
    "first_event_time": "timestamp",
    "last_event_time": "timestamp",
    "number_events": "int",
    "written_at": "timestamp",
}

TABLES = {
    "user_events": USER_EVENTS,
    "company_events": COMPANY_EVENTS,
    "companies": COMPANIES,
    "landing_lines": LANDING_LINES,
    "session_store": SESSION_STORE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def ddl(columns: dict[str, str]) -> str:
    """DDL schema string such as ``id STRING, size INT``."""
    return ", ".join(f"{name} {kind.upper()}" for name, kind in columns.items())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared columns and types."""
    columns = TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def user_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_events")


def company_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "company_events")


def companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "companies")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def session_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_store")
