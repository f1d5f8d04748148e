"""Paced streaming scans of landed files.

A file stream takes new files in modification-time order; with
``maxFilesPerTrigger`` 1 every landed file becomes its own micro-batch, which
is what the per-file session and enrichment jobs assume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.tables import COMPANY_EVENTS, USER_EVENTS, ddl

USER_EVENT_FILE_SCHEMA = ddl(USER_EVENTS)
COMPANY_EVENT_FILE_SCHEMA = ddl(COMPANY_EVENTS)


def paced_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """A stream over the files landing under ``path`` (a folder or glob),
    with a declared schema; ``max_files_per_trigger`` paces it."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_format == "csv":
        reader = reader.option("header", True)
    return reader.load(path)
