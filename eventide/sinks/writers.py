"""Sinks for batch tables and streaming queries.

Every file written here is keyed so a replay replaces rather than adds:
batch outputs go to a folder per batch id, overwritten as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Times are written in UTC with six fraction digits and an offset, such as
# 2025-03-03 04:05:06.123456+00:00; the default writer keeps milliseconds only.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"


def csv_sink(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Land rows as headered CSV, columns in the frame's order (key first)."""
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_batch_parquet(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to ``root/batch_id=<id>``, replacing an earlier
    attempt of the same batch, so a replayed batch leaves no copies."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={int(batch_id)}")


def console_sink(stream: DataFrame, checkpoint: str | None = None, **options: str) -> StreamingQuery:
    """Print each micro-batch in append mode; returns the query handle."""
    writer = stream.writeStream.format("console").outputMode("append")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer.start()


def print_rows(batch: DataFrame) -> None:
    """Print a micro-batch on the console, every row and whole values."""
    batch.write.format("console").mode("append").option("numRows", 2**31 - 1).option("truncate", False).save()


def foreach_batch_sink(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Hand each micro-batch and its id to ``fn``; the checkpoint makes the
    batch ids stable across restarts, so ``fn`` can write idempotently."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
