"""The watermark each landed file is processed under, as a batch report.

The streaming jobs take one file per micro-batch and drop a row as late when
its time is at or below the watermark: the greatest event time of all earlier
files, truncated to the millisecond, less the delay. This report states that
watermark per file, with how many rows it rejects, and the same count for a
range of candidate delays, so the delay can be sized against the data
instead of guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DELAY_SECONDS = 1.0
FILES_PER_BLOCK = 1024
BROADCAST_MAX_FILES = 2_000_000


def _per_file_marks(events: DataFrame, file_col: str, time: str, files_per_block: int) -> DataFrame:
    """Per file: ``rows``, ``timed_rows``, ``max_event_time`` and ``_prior``,
    the greatest event time of all earlier files (NULL for the first file).

    The running maximum over files is a two-level prefix scan: per block of
    ``files_per_block`` consecutive file numbers, then within each block, so
    no window task holds every file."""
    per_file = (
        events.groupBy(file_col)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(time).alias("timed_rows"),
            F.max(time).alias("max_event_time"),
        )
        .withColumn("_block", F.floor(F.col(file_col) / F.lit(files_per_block)))
    )
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        per_file.groupBy("_block")
        .agg(F.max("max_event_time").alias("_block_max"))
        .select("_block", F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    )
    earlier_in_block = Window.partitionBy("_block").orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_file.withColumn("_before_in_block", F.max("max_event_time").over(earlier_in_block))
        .join(blocks, "_block")
        .select(
            file_col,
            "rows",
            "timed_rows",
            "max_event_time",
            F.greatest(F.col("_before_in_block"), F.col("_before_block")).alias("_prior"),
        )
    )


def _bounded_broadcast(table: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint ``table`` to the shared checkpoint folder and mark it for
    broadcast only when its counted size is within ``max_rows``."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= max_rows else table


def _watermark(prior: str, delay_ms: int):
    return F.timestamp_millis(F.unix_millis(F.col(prior)) - F.lit(delay_ms))


def file_watermarks(
    events: DataFrame,
    delay_seconds: float = DEFAULT_DELAY_SECONDS,
    file_col: str = "file_no",
    time: str = "event_time",
    files_per_block: int = FILES_PER_BLOCK,
    broadcast_max_files: int = BROADCAST_MAX_FILES,
) -> DataFrame:
    """Per file: ``rows``, ``timed_rows``, ``max_event_time``, the
    ``watermark`` it is processed under (NULL for the first file, or while no
    earlier file has a timed row) and ``late_rows``, its timed rows at or
    below that watermark.

    The per-file table is checkpointed to the shared checkpoint folder,
    counted, and broadcast back onto the events only under
    ``broadcast_max_files`` rows; beyond that it is a shuffle join."""
    delay_ms = int(round(delay_seconds * 1000))
    marks = _per_file_marks(events, file_col, time, files_per_block).select(
        file_col, "rows", "timed_rows", "max_event_time", _watermark("_prior", delay_ms).alias("watermark")
    )
    marks = _bounded_broadcast(marks, broadcast_max_files)
    late = (
        events.where(F.col(time).isNotNull())
        .select(file_col, time)
        .join(marks.select(file_col, "watermark"), file_col)
        .where(F.col(time) <= F.col("watermark"))
        .groupBy(file_col)
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return (
        marks.join(late, file_col, "left")
        .select(
            file_col,
            "rows",
            "timed_rows",
            "max_event_time",
            "watermark",
            F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
        )
    )


def mark_late(
    events: DataFrame,
    delay_seconds: float = DEFAULT_DELAY_SECONDS,
    file_col: str = "file_no",
    time: str = "event_time",
    files_per_block: int = FILES_PER_BLOCK,
    broadcast_max_files: int = BROADCAST_MAX_FILES,
) -> DataFrame:
    """The timed events with ``is_late``: whether the watermark of their file rejects them."""
    watermark = _watermark("_prior", int(round(delay_seconds * 1000)))
    marks = _per_file_marks(events, file_col, time, files_per_block).select(file_col, watermark.alias("_watermark"))
    timed = events.where(F.col(time).isNotNull()).join(_bounded_broadcast(marks, broadcast_max_files), file_col)
    return timed.withColumn("is_late", F.coalesce(F.col(time) <= F.col("_watermark"), F.lit(False))).drop("_watermark")


# Candidate watermark delays in seconds, from none to one hour.
CANDIDATE_DELAYS_SECONDS = (0.0, 1.0, 2.0, 5.0, 10.0, 30.0, 60.0, 300.0, 600.0, 1800.0, 3600.0)


def late_rows_by_delay(
    events: DataFrame,
    delays_seconds: tuple[float, ...] = CANDIDATE_DELAYS_SECONDS,
    file_col: str = "file_no",
    time: str = "event_time",
    files_per_block: int = FILES_PER_BLOCK,
    broadcast_max_files: int = BROADCAST_MAX_FILES,
) -> DataFrame:
    """Per file and candidate delay: ``delay_seconds``, the ``watermark``
    the file would be processed under with that delay and ``late_rows``, the
    timed rows of the file at or below it.

    Every delay is counted in the same pass over the events with one
    conditional count per delay, so the events are read and joined once
    whatever the number of candidates; the per-file result is then unfolded
    into one row per delay with a generator, not a join."""
    delays = [(float(d), int(round(d * 1000))) for d in delays_seconds]
    marks = _bounded_broadcast(
        _per_file_marks(events, file_col, time, files_per_block).select(file_col, "_prior"),
        broadcast_max_files,
    )
    late = (
        events.where(F.col(time).isNotNull())
        .select(file_col, time)
        .join(marks, file_col)
        .groupBy(file_col)
        .agg(
            *[
                F.count(F.when(F.col(time) <= _watermark("_prior", ms), F.lit(1))).alias(f"_late{i}")
                for i, (_, ms) in enumerate(delays)
            ]
        )
    )
    per_delay = F.array(
        *[
            F.struct(
                F.lit(d).alias("delay_seconds"),
                _watermark("_prior", ms).alias("watermark"),
                F.coalesce(F.col(f"_late{i}"), F.lit(0)).cast("bigint").alias("late_rows"),
            )
            for i, (d, ms) in enumerate(delays)
        ]
    )
    return (
        marks.join(late, file_col, "left")
        .select(file_col, F.inline(per_delay))
    )


def late_rows_by_user(
    events: DataFrame,
    delay_seconds: float = DEFAULT_DELAY_SECONDS,
    file_col: str = "file_no",
    time: str = "event_time",
    user_col: str = "user_id",
    files_per_block: int = FILES_PER_BLOCK,
    broadcast_max_files: int = BROADCAST_MAX_FILES,
) -> DataFrame:
    """Per user with timed rows: ``timed_rows``, ``late_rows``, the rows at
    or below the watermark of the file they arrived in, and ``late_files``,
    the files holding at least one of them; a NULL user is one user.

    Counts combine per task before the shuffle on the user, and the late
    files are made distinct per (user, file) first, so the hot user's rows
    never reach one task whole."""
    delay_ms = int(round(delay_seconds * 1000))
    marks = _bounded_broadcast(
        _per_file_marks(events, file_col, time, files_per_block).select(
            file_col, _watermark("_prior", delay_ms).alias("watermark")
        ),
        broadcast_max_files,
    )
    is_late = F.col(time) <= F.col("watermark")
    return (
        events.where(F.col(time).isNotNull())
        .select(user_col, file_col, time)
        .join(marks, file_col)
        .groupBy(user_col)
        .agg(
            F.count(F.lit(1)).alias("timed_rows"),
            F.count(F.when(is_late, F.lit(1))).alias("late_rows"),
            F.countDistinct(F.when(is_late, F.col(file_col))).alias("late_files"),
        )
    )
