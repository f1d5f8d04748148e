"""How many tasks the rows of a large table are dealt over."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int | None:
    """The number of tasks that get about ``ROWS_PER_TASK`` rows each, or None where
    the tasks that run at once are enough and Spark may choose."""
    spark = rows.sparkSession
    wanted = math.ceil(rows.count() / ROWS_PER_TASK)
    if wanted <= spark.sparkContext.defaultParallelism:
        return None
    return max(wanted, int(spark.conf.get("spark.sql.shuffle.partitions")))


def deal(rows: DataFrame, tasks: int | None, *keys: str | Column) -> DataFrame:
    """``rows`` dealt by ``keys`` over so many tasks; None leaves them as they are."""
    return rows if tasks is None else rows.repartition(tasks, *keys)
