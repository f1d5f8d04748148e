"""Corrections of a session table: what to insert, update or delete.

A stream emits each session once, without the rows that came too late for it.
Comparing its sessions with those of the whole history gives the rows that bring a
table of emitted sessions up to date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["user_id", "first_event_time"]
VALUES = ["last_event_time", "number_events"]


def session_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(user_id, first_event_time, action, last_event_time, number_events)`` for
    every session that differs between two tables.

    ``action`` is ``insert``, ``delete`` or ``update``; the values are the new ones,
    for ``delete`` the old ones. Each table has a user and first time at most once.
    """
    sides = [side.select(*KEYS, *(F.col(v).alias(f"{name}_{v}") for v in VALUES)) for name, side in (("old", before), ("new", after))]
    values = [f"{name}_{v}" for name in ("old", "new") for v in VALUES]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*KEYS).agg(*(F.max(v).alias(v) for v in values))
    differs = reduce(lambda a, b: a | b, (F.col(f"old_{v}") != F.col(f"new_{v}") for v in VALUES))
    action = F.when(F.col("old_number_events").isNull(), "insert").when(F.col("new_number_events").isNull(), "delete").when(differs, "update")
    changes = both.withColumn("action", action).where(F.col("action").isNotNull())
    return changes.select(*KEYS, "action", *(F.coalesce(f"new_{v}", f"old_{v}").alias(v) for v in VALUES))


def apply_changes(sessions: DataFrame, changes: DataFrame) -> DataFrame:
    """The session table after the changes; ``session_changes`` states their form."""
    gone, new = changes.where("action != 'insert'").alias("c"), changes.where("action != 'delete'")
    same = reduce(lambda a, b: a & b, (F.col(f"s.{k}").eqNullSafe(F.col(f"c.{k}")) for k in KEYS))
    return sessions.alias("s").join(gone, same, "left_anti").select(*KEYS, *VALUES).unionByName(new.select(*KEYS, *VALUES))
