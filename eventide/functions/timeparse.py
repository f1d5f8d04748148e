"""Strict parsing of event-time text.

A valid time is a real calendar date and time written ``YYYY-MM-DD``, a space
or ``T``, ``HH:MM:SS``, an optional fraction of 1 to 6 digits and an optional
``Z`` or ``+HH:MM``/``-HH:MM`` offset; without an offset the time is UTC.
Anything else (empty text, ``n/a``, epoch numbers, 30 February, a date alone)
is not a time. Spark's lenient default timestamp cast accepts several of those,
so the text is checked against the pattern first, rewritten into one canonical
layout and only then parsed with a strict formatter. All of it stays a native
expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layout: date, 'T' or space, time, optional 1-6 digit fraction, optional offset.
TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\z"

# Canonical layout handed to the strict formatter.
CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: Column | str) -> Column:
    """Remove one pair of enclosing double quotes, as a CSV reader does."""
    col = _col(c)
    return F.when(
        (F.length(col) >= 2) & col.startswith('"') & col.endswith('"'),
        col.substr(F.lit(2), F.length(col) - 2),
    ).otherwise(col)


def parse_event_time(c: Column | str) -> Column:
    """TIMESTAMP (UTC) from time text, NULL where the text is not a valid time."""
    text = _col(c)
    date_part = F.regexp_extract(text, TIME_PATTERN, 1)
    time_part = F.regexp_extract(text, TIME_PATTERN, 2)
    fraction = F.rpad(F.regexp_extract(text, TIME_PATTERN, 3), 6, "0")
    offset = F.regexp_extract(text, TIME_PATTERN, 4)
    offset = F.when((offset == "") | (offset == "Z"), F.lit("+00:00")).otherwise(offset)
    canonical = F.concat(date_part, F.lit(" "), time_part, F.lit("."), fraction, offset)
    return F.when(
        text.rlike(TIME_PATTERN),
        F.try_to_timestamp(canonical, F.lit(CANONICAL_FORMAT)),
    )


def is_valid_event_time(c: Column | str) -> Column:
    """True where the text is a valid time; NULL text is not valid."""
    return F.coalesce(parse_event_time(c).isNotNull(), F.lit(False))
