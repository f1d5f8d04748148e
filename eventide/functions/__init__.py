"""Column functions shared by the operators."""

from eventide.functions.timeparse import (
    is_valid_event_time,
    parse_event_time,
    strip_quotes,
)
from eventide.functions.timecalc import micros, seconds_between

__all__ = [
    "is_valid_event_time",
    "micros",
    "parse_event_time",
    "seconds_between",
    "strip_quotes",
]
