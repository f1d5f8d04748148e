import datetime as dt

import pytest

from eventide.functions import parse_event_time, strip_quotes

CASES = [
    ("2025-03-03 04:05:06.123456+00:00", dt.datetime(2025, 3, 3, 4, 5, 6, 123456)),
    ("2025-03-03T04:05:06Z", dt.datetime(2025, 3, 3, 4, 5, 6)),
    ("2025-03-03 11:00:00+09:00", dt.datetime(2025, 3, 3, 2, 0, 0)),
    ("2025-03-03 04:05:06-05:00", dt.datetime(2025, 3, 3, 9, 5, 6)),
    ("2025-03-03 04:05:06.5", dt.datetime(2025, 3, 3, 4, 5, 6, 500000)),
    ("2025-03-03 04:05:06.123", dt.datetime(2025, 3, 3, 4, 5, 6, 123000)),
    ("2025-02-30 10:00:00+00:00", None),
    ("2025-03-03", None),
    ("1741000000", None),
    ("n/a", None),
    ("NULL", None),
    ("yesterday", None),
    ("2025-03-03 04:05:06+00:00\r", None),
    ("2025-03-03 04:05:06\n", None),
    ("", None),
    ("2025-03-03 24:00:00", None),
    ("2025-03-03 04:05:06.1234567", None),
    (" 2025-03-03 04:05:06", None),
    ("2025-3-3 04:05:06", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_strict_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(parse_event_time("t")).first()[0] == expected


def test_strip_quotes(spark):
    df = spark.createDataFrame([('"abc"',), ('"',), ('""',), ('a"b',), (None,)], "t STRING")
    assert [r[0] for r in df.select(strip_quotes("t")).collect()] == ["abc", '"', "", 'a"b', None]
