"""Lenient casts: strict accepted forms, NULL for everything else."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.casting import parse_date, parse_double, parse_int, parse_timestamp


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize(
    "raw, expected",
    [("10", 10), ("10.5", 10), ("10.00", 10), (" 7 ", 7), ("\t-3\n", -3), ("+4", 4), ("0.5", 0),
     ("1e2", None), ("n/a", None), ("NaN", None), ("", None), ("1_000", None), ("0x10", None),
     ("99999999999", None), (None, None), ("10.", 10), ("1 0", None)],
)
def test_parse_int(spark, raw, expected):
    assert _one(spark, parse_int, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("12.50", 12.5), (" -1.00 ", -1.0), ("1e2", 100.0), ("1.5E-1", 0.15), (".5", 0.5), ("+3", 3.0),
     ("inf", math.inf), ("-Infinity", -math.inf), ("n/a", None), ("1.5d", None), ("1,5", None),
     ("", None), ("  ", None), ("0x1p3", None)],
)
def test_parse_double(spark, raw, expected):
    assert _one(spark, parse_double, raw) == expected


def test_parse_double_nan(spark):
    assert math.isnan(_one(spark, parse_double, "NaN"))


@pytest.mark.parametrize(
    "raw, expected",
    [("2025-02-28", dt.date(2025, 2, 28)), ("2025-02-30", None), ("2030-02-30", None), ("2025/03/04", None),
     ("04-03-2025", None), ("2025-1-05", None), (" 2025-01-05", None), ("2025-01-05T00:00:00Z", None),
     ("03/04/2025", None), (None, None)],
)
def test_parse_date(spark, raw, expected):
    assert _one(spark, parse_date, raw) == expected


@pytest.mark.parametrize(
    "raw, ok",
    [("2025-01-02 03:04:05", True), ("2025-01-02T03:04:05Z", False), ("2025-01-02 03:04", False),
     ("2025-13-02 03:04:05", False), ("2025-01-02 25:04:05", False), ("2025-01-02", False)],
)
def test_parse_timestamp(spark, raw, ok):
    value = _one(spark, parse_timestamp, raw)
    assert (value is not None) == ok
    if ok:
        df = spark.createDataFrame([(raw,)], "v string")
        text = df.select(F.date_format(parse_timestamp(F.col("v")), "yyyy-MM-dd HH:mm:ss").alias("t")).first()["t"]
        assert text == raw
