import datetime as dt

from pyspark.sql import functions as F

from lakeweave.functions import date_format_class, parse_timestamp, strict_int, surrogate_key, utc_month_start
from lakeweave.functions.parsing import ISO_FORMATS


def test_parse_timestamp_formats_and_junk(spark):
    rows = [
        ("1997-01-02", dt.datetime(1997, 1, 2)),
        ("1997-01-02 10:11:12", dt.datetime(1997, 1, 2, 10, 11, 12)),
        ("1997-01-02T10:11:12", dt.datetime(1997, 1, 2, 10, 11, 12)),
        ("1/2/1997", dt.datetime(1997, 1, 2)),
        ("12/31/1998", dt.datetime(1998, 12, 31)),
        ("1997-02-30", None),
        (" 1997-01-02", None),
        ("", None),
        ("N/A", None),
        ("1997-01-02 24:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [e for _, e in rows]


def test_iso_only_rejects_us_dates(spark):
    df = spark.createDataFrame([("1/2/1997",), ("1997-01-02",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"), ISO_FORMATS)).collect()]
    assert got == [None, dt.datetime(1997, 1, 2)]


def test_strict_int(spark):
    values = ["3", "-4", " 3", "2.5", "abc", "1e1", "", None, "٣", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r[0] for r in df.select(strict_int(F.col("q"))).collect()]
    assert got == [3, -4, None, None, None, None, None, None, None, None]


def test_date_format_class(spark):
    values = [None, "1997-01-02", "1997-01-02 00:00:00", "1/2/1997", "1997-13-01", " 1/2/1997", "1997-01-02T00:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(date_format_class(F.col("t"))).collect()]
    assert got == ["null", "iso_date", "iso_datetime", "us_date", "unparseable", "unparseable", "unparseable"]


def test_surrogate_key_skips_nulls(spark):
    df = spark.createDataFrame([(7, None, 3, "1997-01-02")], "s long, c long, p long, d string")
    got = df.select(surrogate_key("batch", F.col("s"), F.col("c"), F.col("p"), F.col("d"))).first()[0]
    assert got == "batch-7-3-1997-01-02"


def test_month_start_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 31, 23, 59, 59),)], "ts timestamp")
    assert df.select(utc_month_start(F.col("ts"))).first()[0] == dt.datetime(2025, 3, 1)


def test_trailing_newlines_and_leap_seconds_are_not_parsed(spark):
    from pyspark.sql import functions as F

    from lakeweave.functions.parsing import parse_timestamp, strict_int

    rows = spark.createDataFrame([("2026-01-01\n",), ("2026-01-01 10:30:60",), ("5\n",)], "x string")
    got = rows.select(parse_timestamp(F.col("x")).alias("t"), strict_int(F.col("x")).alias("i")).collect()
    assert all(r.t is None and r.i is None for r in got)
