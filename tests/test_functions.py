"""Column functions: epoch times, calendar parts, SAS dates, lenient casts, play keys."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from bandstand.functions import (
    approx_age,
    calendar_parts,
    epoch_millis,
    epoch_seconds,
    lenient_int,
    play_hash_key,
    safe_ratio,
    sas_date,
    split_item,
    strip_pattern,
    whole_decimal,
)


def _ms(y, mo, d, h=0, mi=0, s=0, ms=0):
    t = dt.datetime(y, mo, d, h, mi, s, ms * 1000, tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def test_epoch_conversions_ignore_session_time_zone(spark):
    ts = _ms(2018, 12, 31, 23, 59, 59, 999)
    df = spark.createDataFrame([(ts,)], "ts long")
    rows = {}
    for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        rows[tz] = df.select(epoch_millis(F.col("ts")).alias("a"), epoch_seconds(F.col("ts")).alias("b")).first()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(set(rows.values())) == 1
    r = rows["UTC"]
    assert r.a == dt.datetime(2018, 12, 31, 23, 59, 59, 999000)
    assert r.b == dt.datetime(2018, 12, 31, 23, 59, 59)


def test_calendar_parts_iso_week_calendar_year_and_weekdays(spark):
    # 2018-12-31 is a Monday in ISO week 1 of 2019, but its calendar year is 2018.
    # 2024-03-03 is a Sunday.
    df = spark.createDataFrame([(_ms(2018, 12, 31, 5),), (_ms(2024, 3, 3, 23),)], "ts long")
    t = epoch_millis(F.col("ts"))
    got = {}
    for conv in ("monday0", "sunday0", "sunday1"):
        got[conv] = [tuple(r) for r in df.select(*calendar_parts(t, conv)).collect()]
    assert got["monday0"] == [(5, 31, 1, 12, 2018, 0), (23, 3, 9, 3, 2024, 6)]
    assert [r[-1] for r in got["sunday0"]] == [1, 0]
    assert [r[-1] for r in got["sunday1"]] == [2, 1]


def test_sas_date_nulls_zero_negative_and_fraction(spark):
    df = spark.createDataFrame([(None,), (0.0,), (-1.0,), (20545.0,), (20545.9,), (float("nan"),), (1e12,)], "d double")
    got = [r[0] for r in df.select(sas_date(F.col("d"))).collect()]
    assert got == [None, None, "1959-12-31", "2016-04-01", "2016-04-01", None, None]
    kept = [r[0] for r in df.select(sas_date(F.col("d"), zero_is_null=False)).collect()]
    assert kept[1] == "1960-01-01"


def test_lenient_int_truncates_and_nulls_bad_text(spark):
    vals = ["33.8", " 41 ", "-2.7", "n/a", "", None, "NaN", "1e3", "99999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(lenient_int(F.col("s"))).collect()]
    assert got == [33, 41, -2, None, None, None, None, 1000, None]


def test_whole_decimal_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(200.4,), (200.5,), (-2.5,), (None,), (float("nan"),), (1e30,)], "x double")
    got = [r[0] for r in df.select(whole_decimal(F.col("x"))).collect()]
    assert got == [Decimal("200"), Decimal("201"), Decimal("-3"), None, None, None]


def test_play_hash_key_is_md5_of_session_and_second(spark):
    df = spark.createDataFrame([(338, _ms(2026, 3, 1, 1, 2, 3, 456)), (None, 0)], "s long, ts long")
    got = [r[0] for r in df.select(play_hash_key(F.col("s"), epoch_seconds(F.col("ts")))).collect()]
    assert got[0] == hashlib.md5(b"3382026-03-01 01:02:03").hexdigest()
    assert got[1] is None


def test_play_hash_key_of_any_year_and_of_part_of_a_second(spark):
    df = spark.sql("""SELECT * FROM VALUES (timestamp_ntz'2026-03-01 01:02:03.456'), (timestamp_ntz'0987-01-02 03:04:05'),
                      (timestamp_ntz'+12026-01-02 03:04:05') AS t(t)""")
    got = [r[0] for r in df.select(play_hash_key(F.lit(7), F.col("t"))).collect()]
    texts = ["2026-03-01 01:02:03", "0987-01-02 03:04:05", "12026-01-02 03:04:05"]
    assert got == [hashlib.md5(f"7{t}".encode()).hexdigest() for t in texts]


def test_text_helpers_and_ratio_and_age(spark):
    df = spark.createDataFrame([("US-CA-US-", "-162.3, 36.9", 10, 0, 2016.0, 1980.0), ("US-NY", "12", 3, 4, 2016.0, 2017.0)],
                               "r string, c string, a int, b int, y double, by double")
    got = df.select(
        strip_pattern(F.col("r"), "US-").alias("st"),
        split_item(F.col("c"), ",", 0).alias("x0"),
        split_item(F.col("c"), ",", 1).alias("x1"),
        safe_ratio(F.col("a"), F.col("b")).alias("q"),
        approx_age(F.col("y"), F.col("by")).alias("age"),
    ).collect()
    assert [tuple(r) for r in got] == [("CA-", "-162.3", " 36.9", None, 36.0), ("NY", "12", None, 0.75, None)]


def test_hash_key_text_is_the_same_in_a_session_zone_with_a_dst_gap(spark):
    # 2026-03-08 02:30 does not exist as wall-clock time in Los Angeles
    ts = _ms(2026, 3, 8, 2, 30, 5)
    df = spark.createDataFrame([(1, ts)], "s long, ts long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(play_hash_key(F.col("s"), epoch_seconds(F.col("ts")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == hashlib.md5(b"12026-03-08 02:30:05").hexdigest()
