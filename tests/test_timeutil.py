"""Time parameters and bucket alignment."""

import datetime as dt

import pytest

from tracelake.functions.timeutil import bucket_start, to_duration, to_utc

UTC = dt.timezone.utc


def test_durations():
    assert to_duration("5m") == dt.timedelta(minutes=5)
    assert to_duration("1 hour") == dt.timedelta(hours=1)
    assert to_duration("7 days") == dt.timedelta(days=7)
    assert to_duration("1h 30m") == dt.timedelta(minutes=90)
    assert to_duration(90) == dt.timedelta(seconds=90)
    with pytest.raises(ValueError):
        to_duration("soon")
    with pytest.raises(ValueError):
        to_duration("5 fortnights")


def test_instants_are_utc():
    assert to_utc("2025-03-03 10:00:00") == dt.datetime(2025, 3, 3, 10, tzinfo=UTC)
    assert to_utc("2025-03-03T10:00:00Z") == dt.datetime(2025, 3, 3, 10, tzinfo=UTC)
    assert to_utc("2025-03-03T12:00:00+02:00") == dt.datetime(2025, 3, 3, 10, tzinfo=UTC)
    assert to_utc(dt.date(2025, 3, 3)) == dt.datetime(2025, 3, 3, tzinfo=UTC)


def test_buckets_are_epoch_aligned_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 10, 7, 59, tzinfo=UTC),)],
                                   "ts timestamp")
        row = df.select(bucket_start("ts", "5 minutes").alias("b5"),
                        bucket_start("ts", "1 hour").alias("b60")).first()
        assert to_utc(row.b5.astimezone(UTC)) == dt.datetime(2025, 3, 3, 10, 5, tzinfo=UTC)
        assert to_utc(row.b60.astimezone(UTC)) == dt.datetime(2025, 3, 3, 10, tzinfo=UTC)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
