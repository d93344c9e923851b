"""Tests for timestamp arithmetic and parsing in a session time zone far from UTC, with DST."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, unix_micros

from tapeline.functions import clock
from tests.rows import values

SAMPLE_DATETIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 29, 0, 0, 0, 120_000),
    # Falls in the session time zone's 30-minute DST gap.
    datetime(2024, 10, 6, 2, 15),
]

TIMESTAMPS = {
    "2024-01-01T00:00:01": datetime(2024, 1, 1, 0, 0, 1),
    "2024-01-01T00:00:01.1": datetime(2024, 1, 1, 0, 0, 1, 100_000),
    "2024-01-01T00:00:01.123Z": datetime(2024, 1, 1, 0, 0, 1, 123_000),
    "2024-01-01T00:00:01.123456": datetime(2024, 1, 1, 0, 0, 1, 123_456),
    "2024-01-01T00:00:01+02:00": datetime(2023, 12, 31, 22, 0, 1),
    "2024-02-29T23:59:59.5-03:30": datetime(2024, 3, 1, 3, 29, 59, 500_000),
    "2024-01-01T00:00:01.1234567": None,
    "2024-01-01T00:00:01.": None,
    "2024-01-01T00:00:01+0200": None,
    "2024-01-01T00:00:01\n": None,
    " 2024-01-01T00:00:01": None,
    "2024-01-01 00:00:01": None,
    "2024-01-01T24:00:00": None,
    "2024-01-01T00:00:60": None,
    "2023-02-29T00:00:00": None,
    "2024-01-01": None,
    "1704067201": None,
    "12:30": None,
    "2024": None,
    "": None,
}


@pytest.fixture(autouse=True)
def far_from_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")


@pytest.fixture
def times(spark):
    ntz_df = spark.createDataFrame(
        [(dt,) for dt in SAMPLE_DATETIMES], "time timestamp_ntz"
    )
    return clock.from_ntz_timestamps(ntz_df)


def test_ntz_timestamps_round_trip_through_utc(times):
    micros = [
        round(dt.replace(tzinfo=UTC).timestamp() * 1e6) for dt in SAMPLE_DATETIMES
    ]
    assert values(times.select("time", unix_micros("time"))) == list(
        zip(SAMPLE_DATETIMES, micros)
    )


def test_time_buckets_are_epoch_aligned_before_and_after_1970(times):
    rounded = times.select(
        clock.floor_time("time", 300),
        clock.ceil_time("time", 300),
        clock.utc_date("time"),
    )
    assert values(rounded) == [
        (datetime(1969, 12, 31, 23, 55), datetime(1970, 1, 1), date(1969, 12, 31)),
        (datetime(2024, 2, 29), datetime(2024, 2, 29, 0, 5), date(2024, 2, 29)),
        (SAMPLE_DATETIMES[2], SAMPLE_DATETIMES[2], date(2024, 10, 6)),
    ]


def test_format_iso_time_writes_six_fractional_digits_or_none(times):
    formatted = times.select(clock.format_iso_time("time").alias("text"))
    assert values(formatted, "text") == [dt.isoformat() for dt in SAMPLE_DATETIMES]


def test_parse_iso_time_accepts_only_complete_valid_timestamps(spark):
    texts = spark.createDataFrame([(text,) for text in TIMESTAMPS], "text string")
    parsed = texts.withColumn("time", clock.parse_iso_time(col("text")))
    assert dict(values(parsed)) == TIMESTAMPS
