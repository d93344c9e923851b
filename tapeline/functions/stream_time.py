"""Offset event time for streaming watermarks and windows.

Spark's initial watermark is the epoch, so pre-epoch ticks would be treated as late data. To avoid
this, `stream_time` adds a large offset to `event_time`, and derived times are shifted back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import window

from tapeline.functions.clock import DAY, shift_time

# Large enough to shift year 1 past the epoch.
_STREAM_TIME_OFFSET_SECONDS = 800_000 * DAY


def with_stream_time(ticks: DataFrame) -> DataFrame:
    """Add the `stream_time` column if it is missing."""
    if "stream_time" in ticks.columns:
        return ticks
    return ticks.withColumn(
        "stream_time", shift_time("event_time", _STREAM_TIME_OFFSET_SECONDS)
    )


def apply_watermark(ticks: DataFrame, delay_seconds: int | None) -> DataFrame:
    """Add `stream_time` and watermark it if streaming. A `None` delay disables the watermark."""
    df = with_stream_time(ticks)
    if delay_seconds is None or not ticks.isStreaming:
        return df
    return df.withWatermark("stream_time", f"{delay_seconds} seconds")


def stream_window(seconds: int, slide: int | None = None) -> Column:
    """Build a `window` over `stream_time` whose bounds are epoch-aligned in event time."""
    slide = slide or seconds
    durations = (seconds, slide, _STREAM_TIME_OFFSET_SECONDS % slide)
    return window("stream_time", *(f"{duration} seconds" for duration in durations))


def to_event_time(stream_time: Column | str) -> Column:
    """Convert a `stream_time` value or a `stream_window` bound back to event time."""
    return shift_time(stream_time, -_STREAM_TIME_OFFSET_SECONDS)
