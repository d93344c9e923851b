"""UTC time arithmetic that is independent of the session time zone.

The library uses `timestamp` columns internally because watermarks require that type.
Stored tables and job results expose times as `timestamp_ntz` values in UTC.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    rpad,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal that allows predicate pushdown when compared to a plain column."""
    return timestamp_micros(lit(micros).cast("long"))


def floor_time(time: Column | str, seconds: Column | int) -> Column:
    """Round `time` down to a multiple of `seconds` since the epoch."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, _seconds_to_micros(seconds)))


def ceil_time(time: Column | str, seconds: int) -> Column:
    """Round `time` up to a multiple of `seconds` since the epoch."""
    micros = unix_micros(time)
    return timestamp_micros(micros + pmod(-micros, _seconds_to_micros(seconds)))


def shift_time(time: Column | str, seconds: Column | int) -> Column:
    """Shift `time` by `seconds`, which may be negative."""
    return timestamp_micros(unix_micros(time) + _seconds_to_micros(seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and `time`."""
    return floor(unix_seconds(time) / seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_clock(time: Column | str) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`."""
    return timestamp_add("MICROSECOND", unix_micros(time), _epoch_ntz())


def instant(clock: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to a `timestamp`."""
    ntz_col = col(clock) if isinstance(clock, str) else clock
    seconds = (ntz_col - _epoch_ntz()).cast("decimal(18,6)")
    return timestamp_micros((seconds * MICROS_PER_SECOND).cast("long"))


def format_iso_time(time: Column | str) -> Column:
    """Format a timestamp as UTC `yyyy-MM-ddTHH:mm:ss`, adding a six-digit fraction if nonzero."""
    text = translate(utc_clock(time).cast("string"), " ", "T")
    width = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")
    return when(text.contains("."), rpad(text, width, "0")).otherwise(text)


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]`, defaulting to UTC.

    Any other format returns null. Spark's cast alone is too lenient: it parses "12:30" as a time
    today and "2024" as January 1.
    """
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    zoned_text = when(text.rlike(pattern + r"\z"), concat(text, lit("Z"))).when(
        text.rlike(pattern + r"(?:Z|[+-]\d\d:\d\d)\z"), text
    )
    return zoned_text.try_cast("timestamp")


def to_ntz_timestamps(df: DataFrame) -> DataFrame:
    """Convert every `timestamp` column to a UTC `timestamp_ntz`."""
    return _convert_columns(df, "timestamp", utc_clock)


def from_ntz_timestamps(df: DataFrame) -> DataFrame:
    """Convert every UTC `timestamp_ntz` column to the `timestamp` type the operators expect."""
    return _convert_columns(df, "timestamp_ntz", instant)


def _convert_columns(
    df: DataFrame, source_type: str, convert: Callable[[str], Column]
) -> DataFrame:
    return df.withColumns(
        {name: convert(name) for name, dtype in df.dtypes if dtype == source_type}
    )


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _seconds_to_micros(seconds: Column | int) -> Column:
    return lit(seconds).cast("long") * MICROS_PER_SECOND
