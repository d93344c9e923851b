"""Technical indicators over each symbol's time series of minute bars.

A symbol has at most 1,440 minute bars per day regardless of tick volume, so these windows can
safely be partitioned by symbol.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    sqrt,
    timestamp_micros,
    unix_micros,
    when,
)

from tapeline.functions.clock import MINUTE, period_number, shift_time, utc_date

# Relative tolerance for treating averages as equal, since floating-point sums are inexact.
_AVERAGE_TOLERANCE = 1e-9


def fill_gaps(minute_bars: DataFrame) -> DataFrame:
    """Add missing minutes between a symbol's first and last bar of a date, forward-filling close."""
    minute = period_number("bar_start", MINUTE)
    gap_minutes = coalesce(
        lead(minute).over(_symbol_day_window()) - minute - 1, lit(0)
    ).cast("int")
    idle_minutes = col("idle_minutes")
    return (
        minute_bars.withColumn("minutes_idle", gap_minutes)
        .withColumn("idle_minutes", explode(sequence(lit(0), "minutes_idle")))
        .select(
            "symbol",
            shift_time("bar_start", idle_minutes * MINUTE).alias("minute_start"),
            "close_price",
            when(idle_minutes == 0, col("tick_count")).otherwise(0).alias("tick_count"),
            idle_minutes,
        )
    )


def with_previous_close(minute_bars: DataFrame) -> DataFrame:
    """Add `previous_close`, the close price of the symbol's previous bar on the same date."""
    return minute_bars.withColumn(
        "previous_close", lag("close_price").over(_symbol_day_window())
    )


def compute_realized_volatility(minute_bars: DataFrame) -> DataFrame:
    """Compute daily realized volatility per symbol from close-to-close minute log returns."""
    log_return = 100 * log(col("close_price") / col("previous_close"))
    downside_return = least(log_return, lit(0.0))
    return (
        with_previous_close(minute_bars)
        .where(col("previous_close").isNotNull())
        .groupBy("symbol", utc_date("bar_start").alias("trade_date"))
        .agg(
            F.count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            sqrt(F.sum(downside_return * downside_return)).alias("downside_vol"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
        )
    )


def compute_minute_trends(
    minute_bars: DataFrame, short_minutes: int, long_minutes: int
) -> DataFrame:
    """Compute short and long moving averages at each minute up to `long_minutes` after a bar.

    `direction` is `up` if the short average is above the long one, `down` if below, and null if
    the short window is empty or the averages are equal. If a bar starts at that minute, its open
    and close prices are included.
    """
    age = col("age")

    def moving_average(window_minutes: int) -> Column:
        in_window = age.between(1, window_minutes)
        total, count = (
            when(in_window, col(name)) for name in ("price_sum", "tick_count")
        )
        return (F.sum(total) / F.sum(count)).alias(f"ma_{window_minutes}min")

    bar_prices = (
        F.max(when(age == 0, col(c))).alias(c) for c in ("open_price", "close_price")
    )
    averages = (
        minute_bars.repartition("symbol")
        .withColumn("age", explode(sequence(lit(0), lit(long_minutes))))
        .groupBy("symbol", shift_time("bar_start", age * MINUTE).alias("signal_time"))
        .agg(moving_average(short_minutes), moving_average(long_minutes), *bar_prices)
    )
    ma_diff = col(f"ma_{short_minutes}min") - col(f"ma_{long_minutes}min")
    tolerance = _AVERAGE_TOLERANCE * col(f"ma_{long_minutes}min")
    return averages.withColumn(
        "direction", when(ma_diff > tolerance, "up").when(-ma_diff > tolerance, "down")
    )


def find_crossover_signals(
    minute_bars: DataFrame, short_minutes: int = 5, long_minutes: int = 15
) -> DataFrame:
    """Find the minutes at which the short moving average crosses the long one.

    Minutes with an empty short window or equal averages are skipped, so a symbol's signals
    alternate in direction.
    """
    previous_direction = lag("direction").over(
        Window.partitionBy("symbol").orderBy("signal_time")
    )
    return (
        compute_minute_trends(minute_bars, short_minutes, long_minutes)
        .where(col("direction").isNotNull())
        .withColumn("turns", col("direction") != previous_direction)
        .where("turns")
        .select(
            "symbol",
            "signal_time",
            "direction",
            f"ma_{short_minutes}min",
            f"ma_{long_minutes}min",
        )
    )


def macd(
    minute_bars: DataFrame,
    fast_span: int = 12,
    slow_span: int = 26,
    signal_span: int = 9,
) -> DataFrame:
    """Compute fast and slow EMAs, MACD and its signal line over the full history of minute closes.

    EMAs are recursive, which Spark window functions cannot express. Sorted partitions are
    streamed through pandas in batches, so memory use does not grow with a symbol's history.
    """
    fast_col = f"ema_{fast_span}"
    slow_col = f"ema_{slow_span}"

    def add_macd_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous_row = None
        for batch in batches:
            batch[fast_col] = _compute_ema(
                batch, "close_price", fast_span, previous_row, fast_col
            )
            batch[slow_col] = _compute_ema(
                batch, "close_price", slow_span, previous_row, slow_col
            )
            batch["macd"] = batch[fast_col] - batch[slow_col]
            batch["macd_signal"] = _compute_ema(
                batch, "macd", signal_span, previous_row, "macd_signal"
            )
            previous_row = batch.tail(1)
            yield batch

    value_cols = ("close_price", fast_col, slow_col, "macd", "macd_signal")
    schema = "symbol string, minute_start long, " + ", ".join(
        f"{name} double" for name in value_cols
    )
    return (
        minute_bars.select(
            "symbol", unix_micros("bar_start").alias("minute_start"), "close_price"
        )
        .repartition("symbol")
        .sortWithinPartitions("symbol", "minute_start")
        .mapInPandas(add_macd_columns, schema)
        .withColumn("minute_start", timestamp_micros("minute_start"))
    )


def _compute_ema(
    batch: pd.DataFrame,
    input_col: str,
    span: int,
    previous_row: pd.DataFrame | None,
    ema_col: str,
) -> pd.Series:
    """Compute the EMA of `input_col` per symbol, seeded from `ema_col` in `previous_row` if given."""
    values = batch[input_col]
    symbols = batch["symbol"]
    if previous_row is not None:
        values = pd.concat([previous_row[ema_col], values], ignore_index=True)
        symbols = pd.concat([previous_row["symbol"], symbols], ignore_index=True)
    group_ids = symbols.ne(symbols.shift()).cumsum()
    ema = values.groupby(group_ids).ewm(span=span, adjust=False).mean()
    return ema.tail(len(batch)).set_axis(batch.index)


def _symbol_day_window() -> WindowSpec:
    return Window.partitionBy("symbol", utc_date("bar_start")).orderBy("bar_start")
