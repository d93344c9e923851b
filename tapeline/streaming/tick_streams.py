"""Stateful transformations of a tick stream. Each uses a watermark to bound its state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    max_by,
    min_by,
    session_window,
    struct,
    window_time,
)

from tapeline.functions.clock import MINUTE, utc_date
from tapeline.functions.prices import is_spike
from tapeline.functions.stream_time import apply_watermark, stream_window, to_event_time
from tapeline.operators.bars import windowed_bars
from tapeline.operators.ticks import positive_ticks
from tapeline.operators.windows import METRICS_SECONDS, METRICS_SLIDE


def distinct_ticks(ticks: DataFrame, watermark_delay: int = 2 * MINUTE) -> DataFrame:
    """Deduplicate ticks on symbol, feed, event time and price, ignoring IDs. Run in update mode.

    A tick is emitted in the first batch that contains it and kept in state until it is
    `watermark_delay` seconds behind the latest tick. `dropDuplicates` would send all duplicates to
    one task, whereas an aggregation combines them before the shuffle.
    """
    # State keys are compared as bytes; adding zero normalizes -0.0 to 0.0.
    keys_df = ticks.select(
        "symbol", "feed", "event_time", (col("price") + 0.0).alias("price")
    )
    return (
        apply_watermark(keys_df, watermark_delay)
        .withColumn("batch_time", current_timestamp())
        .groupBy("symbol", "feed", "stream_time", "price")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .withColumn("event_time", to_event_time("stream_time"))
        .select(keys_df.columns)
    )


def compute_metrics_by_arrival_date(
    ticks: DataFrame, watermark_delay: int = MINUTE
) -> DataFrame:
    """Compute the core sliding-window metrics, with each window's latest tick arrival date."""
    delivery_date = F.max(utc_date("received_at")).alias("delivery_date")
    watermarked_df = apply_watermark(ticks, watermark_delay)
    bars = windowed_bars(
        watermarked_df, METRICS_SECONDS, METRICS_SLIDE, extra_totals=[delivery_date]
    )
    return bars.select(
        "symbol",
        col("bar_start").alias("window_start"),
        "delivery_date",
        "tick_count",
        "avg_price",
        col("open_price").alias("period_open"),
        col("close_price").alias("period_close"),
    )


def sessionize_ticks(
    ticks: DataFrame, gap_seconds: int = MINUTE, watermark_delay: int = MINUTE
) -> DataFrame:
    """Aggregate each symbol's positive-price ticks into sessions split by gaps over `gap_seconds`."""
    sort_key = struct("event_time", "tick_id")
    return (
        apply_watermark(positive_ticks(ticks), watermark_delay)
        .groupBy("symbol", session_window("stream_time", f"{gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("tick_count"),
            min_by("price", sort_key).alias("open_price"),
            max_by("price", sort_key).alias("close_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
        )
        .drop("session_window")
    )


def bar_rollup(
    ticks: DataFrame, window_minutes: int = 15, watermark_delay: int = 2 * MINUTE
) -> DataFrame:
    """Roll up each symbol's minute bars into longer windows with a chained streaming aggregation."""
    bars = windowed_bars(
        apply_watermark(positive_ticks(ticks), watermark_delay), MINUTE, MINUTE
    )
    bar_time = window_time("window").alias("stream_time")
    return (
        bars.select("symbol", bar_time, "tick_count", "close_price", "change_pct")
        .groupBy("symbol", stream_window(window_minutes * MINUTE))
        .agg(
            to_event_time("window.start").alias("window_start"),
            count("*").alias("bar_count"),
            F.sum("tick_count").alias("tick_count"),
            avg("close_price").alias("avg_close"),
            avg(F.abs("change_pct")).alias("avg_abs_change_pct"),
            count_if(is_spike("change_pct")).alias("spike_count"),
        )
        .drop("window")
    )


def reconcile_sources(
    ticks: DataFrame, quotes: DataFrame, watermark_delay: int = MINUTE
) -> DataFrame:
    """Compare ticks with `quotes.extract_quote_prices` for each symbol and minute in both sources.

    The sources are unioned and aggregated once instead of joined, so each symbol and minute needs
    one state row. A window closes when the slower source's watermark passes it.
    """
    tick_prices = positive_ticks(ticks).select("symbol", "event_time", "price")
    quote_prices = quotes.select(
        "symbol", col("fetched_at").alias("event_time"), "quote_price"
    )
    combined_df = apply_watermark(tick_prices, watermark_delay).unionByName(
        apply_watermark(quote_prices, watermark_delay), allowMissingColumns=True
    )
    return (
        combined_df.groupBy("symbol", stream_window(MINUTE))
        .agg(
            to_event_time("window.start").alias("window_start"),
            count("price").alias("tick_count"),
            avg("price").alias("tick_avg"),
            count("quote_price").alias("quote_count"),
            avg("quote_price").alias("quote_avg"),
        )
        .filter("tick_count > 0 AND quote_count > 0")
        .withColumn("price_ratio", col("quote_avg") / col("tick_avg"))
        .drop("window")
    )
