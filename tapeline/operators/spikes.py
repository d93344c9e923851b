"""Spike analysis: episodes, follow-through, and tuning of window length and threshold."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    last,
    lit,
    max_by,
    min_by,
    session_window,
    struct,
    when,
)

from tapeline.functions.clock import MINUTE, period_number, shift_time, utc_date
from tapeline.functions.prices import is_spike, pct_change
from tapeline.operators.bars import (
    multi_resolution_bars,
    price_bars,
    tick_sort_key,
    windowed_bars,
)
from tapeline.operators.ticks import positive_ticks


def filter_spike_bars(minute_bars: DataFrame) -> DataFrame:
    """Return the minute bars whose price change exceeds the spike threshold."""
    return minute_bars.filter(is_spike("change_pct"))


def group_spike_episodes(minute_bars: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Group each symbol's spikes into episodes, using a session gap of `gap_minutes`."""
    return (
        filter_spike_bars(minute_bars)
        .groupBy("symbol", session_window("bar_start", f"{gap_minutes} minutes"))
        .agg(
            F.min("bar_start").alias("episode_start"),
            shift_time(F.max("bar_start"), MINUTE).alias("episode_end"),
            count("*").alias("spike_count"),
            count_if(col("change_pct") > 0).alias("up_count"),
            min_by("open_price", "bar_start").alias("start_price"),
            max_by("close_price", "bar_start").alias("end_price"),
            F.max(F.abs("change_pct")).alias("peak_abs_pct"),
        )
        .drop("session_window")
    )


def compute_follow_through(
    minute_bars: DataFrame, horizons: Sequence[int] = (5, 15)
) -> DataFrame:
    """Return each spike with the last price and percent change over each horizon, in minutes."""
    symbol_window = Window.partitionBy("symbol").orderBy(
        period_number("bar_start", MINUTE)
    )
    forward_prices = {
        f"price_{horizon}min": last("close_price").over(
            symbol_window.rangeBetween(1, horizon)
        )
        for horizon in horizons
    }
    return filter_spike_bars(minute_bars.withColumns(forward_prices)).select(
        "symbol",
        col("bar_start").alias("window_start"),
        "change_pct",
        col("close_price").alias("end_price"),
        *forward_prices,
        *(
            pct_change("close_price", f"price_{horizon}min").alias(
                f"after_{horizon}min_pct"
            )
            for horizon in horizons
        ),
    )


def sweep_thresholds(
    ticks: DataFrame,
    window_seconds: Sequence[int] = (30, 60, 300),
    thresholds_pct: Sequence[int] = (1, 2, 3, 5, 10),
) -> DataFrame:
    """Count the alerts each window length and threshold would raise, in one pass over the ticks.

    Every combination gets a row, even if the input is empty.
    """
    bars = multi_resolution_bars(
        price_bars(ticks, math.gcd(*window_seconds)), window_seconds
    )
    placeholder_rows = ticks.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(window_seconds))).alias("bar_seconds")
    )
    change = col("change_pct")
    alert_counts = (
        struct(
            lit(threshold).alias("threshold_pct"),
            count_if(change > threshold).alias("ups"),
            count_if(change < -threshold).alias("downs"),
        )
        for threshold in thresholds_pct
    )
    alerted_symbol = when(col("ups") + col("downs") > 0, col("symbol"))
    return (
        bars.select("bar_seconds", "symbol", "change_pct")
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("bar_seconds", "symbol")
        .agg(count(change).alias("windows"), array(*alert_counts).alias("tallies"))
        .select("*", inline("tallies"))
        .groupBy(col("bar_seconds").alias("window_seconds"), "threshold_pct")
        .agg(
            F.sum("windows").alias("window_count"),
            F.sum("ups").alias("up_alerts"),
            F.sum("downs").alias("down_alerts"),
            count(alerted_symbol).alias("alerted_symbols"),
        )
    )


def compute_arrival_order_bias(ticks: DataFrame) -> DataFrame:
    """Count, per date, the errors caused by taking each minute's open and close in arrival order.

    A minute bar is distorted if either price differs from its value in event-time order.
    """
    arrival_key = tick_sort_key("received_at")
    arrival_aggs = (
        min_by("price", arrival_key).alias("first_arrived"),
        max_by("price", arrival_key).alias("last_arrived"),
    )
    minute_bars = windowed_bars(
        positive_ticks(ticks), MINUTE, MINUTE, extra_totals=arrival_aggs
    )
    is_distorted = expr("open_price != first_arrived OR close_price != last_arrived")
    expected = is_spike("change_pct")
    raised = is_spike(pct_change("first_arrived", "last_arrived"))
    return minute_bars.groupBy(utc_date("bar_start").alias("trade_date")).agg(
        count("*").alias("window_count"),
        count_if(is_distorted).alias("distorted_count"),
        count_if(expected).alias("spike_count"),
        count_if(expected & ~raised).alias("missed_alerts"),
        count_if(raised & ~expected).alias("false_alerts"),
    )
