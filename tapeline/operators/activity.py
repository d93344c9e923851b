"""Quote activity metrics. Ticks carry no traded volume, so tick count is used as a proxy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tapeline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    utc_date,
)
from tapeline.operators.ticks import filter_ticks_with_symbol, filter_priced_ticks

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def volume_profile(ticks: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Return the share of each symbol's ticks per time-of-day slot, with the market-wide share."""
    minute_of_day = pmod(period_number("event_time", MINUTE), lit(DAY // MINUTE))
    slot = (
        (minute_of_day - minute_of_day % slot_minutes).cast("int").alias("slot_minute")
    )
    slot_counts = (
        filter_ticks_with_symbol(ticks)
        .groupBy("symbol", slot, utc_date("event_time"))
        .count()
        .groupBy("symbol", "slot_minute")
        .agg(F.sum("count").alias("tick_count"), count("*").alias("active_days"))
    )
    # The market profile has one row per time-of-day slot, regardless of the number of ticks.
    market_counts = slot_counts.groupBy("slot_minute").agg(
        F.sum("tick_count").alias("ticks")
    )
    market_shares = market_counts.agg(
        collect_list(struct(*market_counts.columns)).alias("slots"),
        F.sum("ticks").alias("all_ticks"),
    ).select(inline("slots"), "all_ticks")
    symbol_total = F.sum("tick_count").over(Window.partitionBy("symbol"))
    # An inner join would push a null filter down to one side only, scanning the ticks twice.
    return slot_counts.join(broadcast(market_shares), "slot_minute", "left").select(
        *slot_counts.columns,
        (col("tick_count") / symbol_total).alias("symbol_share"),
        (col("ticks") / col("all_ticks")).alias("market_share"),
    )


def volume_surges(
    ticks: DataFrame, lookback_minutes: int = 15, factor: int = 3, min_ticks: int = 5
) -> DataFrame:
    """Find minutes where a symbol's distinct tick count exceeds `factor` times its trailing mean."""
    tick_count = col("tick_count")
    prior_count = col("prior_count")
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy(period_number("minute_start", MINUTE))
        .rangeBetween(-lookback_minutes, -1)
    )
    return (
        filter_ticks_with_symbol(ticks)
        .groupBy("symbol", floor_time("event_time", MINUTE).alias("minute_start"))
        .agg(count_distinct("tick_id").alias("tick_count"))
        .withColumn("prior_count", F.sum(tick_count).over(lookback_window))
        .filter(
            (tick_count >= min_ticks)
            & (tick_count * lookback_minutes > prior_count * factor)
        )
        .withColumn("surge_ratio", tick_count * lookback_minutes / prior_count)
    )


def busiest_symbols(ticks: DataFrame, min_pct: float = 1) -> DataFrame:
    """Return the symbols with at least `min_pct` percent of a day's ticks.

    Counts are exact, since partial aggregation before the shuffle is as cheap as a sketch here.
    """
    trade_date = utc_date("event_time").alias("trade_date")
    counts = filter_ticks_with_symbol(ticks).groupBy(trade_date, "symbol").count()
    totals = counts.groupBy("trade_date").agg(F.sum("count").alias("day_ticks"))
    return (
        counts.join(totals, "trade_date")
        .filter(col("count") * 100 >= col("day_ticks") * min_pct)
        .withColumnRenamed("count", "estimated_ticks")
    )


def hourly_symbol_sketches(ticks: DataFrame) -> DataFrame:
    """Return the hourly count of priced ticks and a mergeable HLL sketch of their symbols."""
    # Hash the symbols first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("symbol"), _SKETCH_BITS)
    return (
        filter_priced_ticks(ticks)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("tick_count"), sketch.alias("symbols"))
    )


def active_symbols(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols per hour, per day and overall, from `hourly_symbol_sketches`."""
    aggregations = (
        coalesce(F.sum("tick_count"), lit(0)).alias("tick_count"),
        hll_sketch_estimate(hll_union_agg("symbols")).alias("active_symbols"),
    )
    periods = create_map(
        lit("hour"), col("hour_start"), lit("day"), floor_time("hour_start", DAY)
    )
    by_period = (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(*aggregations)
    )
    overall = sketches.agg(lit("all").alias("grain"), *aggregations)
    return by_period.unionByName(overall, allowMissingColumns=True)
