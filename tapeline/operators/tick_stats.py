"""Order-dependent tick-level statistics, computed in slices to spread hot symbols across tasks.

All statistics use only ticks with a non-null symbol and a positive price.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from tapeline.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    period_number,
    shift_time,
    utc_date,
)
from tapeline.functions.prices import pct_below
from tapeline.operators.bars import price_bars, sliding_bars, estimate_window_tasks
from tapeline.operators.joins import join_lookup
from tapeline.operators.slices import (
    SLICE_KEY,
    RunningAggregate,
    Slices,
    WindowFrame,
    with_running_aggregates,
)
from tapeline.operators.ticks import deduplicate_ticks, positive_ticks
from tapeline.storage import materialize

TICKS_PER_TASK_SETTING = "spark.tapeline.ticksPerTask"

# A tick uses about 1 KB of memory while it is deduplicated and sorted with its expiry event.
_DEFAULT_TICKS_PER_TASK = 100_000

# One block per stretch is shuffled twice. Longer stretches would be skewed more often.
_BLOCKS_PER_STRETCH = 12

# Number of hash buckets used to detect skewed (symbol, minute) keys.
_MINUTE_BUCKETS = 256

# Prevents floating-point error from flipping a comparison that is exactly at its threshold.
_TOLERANCE = 1e-6

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def find_band_breaches(
    ticks: DataFrame, minutes: int = 5, num_stddevs: float = 2.0, min_prices: int = 5
) -> DataFrame:
    """Return ticks more than `num_stddevs` standard deviations from their moving average.

    The average covers the `minutes` complete minutes before the tick's own. A single shuffle by
    symbol and minute serves both the aggregation and the join to the bands. Minutes too large for
    one task bypass that shuffle so that adaptive query execution can split them.
    """
    mean_name = f"ma_{minutes}min"
    stddev_name = f"volatility_{minutes}min"
    minute = floor_time("event_time", MINUTE)
    # Spark would push one of these filters down to each side of the join. Applying both to both
    # sides lets them share a single scan and deduplication.
    valid_ticks = positive_ticks(ticks).filter(
        col("event_time").isNotNull() & minute.isNotNull()
    )
    deduped = deduplicate_ticks(valid_ticks)
    pane_count, is_skewed = _estimate_minute_load(valid_ticks, minute)
    num_tasks = estimate_window_tasks(ticks.sparkSession, pane_count, minutes)
    unskewed = _repartition_by_minute(deduped.filter(~is_skewed), minute, num_tasks)
    skewed = deduped.filter(is_skewed)
    # Breaking ties by id makes the bars read the same columns as the join, so the shuffle is reused.
    panes = price_bars(unskewed, MINUTE).union(price_bars(skewed, MINUTE))
    bands = (
        sliding_bars(panes, minutes * MINUTE, MINUTE, num_tasks, in_ranges=False)
        .filter(
            (col("tick_count") >= min_prices) & (col("high_price") > col("low_price"))
        )
        .select(
            "symbol",
            shift_time("bar_start", minutes * MINUTE).alias("minute"),
            col("avg_price").alias(mean_name),
            col("price_stddev").alias(stddev_name),
        )
    )
    z_score = try_divide(col("price") - col(mean_name), col(stddev_name))

    def join_bands(df: DataFrame) -> DataFrame:
        return df.withColumn("minute", minute).join(bands, ["symbol", "minute"])

    return (
        join_bands(unskewed)
        .union(join_bands(skewed))
        .select(*deduped.columns, mean_name, stddev_name, z_score.alias("z_score"))
        .filter(F.abs("z_score") > num_stddevs + _TOLERANCE)
    )


def compute_trailing_stats(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """For each tick, compute its symbol's count, mean, high and low over the trailing `minutes`.

    A sliding frame would rescan the whole window for every tick. Instead, time is split into
    window-sized blocks, so each window is a prefix of its own block plus a suffix of the previous
    one. Each tick emits an expiry event (`echo`) in the next block, at the last timestamp whose
    window contains the tick. Two running aggregates then suffice: one over the ticks up to a
    timestamp, and one over the expiry events from that timestamp onward.

    Ticks are shuffled once, by lane: a (symbol, stretch) key, where a stretch is a run of
    consecutive blocks. Ticks are deduplicated and expiry events added only after that shuffle.
    Skewed lanes are split into slices.
    """
    seconds = minutes * MINUTE
    slices = Slices.measure(
        _with_expiry_events(ticks, seconds), "at", "tick_id", key="lane"
    )
    num_tasks = _compute_task_count(ticks.sparkSession, tick_count=slices.total // 2)
    lanes = _assign_lanes(positive_ticks(ticks), seconds)
    unskewed = lanes.filter(~slices.is_cut).repartition(num_tasks, "symbol", "stretch")
    unskewed_stats = _compute_trailing_stats_by_lane(
        unskewed, Slices("at", "tick_id", key="lane"), minutes
    )
    return unskewed_stats.union(
        _compute_trailing_stats_by_lane(lanes.filter(slices.is_cut), slices, minutes)
    )


def compute_time_weighted_prices(
    ticks: DataFrame, max_age_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and hour.

    A price is valid until the symbol's next tick, for at most `max_age_seconds`.
    """
    valid_ticks = positive_ticks(ticks)
    prices = valid_ticks.groupBy("symbol", "event_time").agg(
        max_by("price", "tick_id").alias("price")
    )
    next_time = RunningAggregate(F.min, col("event_time"), WindowFrame.AFTER)
    slices = Slices.measure(ticks, "event_time", key="symbol")
    intervals = with_running_aggregates(
        prices, ["symbol"], slices, source=valid_ticks, next_time=next_time
    ).withColumn("until", least("next_time", shift_time("event_time", max_age_seconds)))
    hours = sequence(period_number("event_time", HOUR), period_number("until", HOUR))
    duration_micros = micros_between(
        greatest("event_time", "hour_start"),
        least("until", shift_time("hour_start", HOUR)),
    )
    return (
        intervals.withColumn("hour", explode(hours))
        .withColumn("hour_start", timestamp_seconds(col("hour") * HOUR))
        .filter(duration_micros > 0)
        .groupBy("symbol", "hour_start")
        .agg(
            F.sum(duration_micros).alias("covered_micros"),
            (F.sum(col("price") * duration_micros) / F.sum(duration_micros)).alias(
                "twap"
            ),
        )
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and when the price first recovered to the peak."""
    slices = Slices.measure(ticks, "event_time", "tick_id")
    prices = positive_ticks(ticks).select("symbol", "event_time", "tick_id", "price")
    troughs = materialize(_find_troughs(slices.assign(prices), slices))
    price = col("price")
    peak = col("peak_price")
    time = col("event_time")
    is_recovery = (struct(time, "tick_id") > col("trough")) & (col("drawdown_pct") > 0)
    return (
        join_lookup(prices, troughs, ["symbol"], "inner", spread_by="tick_id")
        .filter(price >= peak)
        .groupBy(troughs.columns)
        .agg(
            F.min(time).alias("peak_time"),
            F.min(when(is_recovery, time)).alias("recovery_time"),
        )
        .select(
            "symbol",
            "drawdown_pct",
            "peak_price",
            "peak_time",
            "trough_price",
            col("trough.event_time").alias("trough_time"),
            "recovery_time",
        )
    )


def compute_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate 5%, 50% and 95% quantiles of positive prices per symbol and date."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantile_values = percentile_approx(
        "price", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        positive_ticks(ticks)
        .groupBy("symbol", utc_date("event_time").alias("trade_date"))
        .agg(
            F.count("*").alias("tick_count"),
            *(quantile_values[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def _estimate_minute_load(ticks: DataFrame, minute: Column) -> tuple[int, Column]:
    """Return the estimated number of minute bars and a predicate for ticks in skewed minutes.

    A (symbol, minute) key is skewed if it has more than one task's share of the ticks. The
    predicate also matches the other keys in the same hash bucket.
    """
    spark = ticks.sparkSession
    key = xxhash64("symbol", minute)
    bucket = pmod(key, lit(_MINUTE_BUCKETS))
    bucket_stats = (
        ticks.groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("ticks"), approx_count_distinct(key).alias("bars"))
        .collect()
    )
    total = sum(row.ticks for row in bucket_stats)
    num_tasks = min(_compute_task_count(spark, total), _get_shuffle_partitions(spark))
    skewed_buckets = [
        row.bucket
        for row in bucket_stats
        if row.ticks > total / _MINUTE_BUCKETS + total / num_tasks
    ]
    return sum(row.bars for row in bucket_stats), bucket.isin(skewed_buckets)


def _repartition_by_minute(
    ticks: DataFrame, minute: Column, num_tasks: int
) -> DataFrame:
    """Repartition by symbol and minute. Spark picks the task count unless the bars need more."""
    spark = ticks.sparkSession
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return ticks.repartition("symbol", minute)
    return ticks.repartition(
        max(num_tasks, _get_shuffle_partitions(spark)), "symbol", minute
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _compute_task_count(spark: SparkSession, tick_count: int) -> int:
    """Derive the task count from `spark.tapeline.ticksPerTask`; Spark would use shuffle bytes."""
    ticks_per_task = int(
        spark.conf.get(TICKS_PER_TASK_SETTING, str(_DEFAULT_TICKS_PER_TASK))
    )
    return max(
        math.ceil(tick_count / ticks_per_task), spark.sparkContext.defaultParallelism
    )


def _compute_trailing_stats_by_lane(
    lanes: DataFrame, slices: Slices, minutes: int
) -> DataFrame:
    """Compute trailing statistics on the output of `_assign_lanes`.

    A tick or expiry event counts only in the stretch that contains it.
    """
    events = _with_expiry_events(
        deduplicate_ticks(lanes, ["stretch"]), minutes * MINUTE
    )
    stretch_events = events.filter(_stretch_index(col("block")) == col("stretch"))
    is_expiry, aggregates = col("echo"), {}
    for prefix, frame, included in (
        ("new", WindowFrame.UP_TO, ~is_expiry),
        ("old", WindowFrame.FROM, is_expiry),
    ):
        price = when(included, col("price"))
        aggregates[f"{prefix}_count"] = RunningAggregate(
            F.sum, included.cast("long"), frame
        )
        aggregates[f"{prefix}_sum"] = RunningAggregate(
            F.sum, coalesce(price, lit(0.0)), frame
        )
        aggregates[f"{prefix}_high"] = RunningAggregate(F.max, price, frame)
        aggregates[f"{prefix}_low"] = RunningAggregate(F.min, price, frame)
    count = col("new_count") + col("old_count")
    return (
        with_running_aggregates(
            stretch_events, ["block", "symbol", "stretch"], slices, **aggregates
        )
        .filter(~is_expiry)
        .select(
            "tick_id",
            "symbol",
            timestamp_micros("at").alias("event_time"),
            "price",
            count.alias(f"count_{minutes}min"),
            ((col("new_sum") + col("old_sum")) / count).alias(f"ma_{minutes}min"),
            greatest("new_high", "old_high").alias(f"high_{minutes}min"),
            least("new_low", "old_low").alias(f"low_{minutes}min"),
        )
    )


def _assign_lanes(ticks: DataFrame, seconds: int) -> DataFrame:
    """Add `stretch` and `lane`, replicating ticks whose expiry event falls in the next stretch."""
    block = period_number("event_time", seconds)
    stretches = sequence(_stretch_index(block), _stretch_index(block + 1))
    exploded = ticks.withColumn("stretch", explode(stretches))
    return exploded.withColumn("lane", _lane_key(col("stretch")))


def _with_expiry_events(ticks: DataFrame, seconds: int) -> DataFrame:
    expiry_flag = col("echo").cast("long")
    block = period_number("event_time", seconds) + expiry_flag
    return ticks.withColumn("echo", explode(lit([False, True]))).withColumns(
        {
            "block": block,
            "lane": _lane_key(_stretch_index(block)),
            "at": unix_micros("event_time")
            + expiry_flag * (seconds * MICROS_PER_SECOND - 1),
        }
    )


def _stretch_index(block: Column) -> Column:
    return floor(block / _BLOCKS_PER_STRETCH)


def _lane_key(stretch: Column) -> Column:
    return xxhash64("symbol", stretch)


def _find_troughs(sliced_ticks: DataFrame, slices: Slices) -> DataFrame:
    """Find each symbol's first tick at its maximum drawdown. Only candidate slices are sorted."""
    candidate_slices = materialize(_find_trough_candidate_slices(sliced_ticks))
    candidates = join_lookup(
        sliced_ticks, candidate_slices, ["symbol", *SLICE_KEY], "inner", "tick_id"
    ).distinct()
    peak = greatest("earlier_peak", F.max("price").over(slices.within("symbol")))
    drawdowns = (
        candidates.withColumn("peak_price", peak)
        .withColumn("drawdown_pct", pct_below("peak_price", "price"))
        .withColumn("trough", struct("event_time", "tick_id"))
    )
    drawdown = struct(
        "drawdown_pct", "trough", col("price").alias("trough_price"), "peak_price"
    )
    max_drawdown = min_by(drawdown, struct(-col("drawdown_pct"), "trough"))
    return (
        drawdowns.groupBy("symbol")
        .agg(max_drawdown.alias("fall"))
        .select("symbol", "fall.*")
    )


def _find_trough_candidate_slices(sliced_ticks: DataFrame) -> DataFrame:
    """Return the slices that may contain the maximum drawdown, each with its `earlier_peak`.

    A slice's low always follows the peak of earlier slices, and at worst also its own high. This
    gives a lower and an upper bound on its maximum drawdown. A slice is pruned if its upper bound
    is below another slice's lower bound.
    """
    preceding_slices = WindowFrame.BEFORE.over(["symbol"], SLICE_KEY, inclusive=False)
    lower_bound = F.max(pct_below("earlier_peak", "low")).over(
        Window.partitionBy("symbol")
    )
    return (
        sliced_ticks.groupBy("symbol", *SLICE_KEY)
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
        .withColumn("earlier_peak", F.max("high").over(preceding_slices))
        .withColumns({"top": greatest("earlier_peak", "high"), "certain": lower_bound})
        .filter(pct_below("top", "low") + _TOLERANCE >= coalesce("certain", lit(0.0)))
        .select("symbol", *SLICE_KEY, "earlier_peak")
    )
