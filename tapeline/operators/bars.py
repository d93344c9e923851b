"""Price bars: the per-symbol window aggregate that nearly every analysis is built on.

A bar has `symbol`, `bar_start` and the following metrics (Spark prunes any that are unused):

- `row_count`, the number of ticks, and `tick_count`, the number with a non-null price
- `open_price`, `high_price`, `low_price`, `close_price`, `avg_price`, `price_stddev`, `change_pct`
- `avg_feed_change`, the mean of the feed's own `percent_change`
- the sums and variance needed to roll up longer bars without rereading the ticks

Open and close are ordered by event time and then a tie-breaker, never by arrival, so results do not
depend on input partitioning. Ticks are partially aggregated before the shuffle, so high-volume
symbols do not skew it. The output has at most one row per symbol and period regardless of tick
volume, which makes it safe to partition window functions over bars by symbol.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    explode,
    explode_outer,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from tapeline.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    period_number,
    shift_time,
)
from tapeline.functions.prices import pct_change
from tapeline.functions.stream_time import (
    stream_window,
    to_event_time,
    with_stream_time,
)
from tapeline.operators.ticks import positive_ticks

ARCHIVE_ORDER = ("tick_id",)

WINDOWS_PER_TASK_SETTING = "spark.tapeline.windowsPerTask"

# Each window uses about 700 bytes during the merge.
_DEFAULT_WINDOWS_PER_TASK = 500_000

# Columns that `merge_bars` needs to merge new ticks into a stored bar.
MERGEABLE_METRICS = (
    "row_count",
    "tick_count",
    "price_sum",
    "price_variance",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "feed_change_sum",
    "feed_change_count",
    "first_tick",
    "last_tick",
)


def price_bars(
    ticks: DataFrame,
    seconds: int,
    slide: int | None = None,
    tie_break: Sequence[str] = ARCHIVE_ORDER,
    paired: bool = False,
) -> DataFrame:
    """Aggregate batch or streaming ticks to one bar per symbol and non-empty epoch-aligned window.

    Windows last `seconds` and start every `slide` seconds; omit `slide` for tumbling windows. A
    stream may contain `tick_panes` instead of ticks, if the pane duration divides both values.
    Streaming input is delegated to `windowed_bars`, which documents `paired`.
    """
    slide = slide or seconds
    if ticks.isStreaming or seconds % slide:
        return windowed_bars(ticks, seconds, slide, tie_break, paired=paired)
    if len(tie_break) == 1:
        parts = _partial_tumbling_bars(ticks, slide, tie_break[0])
        if slide != seconds:
            return _sliding_bars_from_partials(parts, seconds, slide)
        panes = _tumbling_bars(parts, slide)
    elif tie_break:
        panes = merge_bars(partial_bars(ticks, slide, slide, tie_break))
    else:
        grouped = ticks.groupBy(
            "symbol", floor_time("event_time", slide).alias("bar_start")
        )
        position = when(col("price").isNotNull(), col("event_time"))
        panes = _with_statistics(grouped.agg(*_tick_aggregates(ticks, position)))
    return panes if slide == seconds else sliding_bars(panes, seconds, slide)


def minute_bars(
    ticks: DataFrame, minutes: int = 1, keys: Sequence[str] = ()
) -> DataFrame:
    """Build tumbling bars from archived ticks that have a symbol and a positive price.

    `keys` lists additional grouping columns.
    """
    parts = _partial_tumbling_bars(
        positive_ticks(ticks), minutes * MINUTE, "tick_id", keys
    )
    return _tumbling_bars(parts, minutes * MINUTE, keys)


def windowed_bars(
    ticks: DataFrame,
    seconds: int,
    slide: int,
    tie_break: Sequence[str] = ARCHIVE_ORDER,
    extra_totals: Sequence[Column] = (),
    paired: bool = False,
) -> DataFrame:
    """Build bars in a single aggregation, as streaming requires, keeping Spark's `window` column.

    For sliding windows over raw ticks without `extra_totals`, `paired` stores two windows per row
    in the shuffle and the state store. Paired bars have no `window` column, are never finalized and
    are emitted in pairs, so they only suit streams whose output is republished in full.
    """
    if "first_tick" in ticks.columns:
        aggs = _merge_aggregates(col("first_tick"), col("last_tick"))
    else:
        position = when(
            col("price").isNotNull(), tick_sort_key("event_time", tie_break)
        )
        ticks = ticks.withColumn("position", position)
        if paired and not extra_totals:
            return _paired_bars(ticks, seconds, slide)
        aggs = _tick_aggregates(ticks, col("position"))
    grouped = with_stream_time(ticks).groupBy("symbol", stream_window(seconds, slide))
    bars = grouped.agg(*aggs, *extra_totals)
    return _with_statistics(bars.withColumn("bar_start", to_event_time("window.start")))


def partial_bars(
    ticks: DataFrame, seconds: int, slide: int, tie_break: Sequence[str]
) -> DataFrame:
    """Build partial bars for `merge_bars` in one hash aggregation over batch or streaming ticks.

    Ordering by a struct of time and several tie-breakers would make Spark sort every tick. Instead,
    all tie-breakers but the last are added to the grouping key, along with the last one's high
    bits. Within a group, the time offset in the window and the remaining low bits fit in one long.
    """
    low_bits = 63 - (seconds * MICROS_PER_SECOND).bit_length()
    low_mask, (*group_cols, id_col) = 2**low_bits - 1, tie_break
    tick_id = col(id_col).cast("long")
    start = unix_micros(to_event_time("window.start"))
    packed = shiftleft(unix_micros("event_time") - start, low_bits)
    position = when(col("price").isNotNull(), packed + tick_id.bitwiseAND(low_mask))
    parts = (
        with_stream_time(ticks)
        .withColumn("window", stream_window(seconds, slide))
        .withColumns({"position": position, "era": shiftright(tick_id, low_bits)})
        .groupBy("symbol", "window", *group_cols, "era")
        .agg(
            *_tick_aggregates(ticks, col("position")),
            F.min("position").alias("first_tick"),
            F.max("position").alias("last_tick"),
            F.max("event_time").alias("event_time"),
        )
    )

    def unpack_position(name: str) -> Column:
        micros = start + shiftright(name, low_bits)
        id_low = col(name).bitwiseAND(low_mask)
        sort_key = struct(
            micros.alias("micros"), *group_cols, "era", id_low.alias("low_bits")
        )
        return when(col(name).isNotNull(), sort_key)

    boundaries = {name: unpack_position(name) for name in ("first_tick", "last_tick")}
    bar_start = to_event_time("window.start").alias("bar_start")
    return parts.withColumns(boundaries).select(
        "symbol", bar_start, *MERGEABLE_METRICS, "event_time"
    )


def tick_panes(ticks: DataFrame, seconds: int, tie_break: Sequence[str]) -> DataFrame:
    """Pre-aggregate a batch of ticks into panes for downstream streaming bar queries.

    A pane carries its latest tick's event time, so it advances the watermark as its ticks would.
    """
    return partial_bars(ticks, seconds, seconds, tie_break).drop("bar_start")


def sliding_bars(
    panes: DataFrame,
    seconds: int,
    pane_seconds: int,
    num_partitions: int | None = None,
    in_ranges: bool = True,
) -> DataFrame:
    """Merge tumbling bars of `pane_seconds` into bars of `seconds` that slide by one pane.

    Panes are shuffled before being exploded into their windows, to avoid shuffling the copies.
    Spark sizes partitions by shuffle size and cannot anticipate this fan-out, so unless
    `num_partitions` is given, the panes are counted eagerly to estimate it.

    Range partitioning by day and symbol spreads a symbol's long history across tasks and writes
    about one file per task to a date-partitioned table. A pane whose windows start on two days is
    replicated to both. Spark computes the panes twice in order to sample the range bounds. Set
    `in_ranges` to False to use hash partitioning instead.
    """
    overlap = seconds // pane_seconds
    bucket_seconds = max(DAY, seconds)
    earliest = shift_time("bar_start", pane_seconds - seconds)
    buckets = sequence(
        period_number(earliest, bucket_seconds),
        period_number("bar_start", bucket_seconds),
    )
    start = shift_time("bar_start", -col("step") * pane_seconds)
    exploded = panes.withColumn("stretch", explode_outer(buckets))
    if not panes.isStreaming:
        num_partitions = num_partitions or estimate_window_tasks(
            panes.sparkSession, panes.count(), overlap
        )
        repartition = exploded.repartitionByRange if in_ranges else exploded.repartition
        exploded = repartition(num_partitions, "stretch", "symbol")
    exploded = exploded.withColumn("step", explode(sequence(lit(0), lit(overlap - 1))))
    in_bucket = exploded.filter(
        period_number(start, bucket_seconds).eqNullSafe(col("stretch"))
    )
    return roll_up(in_bucket, start, keys=["stretch"]).drop("stretch")


def multi_resolution_bars(bars: DataFrame, resolutions: Sequence[int]) -> DataFrame:
    """Roll up bars to each `bar_seconds` in `resolutions`, all multiples of the input duration."""
    exploded = bars.withColumn("bar_seconds", explode(lit(list(resolutions))))
    return roll_up(
        exploded, floor_time("bar_start", col("bar_seconds")), keys=["bar_seconds"]
    )


def roll_up(bars: DataFrame, new_start: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Merge consecutive bars into longer bars that begin at `new_start`."""
    parts = bars.withColumns({"part_start": col("bar_start"), "bar_start": new_start})
    position = when(col("tick_count") > 0, col("part_start"))
    merged = parts.groupBy("symbol", "bar_start", *keys).agg(
        *_merge_aggregates(position, position)
    )
    return _with_statistics(merged)


def merge_bars(parts: DataFrame, *extra_totals: Column) -> DataFrame:
    """Merge bars of the same symbol and period that were built from different ticks."""
    merged = parts.groupBy("bar_start", "symbol").agg(
        *_merge_aggregates(col("first_tick"), col("last_tick")),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        *extra_totals,
    )
    return _with_statistics(merged)


def tick_sort_key(time_col: str, tie_break: Sequence[str] = ARCHIVE_ORDER) -> Column:
    """Return a tick sort key, numeric where possible because a struct forces a sort aggregate."""
    if len(tie_break) == 1:
        micros = unix_micros(time_col).cast("decimal(19,0)")
        return micros * lit(Decimal(2**64)) + col(tie_break[0])
    return struct(time_col, *tie_break) if tie_break else col(time_col)


def estimate_window_tasks(spark: SparkSession, pane_count: int, overlap: int) -> int:
    """Estimate the task count for `spark.tapeline.windowsPerTask`, assuming no shared windows."""
    limit = int(
        spark.conf.get(WINDOWS_PER_TASK_SETTING, str(_DEFAULT_WINDOWS_PER_TASK))
    )
    return max(
        math.ceil(pane_count * overlap / limit), spark.sparkContext.defaultParallelism
    )


def _sliding_bars_from_partials(
    parts: DataFrame, seconds: int, pane_seconds: int
) -> DataFrame:
    """Build `sliding_bars` from the output of `_partial_tumbling_bars`.

    By default, Spark starts merging partial bars in the tasks that aggregate them, so those tasks
    hold every pane twice. When the windows need more than one task per core, the partial bars are
    therefore repartitioned to that task count first. This replaces Spark's own shuffle.
    """
    num_partitions = estimate_window_tasks(
        parts.sparkSession, parts.count(), seconds // pane_seconds
    )
    if num_partitions > parts.sparkSession.sparkContext.defaultParallelism:
        parts = parts.repartition(num_partitions, "bar_start", "symbol")
    return sliding_bars(
        _tumbling_bars(parts, pane_seconds), seconds, pane_seconds, num_partitions
    )


def _paired_bars(ticks: DataFrame, seconds: int, slide: int) -> DataFrame:
    """Build sliding bars from ticks with a `position`, aggregating two adjacent windows per row."""

    def build_aggregates(condition: Column) -> list[Column]:
        base_aggs = _tick_aggregates(ticks, col("position"), condition)
        _, count, total, variance, open_price, high, low, *others = base_aggs
        unpriced = F.count(when(condition & col("price").isNull(), 1)).alias(
            "unpriced_count"
        )
        # Rows compress better with a mostly zero count and with similar values in adjacent columns.
        return [unpriced, count, variance, total, high, low, open_price, *others]

    time = col("stream_time")
    start = col("window.start")
    earlier_aggs = build_aggregates(time < shift_time(start, seconds))
    later_aggs = build_aggregates(time >= shift_time(start, slide))
    pairs = (
        with_stream_time(ticks)
        .withColumn("window", stream_window(seconds + slide, 2 * slide))
        .groupBy("symbol", start)
        .agg(*earlier_aggs, *later_aggs)
    )
    names = pairs.columns[-len(later_aggs) :]
    is_later = col("offset") > 0
    metrics = {
        name: when(is_later, col(f"later_{name}")).otherwise(col(name))
        for name in names
    }
    bars = (
        pairs.toDF("symbol", "pair_start", *names, *(f"later_{name}" for name in names))
        .withColumn("offset", explode(lit([0, slide])))
        .withColumns(metrics)
        .withColumn("bar_start", shift_time(to_event_time("pair_start"), col("offset")))
        .withColumn("row_count", col("tick_count") + col("unpriced_count"))
        .filter(col("row_count") > 0)
        .select("symbol", "row_count", *names, "bar_start")
    )
    return _with_statistics(bars.drop("unpriced_count"))


def _partial_tumbling_bars(
    ticks: DataFrame, seconds: int, id_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate batch ticks into partial tumbling bars without sorting.

    Ordering by a struct of time and id would make Spark sort every tick, and a wide decimal is as
    slow. Instead, the time offset in the bar and the id's low bits are packed into one long, which
    a hash aggregate can compare. The id's high bits (`era`) are added to the grouping key. Partial
    bars are later merged by time and `era`, so the ordering is exact for any 64-bit id.
    """
    bar_micros = seconds * MICROS_PER_SECOND
    low_bits = _low_bits(seconds)
    tick_id = col(id_col).cast("long")
    elapsed = pmod(unix_micros("event_time"), lit(bar_micros))
    packed = shiftleft(elapsed, low_bits) + tick_id.bitwiseAND(2**low_bits - 1)
    position = when(col("price").isNotNull(), packed)
    return ticks.groupBy(
        "symbol",
        floor_time("event_time", seconds).alias("bar_start"),
        shiftright(tick_id, low_bits).alias("era"),
        *keys,
    ).agg(
        *_tick_aggregates(ticks, position),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
    )


def _tumbling_bars(
    parts: DataFrame, seconds: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge the output of `_partial_tumbling_bars` into complete tumbling bars."""
    bar_micros = seconds * MICROS_PER_SECOND
    low_bits = _low_bits(seconds)
    num_eras = 2 ** (64 - low_bits)
    key_type = "long" if bar_micros * num_eras < 2**63 else "decimal(19,0)"
    first_key, last_key = (
        shiftright(name, low_bits).cast(key_type) * num_eras + col("era")
        for name in ("first", "last")
    )
    bars = parts.groupBy("bar_start", "symbol", *keys).agg(
        *_merge_aggregates(first_key, last_key),
        _boundary_tick_position(F.min(first_key), min_by("first", first_key)).alias(
            "first_tick"
        ),
        _boundary_tick_position(F.max(last_key), max_by("last", last_key)).alias(
            "last_tick"
        ),
    )
    return _with_statistics(bars)


def _low_bits(seconds: int) -> int:
    """Return how many id bits fit in a long alongside the time offset in a bar of `seconds`."""
    return 63 - (seconds * MICROS_PER_SECOND).bit_length()


def _boundary_tick_position(time_and_era: Column, within_era: Column) -> Column:
    """Return the position of a bar's first or last priced tick, or null if it has none."""
    position = struct(
        time_and_era.alias("time_and_era"), within_era.alias("within_era")
    )
    return when(time_and_era.isNotNull(), position)


def _tick_aggregates(
    ticks: DataFrame, position: Column, condition: Column | None = None
) -> list[Column]:
    """Return the aggregate expressions for a bar's ticks, optionally filtered by `condition`."""
    has_feed_change = "percent_change" in ticks.columns
    feed_change = col("percent_change") if has_feed_change else lit(None).cast("double")
    row, price, position, feed_change = (
        value if condition is None else when(condition, value)
        for value in (lit(1), col("price"), position, feed_change)
    )
    return [
        F.count(row).alias("row_count"),
        F.count(price).alias("tick_count"),
        F.sum(price).alias("price_sum"),
        var_pop(price).alias("price_variance"),
        min_by(price, position).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        max_by(price, position).alias("close_price"),
        F.sum(feed_change).alias("feed_change_sum"),
        F.count(feed_change).alias("feed_change_count"),
    ]


def _merge_aggregates(first_key: Column, last_key: Column) -> list[Column]:
    sum_cols = (
        "row_count",
        "tick_count",
        "price_sum",
        "feed_change_sum",
        "feed_change_count",
    )
    return [
        *(F.sum(name).alias(name) for name in sum_cols),
        pooled_variance().alias("price_variance"),
        min_by("open_price", first_key).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", last_key).alias("close_price"),
    ]


def pooled_variance() -> Column:
    """Return the overall price variance of partial bars: within-group plus between-group variance.

    The between-group term, the sum of n * (mean - overall mean)^2, is expressed with covariances.
    Spark accumulates those around running means, which avoids the catastrophic cancellation of
    subtracting sums of squares when prices are large and their changes small.
    """
    count = col("tick_count")
    total = col("price_sum")
    mean = try_divide(total, count)
    overall_mean = try_divide(F.sum(total), F.sum(count))
    within = F.sum(col("price_variance") * count)
    between = F.count(total) * (
        covar_pop(total, mean) - overall_mean * covar_pop(count, mean)
    )
    return try_divide(within + greatest(between, lit(0.0)), F.sum(count))


def _with_statistics(bars: DataFrame) -> DataFrame:
    count = col("tick_count")
    is_flat = col("high_price") == col("low_price")
    variance = when(is_flat, 0.0).otherwise(col("price_variance"))
    return bars.withColumns(
        {
            "avg_price": try_divide("price_sum", count),
            "price_stddev": sqrt(try_divide(variance * count, count - 1)),
            "change_pct": pct_change("open_price", "close_price"),
            "avg_feed_change": try_divide("feed_change_sum", "feed_change_count"),
        }
    )
