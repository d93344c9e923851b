"""Feed delivery audits: missing offsets, late ticks and per-symbol gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    percentile_approx,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tapeline.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    utc_date,
)
from tapeline.operators.joins import join_lookup
from tapeline.operators.slices import (
    SLICE_KEY,
    RunningAggregate,
    Slices,
    WindowFrame,
    with_running_aggregates,
)
from tapeline.operators.ticks import filter_priced_ticks
from tapeline.operators.watchlists import get_watched_symbols
from tapeline.storage import materialize

# Lag percentiles have a relative rank error of at most 1 / _LAG_ACCURACY.
_LAG_ACCURACY = 5000


def partition_audit(records: DataFrame) -> DataFrame:
    """Report missing offsets, payload bytes and the hottest key's message count per partition."""
    has_key = col("msg_key").isNotNull()
    load_stats = (
        records.groupBy("partition_id", "msg_key")
        .agg(
            count("*").alias("messages"),
            F.sum(octet_length("msg_value")).alias("bytes"),
        )
        .groupBy("partition_id")
        .agg(
            F.sum("bytes").alias("value_bytes"),
            F.sum(when(~has_key, col("messages"))).alias("null_keys"),
            F.max(when(has_key, col("messages"))).alias("top_key_count"),
        )
    )
    gap_stats = _compute_gap_stats(
        records, ["partition_id"], Slices.measure(records, "msg_offset"), lit(1)
    )
    offset_stats = gap_stats.select(
        "partition_id",
        col("points").alias("message_count"),
        col("first").alias("first_offset"),
        col("last").alias("last_offset"),
        (col("gap_total") - col("gap_count")).alias("missing_offsets"),
        "gap_count",
        (col("longest_step") - 1).alias("longest_gap"),
    )
    return offset_stats.join(load_stats, "partition_id").fillna(0)


def feed_gaps(
    ticks: DataFrame, watchlists: DataFrame, missed_polls: int = 2
) -> DataFrame:
    """Report gaps longer than `missed_polls` poll intervals per watched symbol and trading date.

    A symbol with no ticks on a date still gets a row.
    """
    watched = materialize(get_watched_symbols(watchlists))
    dated_ticks = ticks.withColumns(
        {"trade_date": utc_date("event_time"), "at": unix_micros("event_time")}
    )
    keys = ["symbol", "trade_date", "interval_seconds"]
    watched_ticks = join_lookup(
        filter_priced_ticks(dated_ticks), watched, ["symbol"], "inner", spread_by="at"
    )
    tick_times = watched_ticks.select(*keys, "at").distinct()
    threshold = col("interval_seconds").cast("long") * missed_polls * MICROS_PER_SECOND
    gap_stats = _compute_gap_stats(
        tick_times, keys, Slices.measure(dated_ticks, "at", key="symbol"), threshold
    )

    trade_days = [
        day
        for (day,) in dated_ticks.select(unix_date("trade_date")).distinct().collect()
    ]
    expected = watched.withColumn("day", explode(lit(trade_days).cast("array<int>")))
    return (
        expected.withColumn("trade_date", date_from_unix_date("day"))
        .join(gap_stats, keys, "left")
        .fillna(0, ["points", "gap_count", "gap_total"])
        .select(
            *keys,
            col("points").alias("instant_count"),
            "gap_count",
            col("gap_total").alias("gap_micros"),
            col("longest_step").alias("longest_pause_micros"),
        )
    )


def lateness_report(
    ticks: DataFrame, delays_seconds: Sequence[int] = (0, 10, 60, 120, 300, 3600)
) -> DataFrame:
    """Count late ticks per feed for each candidate watermark delay.

    A tick's lateness is how far it lags the maximum event time among ticks received before it.
    """
    arrivals = ticks.groupBy("received_at", "event_time", "feed").count()
    # Order ticks with the same `received_at` by event time, so that none makes another late.
    slices = Slices.measure(ticks, "received_at", "event_time")
    max_event_time = RunningAggregate(F.max, col("event_time"), WindowFrame.BEFORE)
    lateness = micros_between("event_time", "newest_before")

    def count_late_ticks(delay: int) -> Column:
        late_count = when(lateness > delay * MICROS_PER_SECOND, col("count")).otherwise(
            0
        )
        return struct(
            lit(delay).alias("delay_seconds"), F.sum(late_count).alias("late_count")
        )

    return (
        with_running_aggregates(
            arrivals, [], slices, source=ticks, newest_before=max_event_time
        )
        .groupBy("feed")
        .agg(
            F.sum("count").alias("tick_count"),
            array(*map(count_late_ticks, delays_seconds)).alias("by_delay"),
        )
        .select("feed", "tick_count", inline("by_delay"))
        .select("feed", "delay_seconds", "tick_count", "late_count")
        .withColumn("late_share", col("late_count") / col("tick_count"))
    )


def lag_percentiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate delivery lag percentiles per feed and arrival hour, in microseconds."""
    lag = micros_between("event_time", "received_at")
    quantiles = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
    percentiles = percentile_approx(lag, list(quantiles.values()), _LAG_ACCURACY)
    return ticks.groupBy(
        "feed", floor_time("received_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("tick_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(lag).alias("max_lag"),
    )


def _compute_gap_stats(
    df: DataFrame, keys: Sequence[str], slices: Slices, threshold: Column
) -> DataFrame:
    """Compute per-key statistics on the deltas between consecutive distinct `slices.axis` values.

    A delta greater than `threshold` is a gap. Deltas are aggregated within each slice first; those
    across slice boundaries are then derived from the per-slice summaries alone.
    """
    points = slices.assign(df).withColumns(
        {
            "first": col(slices.axis),
            "last": col(slices.axis),
            "points": lit(1),
            "gap_count": lit(0),
            "gap_total": lit(0),
            "longest_step": lit(None).cast("long"),
        }
    )
    return _merge_slice_stats(
        _merge_slice_stats(points, [*keys, *SLICE_KEY], threshold), keys, threshold
    )


def _merge_slice_stats(
    partial_stats: DataFrame, keys: Sequence[str], threshold: Column
) -> DataFrame:
    delta = col("first") - F.lag("last").over(
        Window.partitionBy(*keys).orderBy("first")
    )
    gap = when(col("step") > threshold, col("step"))
    return (
        partial_stats.withColumn("step", delta)
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("points").alias("points"),
            (F.sum("gap_count") + count(gap)).alias("gap_count"),
            F.sum(col("gap_total") + coalesce(gap, lit(0))).alias("gap_total"),
            F.max(greatest("longest_step", "step")).alias("longest_step"),
        )
    )
