"""Limit the size of the metrics table by rolling up windows from earlier dates into hourly rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    sqrt,
    try_divide,
    unix_micros,
    when,
)

from tapeline.functions.clock import (
    DAY,
    HOUR,
    timestamp_literal,
    floor_time,
    shift_time,
)
from tapeline.functions.prices import pct_change
from tapeline.operators.bars import pooled_variance
from tapeline.operators.revisions import STORED_METRICS_SCHEMA, get_latest_revisions
from tapeline.operators.windows import METRICS_SECONDS


def apply_retention(stored: DataFrame) -> DataFrame:
    """Keep the latest date's windows (`tier` is `recent`) and roll up earlier ones (`hourly`).

    Only the latest revisions are used. Each tick falls in three sliding windows, so the rollup
    uses only the non-overlapping 30-second windows aligned to a whole or half minute.
    """
    latest_date = unix_micros(floor_time(F.max("window_start"), DAY))
    is_recent = col("window_start") >= timestamp_literal(
        stored.agg(latest_date).first()[0]
    )
    is_tumbling = (
        col("window_start") == floor_time("window_start", METRICS_SECONDS)
    ) & (col("window_end") == shift_time("window_start", METRICS_SECONDS))
    recent = get_latest_revisions(stored.filter(is_recent))
    hourly = _roll_up_hourly(
        get_latest_revisions(stored.filter(~is_recent & is_tumbling))
    )
    return recent.select(
        lit("recent").alias("tier"), *STORED_METRICS_SCHEMA.names
    ).union(hourly.select(lit("hourly"), *STORED_METRICS_SCHEMA.names))


def _roll_up_hourly(windows: DataFrame) -> DataFrame:
    weight = when(
        col("avg_price").isNotNull() & (col("tick_count") > 0), col("tick_count")
    )
    window_stats = windows.withColumns(
        {
            "part_start": col("window_start"),
            "all_ticks": col("tick_count"),
            "tick_count": weight,
            "price_sum": col("avg_price") * weight,
            "price_variance": coalesce("price_stddev", lit(0.0)) ** 2
            * (weight - 1)
            / weight,
        }
    )
    total_weight = F.sum("tick_count")
    open_order, close_order = (
        when(col(name).isNotNull(), col("part_start"))
        for name in ("period_open", "period_close")
    )
    hourly = window_stats.groupBy(
        "symbol", floor_time("part_start", HOUR).alias("window_start")
    ).agg(
        (F.sum("price_sum") / total_weight).alias("avg_price"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("all_ticks").alias("tick_count"),
        sqrt(try_divide(pooled_variance() * total_weight, total_weight - 1)).alias(
            "price_stddev"
        ),
        min_by("period_open", open_order).alias("period_open"),
        max_by("period_close", close_order).alias("period_close"),
    )
    return hourly.withColumns(
        {
            "window_end": shift_time("window_start", HOUR),
            "period_change_pct": pct_change("period_open", "period_close"),
        }
    )
