"""Quote provider polling metrics: response outcomes and rate limit compliance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    try_divide,
)

from tapeline.functions.clock import HOUR, MINUTE, floor_time
from tapeline.operators.quotes import TOO_MANY_REQUESTS, classify_responses

# Provider rate limit; each call fetches one symbol.
MAX_CALLS_PER_MINUTE = 60


def summarize_poll_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses and distinct symbols per provider, hour and outcome.

    `reply_share` is the outcome's fraction of the provider's responses in that hour.
    """
    outcome_counts = (
        classify_responses(responses)
        .groupBy(
            "provider", floor_time("fetched_at", HOUR).alias("hour_start"), "outcome"
        )
        .agg(
            count("*").alias("reply_count"),
            count_distinct("symbol").alias("symbol_count"),
        )
    )
    hourly_total = F.sum("reply_count").over(
        Window.partitionBy("provider", "hour_start")
    )
    return outcome_counts.withColumn("reply_share", col("reply_count") / hourly_total)


def compute_call_rates(
    responses: DataFrame, rate_limit: int = MAX_CALLS_PER_MINUTE
) -> DataFrame:
    """Count total calls, calls over `rate_limit` and HTTP 429 responses per provider and minute."""
    call_count = count("*")
    return responses.groupBy(
        "provider", floor_time("fetched_at", MINUTE).alias("minute_start")
    ).agg(
        call_count.alias("call_count"),
        greatest(call_count - rate_limit, lit(0)).alias("calls_over_budget"),
        count_if(col("http_status") == TOO_MANY_REQUESTS).alias("rate_limited_count"),
    )


def compute_poll_cycles(
    watchlists: DataFrame, rate_limit: int = MAX_CALLS_PER_MINUTE
) -> DataFrame:
    """Compute each watchlist's requested poll interval and the one achievable under `rate_limit`.

    A poll cycle makes one call per distinct symbol. The requested interval is the minimum across
    the watchlist's entries.
    """
    symbol_count = col("symbol_count")
    requested_seconds = col("wanted_seconds")
    min_cycle_seconds = symbol_count * MINUTE / rate_limit
    return (
        watchlists.groupBy("watchlist_id")
        .agg(
            count_distinct("symbol").alias("symbol_count"),
            F.min("interval_seconds").alias("wanted_seconds"),
        )
        .withColumns(
            {
                "wanted_calls_per_minute": try_divide(
                    symbol_count * MINUTE, requested_seconds
                ),
                "cycle_seconds": greatest(min_cycle_seconds, requested_seconds),
                "fits_budget": min_cycle_seconds <= requested_seconds,
            }
        )
    )
