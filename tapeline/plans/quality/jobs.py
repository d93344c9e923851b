"""Jobs that audit quote polling, topic messages, tick delivery and prices."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.clock import to_ntz_timestamps
from tapeline.operators import (
    feed_health,
    message_audits,
    polling,
    price_checks,
    quotes,
)
from tapeline.sources.tables import read_table, stream_table
from tapeline.storage import resolve_job_folder
from tapeline.streaming.runners import run_to_snapshot, run_to_files
from tapeline.streaming.tick_streams import reconcile_sources


def quote_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, rate-limited, failed and empty responses per quote provider and hour."""
    return to_ntz_timestamps(
        polling.summarize_poll_outcomes(read_table(spark, data_dir, "quote_responses"))
    )


def poll_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and throttled calls per provider and minute against the 60-call rate limit."""
    return to_ntz_timestamps(
        polling.compute_call_rates(read_table(spark, data_dir, "quote_responses"))
    )


def poll_cycle_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each watchlist's requested and achievable poll intervals at 60 calls per minute."""
    return polling.compute_poll_cycles(read_table(spark, data_dir, "watchlists"))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and offset gaps that a consumer would silently skip."""
    return feed_health.partition_audit(read_table(spark, data_dir, "tick_records"))


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: list the topic's JSON fields and types and flag unexpected ones."""
    return to_ntz_timestamps(
        message_audits.field_audit(read_table(spark, data_dir, "tick_records"))
    )


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or incorrect message keys per symbol, which break partitioning and order."""
    return message_audits.key_audit(read_table(spark, data_dir, "tick_records"))


def message_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamps per source that are missing, malformed or ahead of broker time."""
    return message_audits.time_audit(read_table(spark, data_dir, "tick_records"))


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late ticks per feed for each candidate watermark delay."""
    return feed_health.lateness_report(read_table(spark, data_dir, "ticks"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist symbols with no ticks for more than two poll cycles or for an entire day."""
    ticks = read_table(spark, data_dir, "ticks")
    return feed_health.feed_gaps(ticks, read_table(spark, data_dir, "watchlists"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least five minutes in which a symbol's quoted price did not change."""
    return to_ntz_timestamps(
        price_checks.find_stale_price_runs(read_table(spark, data_dir, "ticks"))
    )


def quote_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticks whose price is inconsistent with their daily statistics, per feed and rule."""
    return price_checks.build_consistency_report(read_table(spark, data_dir, "ticks"))


def bad_print_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare neighbouring ticks to find isolated outliers that would cause false spike alerts."""
    return to_ntz_timestamps(
        price_checks.find_price_outliers(read_table(spark, data_dir, "ticks"))
    )


def quote_tick_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each polled quote to its symbol's latest tick within the preceding minute."""
    polled_quotes = quotes.extract_quote_prices(
        read_table(spark, data_dir, "quote_responses")
    )
    ticks = read_table(spark, data_dir, "ticks")
    return to_ntz_timestamps(
        price_checks.compute_quote_divergence(polled_quotes, ticks)
    )


def stream_quote_tick_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the polled quote and tick streams for each one-minute window closed in both."""
    polled_quotes = quotes.extract_quote_prices(
        stream_table(spark, data_dir, "quote_responses")
    )
    matches = reconcile_sources(stream_table(spark, data_dir, "ticks"), polled_quotes)
    return run_to_files(
        "source_matches",
        to_ntz_timestamps(matches),
        resolve_job_folder(spark, output_dir),
    )


def stream_lag_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream approximate delivery latency percentiles per feed and hour to the `feed_lag` view."""
    lag_percentiles = feed_health.lag_percentiles(
        stream_table(spark, data_dir, "ticks")
    )
    return to_ntz_timestamps(
        run_to_snapshot(
            "feed_lag", lag_percentiles, resolve_job_folder(spark, output_dir)
        )
    )
