"""Jobs that compare five-minute returns across symbols."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.clock import MINUTE, to_ntz_timestamps
from tapeline.functions.stream_time import apply_watermark
from tapeline.operators import market, watchlists
from tapeline.operators.bars import price_bars
from tapeline.operators.ticks import positive_ticks, filter_priced_ticks
from tapeline.sources.tables import read_table, stream_table
from tapeline.storage import resolve_job_folder
from tapeline.streaming.runners import run_closed_windows

BAR_SECONDS = 5 * MINUTE


def top_gainers_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers in each five-minute window."""
    bars = price_bars(
        filter_priced_ticks(read_table(spark, data_dir, "ticks")), BAR_SECONDS
    )
    return to_ntz_timestamps(market.gainers_and_losers(bars))


def stream_gainers_losers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the top five gainers and losers per five-minute window, with a two-minute watermark.

    A window closes for all symbols in the same micro-batch, so it can be ranked within that batch.
    """
    folder = resolve_job_folder(spark, output_dir)
    ticks = apply_watermark(
        filter_priced_ticks(stream_table(spark, data_dir, "ticks")), 2 * MINUTE
    )
    bars = price_bars(ticks, BAR_SECONDS).select(
        "symbol", "bar_start", "open_price", "close_price", "change_pct"
    )
    ranked = run_closed_windows(
        "gainers_losers", bars, folder, market.gainers_and_losers
    )
    return to_ntz_timestamps(ranked)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers and decliners per five-minute window, with the day's advance-decline line."""
    return to_ntz_timestamps(market.market_breadth(_load_price_bars(spark, data_dir)))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the rest of the market from five-minute returns."""
    return market.market_betas(_load_price_bars(spark, data_dir))


def industry_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal- and cap-weighted five-minute industry returns using point-in-time profiles."""
    profiles = read_table(spark, data_dir, "company_profiles")
    return to_ntz_timestamps(
        market.industry_moves(_load_price_bars(spark, data_dir), BAR_SECONDS, profiles)
    )


def watchlist_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return and best and worst symbols per watchlist and five-minute window."""
    watchlist_entries = read_table(spark, data_dir, "watchlists")
    return to_ntz_timestamps(
        watchlists.compute_watchlist_movers(
            _load_price_bars(spark, data_dir), watchlist_entries
        )
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations between symbols that share a watchlist."""
    watchlist_entries = read_table(spark, data_dir, "watchlists")
    return watchlists.compute_watchlist_correlations(
        _load_price_bars(spark, data_dir), BAR_SECONDS, watchlist_entries
    )


def _load_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_bars(positive_ticks(read_table(spark, data_dir, "ticks")), BAR_SECONDS)
