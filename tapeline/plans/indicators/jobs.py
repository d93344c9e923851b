"""Jobs that compute trend and risk indicators from the tick archive."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.clock import to_ntz_timestamps
from tapeline.operators import series, tick_stats
from tapeline.operators.backtests import crossover_trades
from tapeline.operators.bars import minute_bars
from tapeline.sources.tables import read_table


def ma_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes where a symbol's 5-minute and 15-minute moving averages cross."""
    bars = minute_bars(read_table(spark, data_dir, "ticks"))
    return to_ntz_timestamps(series.find_crossover_signals(bars))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each moving average crossover trade, with compounded returns versus buy-and-hold."""
    return to_ntz_timestamps(
        crossover_trades(minute_bars(read_table(spark, data_dir, "ticks")))
    )


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs of minute closes, the MACD and its signal line."""
    return to_ntz_timestamps(
        series.macd(minute_bars(read_table(spark, data_dir, "ticks")))
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized and downside volatility per symbol from minute-to-minute returns."""
    return series.compute_realized_volatility(
        minute_bars(read_table(spark, data_dir, "ticks"))
    )


def volatility_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks over two standard deviations from their symbol's last completed moving average."""
    return to_ntz_timestamps(
        tick_stats.find_band_breaches(read_table(spark, data_dir, "ticks"))
    )


def trailing_tick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its trailing five-minute count, mean, high and low."""
    return to_ntz_timestamps(
        tick_stats.compute_trailing_stats(read_table(spark, data_dir, "ticks"))
    )


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price, so that bursts of ticks do not dominate."""
    return to_ntz_timestamps(
        tick_stats.compute_time_weighted_prices(read_table(spark, data_dir, "ticks"))
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery time."""
    return to_ntz_timestamps(
        tick_stats.compute_max_drawdowns(read_table(spark, data_dir, "ticks"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily 5%, 50% and 95% price quantiles, which are robust to outliers."""
    return tick_stats.compute_price_quantiles(read_table(spark, data_dir, "ticks"))
