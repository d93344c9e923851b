"""Jobs that fit models to bars from the tick archive and return the model output."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.clock import to_ntz_timestamps
from tapeline.models import (
    anomalies,
    clusters,
    forecasts,
    market_factor,
    neighbours,
    regimes,
)
from tapeline.operators.bars import minute_bars
from tapeline.sources.tables import read_table


def spike_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability that a symbol spikes within five minutes and score the last day."""
    return to_ntz_timestamps(
        forecasts.spike_risk(_load_minute_bars(spark, data_dir, minutes=1))
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of a symbol's next-minute price range and forecast the last day."""
    return to_ntz_timestamps(
        forecasts.range_forecast(_load_minute_bars(spark, data_dir, minutes=1))
    )


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline per symbol and compute anomaly scores for the last day's one-minute bars."""
    return to_ntz_timestamps(
        anomalies.anomaly_scores(_load_minute_bars(spark, data_dir, minutes=1))
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit low- and high-volatility regimes per symbol and assign each minute the likelier one."""
    return to_ntz_timestamps(
        regimes.volatility_regimes(_load_minute_bars(spark, data_dir, minutes=1))
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by activity and volatility, for per-cluster thresholds."""
    return clusters.symbol_clusters(_load_minute_bars(spark, data_dir, minutes=5))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of five-minute returns."""
    return market_factor.factor_loadings(_load_minute_bars(spark, data_dir, minutes=5))


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by 15-minute returns."""
    return neighbours.similar_symbols(_load_minute_bars(spark, data_dir, minutes=15))


def _load_minute_bars(spark: SparkSession, data_dir: str, minutes: int) -> DataFrame:
    return minute_bars(read_table(spark, data_dir, "ticks"), minutes)
