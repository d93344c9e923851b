"""The five windowed aggregations of a tick feed. Each accepts batch or streaming ticks.

In streaming, `lateness` is the watermark delay in seconds; windows that end before the watermark
are closed and their state is evicted. In batch, no tick is dropped as late.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from tapeline.functions.clock import MINUTE, shift_time
from tapeline.functions.prices import SPIKE_PCT, is_spike
from tapeline.functions.stream_time import apply_watermark
from tapeline.operators.bars import ARCHIVE_ORDER, price_bars, sliding_bars

METRICS_SECONDS = 30
METRICS_SLIDE = 10


def moving_averages(
    ticks: DataFrame,
    minutes: int = 5,
    *,
    lateness: int | None = 2 * MINUTE,
    tie_break: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Compute mean, range, volatility and change per symbol over windows sliding by one minute.

    Metric columns are suffixed with the window length: `ma_5min`, `ma_15min` and so on.
    """
    bars = price_bars(
        apply_watermark(ticks, lateness), minutes * MINUTE, MINUTE, tie_break
    )
    return bars_to_moving_averages(bars, minutes)


def moving_averages_of_bars(minute_bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Compute `moving_averages` from a table of pre-aggregated minute bars."""
    return bars_to_moving_averages(
        sliding_bars(minute_bars, minutes * MINUTE, MINUTE), minutes
    )


def compute_price_moves(
    ticks: DataFrame,
    seconds: int = MINUTE,
    *,
    lateness: int | None = MINUTE,
    tie_break: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Compute each symbol's price move per tumbling window. Tick counts include null prices."""
    return bars_to_price_moves(
        price_bars(apply_watermark(ticks, lateness), seconds, tie_break=tie_break)
    )


def bars_to_price_moves(bars: DataFrame) -> DataFrame:
    """Project bars to the output schema of `compute_price_moves`."""
    return _select_renamed(
        bars,
        window_start="bar_start",
        symbol="symbol",
        start_price="open_price",
        end_price="close_price",
        max_price="high_price",
        min_price="low_price",
        tick_count="row_count",
        change_pct="change_pct",
    )


def price_spikes(
    ticks: DataFrame,
    seconds: int = MINUTE,
    threshold_pct: float = SPIKE_PCT,
    *,
    lateness: int | None = MINUTE,
    tie_break: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Return the price moves that exceed `threshold_pct` in either direction."""
    moves = compute_price_moves(ticks, seconds, lateness=lateness, tie_break=tie_break)
    return moves.filter(is_spike("change_pct", threshold_pct))


def compute_symbol_metrics(
    ticks: DataFrame,
    seconds: int = METRICS_SECONDS,
    slide: int = METRICS_SLIDE,
    *,
    lateness: int | None = MINUTE,
    tie_break: Sequence[str] = ARCHIVE_ORDER,
    paired: bool = False,
) -> DataFrame:
    """Compute the dashboard's per-symbol metrics over short sliding windows.

    `paired` stores two windows per row, which reduces shuffling in complete output mode.
    """
    if paired and lateness is not None:
        raise ValueError("paired windows never close, so lateness must be None")
    return _select_renamed(
        price_bars(apply_watermark(ticks, lateness), seconds, slide, tie_break, paired),
        period_start="bar_start",
        period_end=shift_time("bar_start", seconds),
        symbol="symbol",
        avg_price="avg_price",
        max_price="high_price",
        min_price="low_price",
        tick_count="tick_count",
        price_stddev="price_stddev",
        avg_change_pct="avg_feed_change",
        period_open="open_price",
        period_close="close_price",
        period_change_pct="change_pct",
    )


def compute_movers(
    ticks: DataFrame,
    minutes: int = 5,
    *,
    lateness: int | None = 2 * MINUTE,
    tie_break: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Compute the price change and mean feed-reported change per symbol and tumbling window."""
    watermarked = apply_watermark(ticks, lateness)
    return movers_of_bars(
        price_bars(watermarked, minutes * MINUTE, tie_break=tie_break)
    )


def movers_of_bars(bars: DataFrame) -> DataFrame:
    """Project bars to the output schema of `compute_movers`."""
    return _select_renamed(
        bars,
        window_start="bar_start",
        symbol="symbol",
        start_price="open_price",
        current_price="close_price",
        change_pct="change_pct",
        avg_change="avg_feed_change",
    )


def top_movers(
    ticks: DataFrame, minutes: int = 5, *, tie_break: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Return the movers of all windows, largest gain first.

    Sorting a stream requires complete output mode, so late ticks are never dropped.
    """
    return compute_movers(ticks, minutes, lateness=None, tie_break=tie_break).orderBy(
        top_movers_order()
    )


def top_movers_order() -> list[Column]:
    """Return the sort order of `top_movers`."""
    return [desc_nulls_last("change_pct")]


def price_summary(ticks: DataFrame, seconds: int = METRICS_SECONDS) -> DataFrame:
    """Compute the mean price, price range and total tick count per symbol and tumbling window."""
    return _select_renamed(
        price_bars(ticks, seconds, tie_break=()),
        window_start="bar_start",
        window_end=shift_time("bar_start", seconds),
        symbol="symbol",
        avg_price="avg_price",
        count="row_count",
        max_price="high_price",
        min_price="low_price",
    )


def bars_to_moving_averages(bars: DataFrame, minutes: int) -> DataFrame:
    """Project bars of length `minutes` to the output schema of `moving_averages`."""
    metric_cols = {
        "ma": "avg_price",
        "count": "tick_count",
        "high": "high_price",
        "low": "low_price",
        "volatility": "price_stddev",
        "open": "open_price",
        "close": "close_price",
        "change_pct": "change_pct",
    }
    return _select_renamed(
        bars,
        window_start="bar_start",
        window_end=shift_time("bar_start", minutes * MINUTE),
        symbol="symbol",
        **{f"{metric}_{minutes}min": source for metric, source in metric_cols.items()},
    )


def _select_renamed(bars: DataFrame, **columns: Column | str) -> DataFrame:
    """Select `columns` in the given order, aliasing each to its keyword."""
    sources = {name: col(c) if isinstance(c, str) else c for name, c in columns.items()}
    return bars.select(*(source.alias(name) for name, source in sources.items()))
