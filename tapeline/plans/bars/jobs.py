"""Batch and streaming jobs that build bars from the tick archive."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.clock import DAY, HOUR, MINUTE, to_ntz_timestamps
from tapeline.operators.bars import minute_bars, multi_resolution_bars
from tapeline.operators.market import daily_summary
from tapeline.operators.revisions import get_latest_revisions
from tapeline.operators.series import fill_gaps
from tapeline.operators.windows import compute_price_moves
from tapeline.sinks.merges import BarStore
from tapeline.sinks.parquet import save_snapshot
from tapeline.sources.replay import Replay
from tapeline.sources.tables import read_table, stream_table
from tapeline.storage import resolve_job_folder
from tapeline.streaming.runners import replay_to_table, run_to_files
from tapeline.streaming.tick_streams import bar_rollup

CHART_RESOLUTIONS = (MINUTE, 5 * MINUTE, HOUR, DAY)


def ohlc_bars_multi_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 1-minute, 5-minute, hourly and daily bars to one table, partitioned by resolution."""
    one_minute_bars = minute_bars(read_table(spark, data_dir, "ticks"))
    bars = multi_resolution_bars(one_minute_bars, CHART_RESOLUTIONS).select(
        "bar_seconds",
        "symbol",
        "bar_start",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "avg_price",
        "price_stddev",
        "tick_count",
    )
    table_dir = resolve_job_folder(spark, output_dir) / "bars"
    return to_ntz_timestamps(
        save_snapshot(bars, table_dir, partition_by=["bar_seconds"])
    )


def minute_bars_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular minute series per symbol and date, forward-filling prices across gaps."""
    return to_ntz_timestamps(
        fill_gaps(minute_bars(read_table(spark, data_dir, "ticks")))
    )


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's daily range, activity, overnight gap, change and mover rank."""
    return daily_summary(
        minute_bars(read_table(spark, data_dir, "ticks"), minutes=DAY // MINUTE)
    )


def bars_daily_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a minute bar table, one load per arrival date, merging in late ticks.

    Each run loads everything that arrived since the previous run, so it can run at any time of day.
    """
    store = BarStore(resolve_job_folder(spark, output_dir) / "bars")
    store.load(read_table(spark, data_dir, "ticks"))
    return to_ntz_timestamps(store.read())


def stream_late_tick_cutoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive day by day into minute bars, with a one-minute watermark delay."""
    job_dir = resolve_job_folder(spark, output_dir)
    ticks = read_table(spark, data_dir, "ticks")
    projected = ticks.select("tick_id", "symbol", "event_time", "price", "received_at")
    replay = Replay.by_date(projected, "received_at", job_dir / "replay")
    bars = compute_price_moves(replay.stream()).drop("change_pct")
    revisions = replay_to_table("minute_bars", bars, replay, job_dir)
    latest_bars = get_latest_revisions(revisions, key=["window_start", "symbol"])
    return to_ntz_timestamps(latest_bars.select(bars.columns))


def stream_bar_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up streaming minute bars into aggregates for each closed 15-minute window."""
    rollup = bar_rollup(stream_table(spark, data_dir, "ticks"))
    return run_to_files(
        "bar_rollup", to_ntz_timestamps(rollup), resolve_job_folder(spark, output_dir)
    )
