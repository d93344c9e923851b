"""Jobs that generate, route, group and tune alerts."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.clock import to_ntz_timestamps
from tapeline.operators import co_spikes, spikes
from tapeline.operators.bars import minute_bars
from tapeline.operators.ticks import positive_ticks
from tapeline.operators.watchlists import route_to_watchlists
from tapeline.operators.windows import price_spikes
from tapeline.sources.replay import Replay
from tapeline.sources.tables import read_table, stream_table
from tapeline.storage import resolve_job_folder
from tapeline.streaming.group import StreamGroup, processing_time_trigger
from tapeline.streaming.move_alerts import start_move_alerts
from tapeline.streaming.runners import run_to_files


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each live spike once per watchlist containing its symbol, with the company name."""
    alerts = price_spikes(positive_ticks(stream_table(spark, data_dir, "ticks")))
    routed = route_to_watchlists(
        alerts.select("symbol", "window_start", "change_pct"),
        read_table(spark, data_dir, "watchlists"),
        read_table(spark, data_dir, "company_profiles"),
    )
    return run_to_files(
        "watchlist_alerts",
        to_ntz_timestamps(routed),
        resolve_job_folder(spark, output_dir),
    )


def stream_move_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and alert whenever a price has moved more than 2% since its last alert."""
    job_dir = resolve_job_folder(spark, output_dir)
    ticks = read_table(spark, data_dir, "ticks").select(
        "tick_id", "symbol", "event_time", "price"
    )
    replay = Replay.by_ranges(ticks, "event_time", 2, job_dir / "replay")
    with StreamGroup(job_dir / "progress", processing_time_trigger()) as streams:
        alerts = start_move_alerts(streams, replay.stream(), job_dir)
        streams.play(replay)
    return to_ntz_timestamps(alerts.read().drop("run_id", "batch_id"))


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive spikes within five minutes of each other into one row per episode."""
    return to_ntz_timestamps(
        spikes.group_spike_episodes(minute_bars(read_table(spark, data_dir, "ticks")))
    )


def spike_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each spike continued or reversed over the next 5 and 15 minutes."""
    return to_ntz_timestamps(
        spikes.compute_follow_through(minute_bars(read_table(spark, data_dir, "ticks")))
    )


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative window lengths and thresholds would have raised."""
    return spikes.sweep_thresholds(read_table(spark, data_dir, "ticks"))


def arrival_order_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missed and false spike alerts that ordering ticks by arrival time would cause."""
    return spikes.compute_arrival_order_bias(read_table(spark, data_dir, "ticks"))


def co_spike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of symbols that repeatedly spike together, directly or transitively."""
    return co_spikes.co_spike_groups(minute_bars(read_table(spark, data_dir, "ticks")))
