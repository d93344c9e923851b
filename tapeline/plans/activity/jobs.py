"""Jobs that measure activity by tick count."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.clock import to_ntz_timestamps
from tapeline.operators import activity
from tapeline.sinks.parquet import save_snapshot
from tapeline.sources.tables import read_table, stream_table
from tapeline.storage import resolve_job_folder
from tapeline.streaming.runners import run_to_files
from tapeline.streaming.tick_streams import sessionize_ticks


def tick_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's intraday tick distribution with the market's, by half hour."""
    return activity.volume_profile(read_table(spark, data_dir, "ticks"))


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a symbol's tick rate is over three times that of the prior 15 minutes."""
    return to_ntz_timestamps(
        activity.volume_surges(read_table(spark, data_dir, "ticks"))
    )


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's hot keys: symbols with at least 1% of a day's ticks."""
    return activity.busiest_symbols(read_table(spark, data_dir, "ticks"))


def approx_active_symbols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly symbol sketches and estimate distinct symbols per hour, per day and overall."""
    sketches = activity.hourly_symbol_sketches(read_table(spark, data_dir, "ticks"))
    snapshot = save_snapshot(
        sketches, resolve_job_folder(spark, output_dir) / "hourly_symbols"
    )
    return to_ntz_timestamps(activity.active_symbols(snapshot))


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each symbol's tick stream and append every closed session."""
    sessions = sessionize_ticks(stream_table(spark, data_dir, "ticks"))
    return run_to_files(
        "bursts", to_ntz_timestamps(sessions), resolve_job_folder(spark, output_dir)
    )
