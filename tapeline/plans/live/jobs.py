"""Windowed aggregation jobs, run as streams over the topic or in batch over the archive."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.clock import MINUTE, utc_date, to_ntz_timestamps
from tapeline.functions.prices import is_spike
from tapeline.functions.stream_time import apply_watermark
from tapeline.operators import windows
from tapeline.operators.bars import partial_bars, merge_bars
from tapeline.operators.messages import TOPIC_ORDER, decode_prices
from tapeline.sinks.parquet import save_snapshot
from tapeline.sources.tables import read_table, stream_table
from tapeline.sources.topics import FolderTopic
from tapeline.storage import Folder, resolve_job_folder
from tapeline.streaming.group import StreamGroup
from tapeline.streaming.live import ViewName, start_live_analytics, start_whole_board
from tapeline.streaming.runners import run_closed_windows, run_to_snapshot
from tapeline.streaming.service import Service


def live_analytics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream moving averages, spike alerts, stored metrics and top movers together from the topic.

    Returns the final open, close and price change of every window in each output.
    """
    folder = resolve_job_folder(spark, output_dir)
    records = stream_table(spark, data_dir, "tick_records")
    with StreamGroup(folder / "progress") as streams:
        outputs = start_live_analytics(streams, records, folder)
        streams.wait()
    return to_ntz_timestamps(outputs.overview())


def live_broker_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the deployed `Service`, including its output topic, over all available ticks.

    Uses the broker and database from the session config. If no broker is configured, the stored
    messages are used as the tick topic. Returns the overview of all five outputs.
    `python -m tapeline live` runs the same service indefinitely.
    """
    service = Service(resolve_job_folder(spark, output_dir))
    topic = service.tick_topic()
    if isinstance(topic, FolderTopic) and not topic.last_segment():
        topic.append_records(read_table(spark, data_dir, "tick_records"))
    with StreamGroup(service.folder / "progress") as streams:
        outputs = service.start(streams, start="earliest", publish_metrics=True)
        streams.wait()
    return to_ntz_timestamps(outputs.overview())


def stream_moving_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    console: bool = False,
) -> DataFrame:
    """Stream five-minute moving statistics per symbol to the `moving_averages` view."""
    return _run_complete_mode_view(
        "moving_averages", data_dir, resolve_job_folder(spark, output_dir), console
    )


def stream_moving_averages_15min(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each closed 15-minute sliding window once, using a two-minute watermark."""

    def compute_moving_averages(closed_bars: DataFrame) -> DataFrame:
        return windows.bars_to_moving_averages(merge_bars(closed_bars), minutes=15)

    ticks = apply_watermark(_read_tick_stream(spark, data_dir), 2 * MINUTE)
    partial_aggregates = partial_bars(ticks, 15 * MINUTE, MINUTE, TOPIC_ORDER)
    folder = resolve_job_folder(spark, output_dir)
    return to_ntz_timestamps(
        run_closed_windows(
            "moving_averages", partial_aggregates, folder, compute_moving_averages
        )
    )


def stream_price_spikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append an alert for each closed one-minute window in which a symbol moved more than 2%."""

    def detect_spikes(closed_bars: DataFrame) -> DataFrame:
        return windows.bars_to_price_moves(merge_bars(closed_bars)).filter(
            is_spike("change_pct")
        )

    ticks = apply_watermark(_read_tick_stream(spark, data_dir), MINUTE)
    partial_aggregates = partial_bars(ticks, MINUTE, MINUTE, TOPIC_ORDER)
    folder = resolve_job_folder(spark, output_dir)
    return to_ntz_timestamps(
        run_closed_windows("price_spikes", partial_aggregates, folder, detect_spikes)
    )


def stream_top_movers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    console: bool = False,
) -> DataFrame:
    """Stream five-minute price changes to the `top_movers` view, largest gain first."""
    return _run_complete_mode_view(
        "top_movers", data_dir, resolve_job_folder(spark, output_dir), console
    )


def stream_simple_aggregation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    console: bool = False,
) -> DataFrame:
    """Stream the price mean, count and range per symbol and 30-second window to a snapshot."""
    summary = windows.price_summary(_read_tick_stream(spark, data_dir))
    folder = resolve_job_folder(spark, output_dir)
    return to_ntz_timestamps(run_to_snapshot("price_summary", summary, folder, console))


def moving_averages_15min(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive's 15-minute moving statistics to a table partitioned by date."""
    averages = windows.moving_averages(read_table(spark, data_dir, "ticks"), minutes=15)
    averages_with_date = averages.withColumn("window_date", utc_date("window_start"))
    folder = resolve_job_folder(spark, output_dir) / "moving_averages_15min"
    return to_ntz_timestamps(
        save_snapshot(averages_with_date, folder, ["window_date"]).drop("window_date")
    )


def archive_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute moving statistics over the full archive."""
    return to_ntz_timestamps(
        windows.moving_averages(read_table(spark, data_dir, "ticks"))
    )


def archive_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price spikes in the archive, counting late ticks in their event-time window."""
    return to_ntz_timestamps(windows.price_spikes(read_table(spark, data_dir, "ticks")))


def archive_symbol_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-second sliding-window metrics over the full archive."""
    return to_ntz_timestamps(
        windows.compute_symbol_metrics(read_table(spark, data_dir, "ticks"))
    )


def archive_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five-minute price changes in the archive, largest gain first."""
    return to_ntz_timestamps(windows.top_movers(read_table(spark, data_dir, "ticks")))


def archive_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's price mean, count and range per symbol and 30-second window."""
    return to_ntz_timestamps(
        windows.price_summary(read_table(spark, data_dir, "ticks"))
    )


def _read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_prices(stream_table(spark, data_dir, "tick_records"))


def _run_complete_mode_view(
    view_name: ViewName, data_dir: str, folder: Folder, console: bool
) -> DataFrame:
    ticks = _read_tick_stream(folder.spark, data_dir)
    with StreamGroup(folder / "progress") as streams:
        view = start_whole_board(streams, view_name, ticks, folder, console)
        streams.wait()
    return to_ntz_timestamps(view.read())
