"""Jobs that write, maintain and query the dashboard's 30-second sliding-window metrics table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeline.functions.clock import utc_date, to_ntz_timestamps
from tapeline.operators import revisions
from tapeline.operators.retention import apply_retention
from tapeline.operators.revisions import (
    STORED_METRICS_SCHEMA,
    to_stored_metrics,
    get_latest_revisions,
)
from tapeline.operators.windows import compute_symbol_metrics
from tapeline.sinks.merges import WindowStore
from tapeline.sinks.parquet import (
    ExternalParquetTable,
    BatchTable,
    save_snapshot,
    write_once,
)
from tapeline.sources.replay import Replay
from tapeline.sources.tables import read_table, stream_table
from tapeline.sources.topics import FolderTopic
from tapeline.storage import resolve_job_folder
from tapeline.streaming.drills import replay_with_crash
from tapeline.streaming.group import StreamGroup
from tapeline.streaming.live import store_metrics
from tapeline.streaming.producer import start_producer
from tapeline.streaming.runners import replay_to_table, run_to_snapshot
from tapeline.streaming.tick_streams import compute_metrics_by_arrival_date

_TICK_COLUMNS = ("tick_id", "symbol", "event_time", "price")

BUSIEST_WINDOWS_SQL = """
    SELECT symbol,
           count(*) AS window_count,
           min_by(window_start, struct(-tick_count, window_start)) AS window_start,
           max(tick_count) AS tick_count,
           min_by(avg_price, struct(-tick_count, window_start)) AS avg_price
    FROM stock_metrics
    GROUP BY symbol
"""


def stream_metrics_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append metric updates from the topic to a table and return each window's latest revision."""
    records = stream_table(spark, data_dir, "tick_records")
    stored_metrics = store_metrics(
        records, resolve_job_folder(spark, output_dir)
    ).read()
    return to_ntz_timestamps(
        get_latest_revisions(stored_metrics).select(STORED_METRICS_SCHEMA.names)
    )


def stream_metrics_to_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish metric updates as JSON messages and return each window's latest message."""
    folder = resolve_job_folder(spark, output_dir)
    topic = FolderTopic(folder / "metrics")
    metrics = compute_symbol_metrics(stream_table(spark, data_dir, "ticks"))
    with StreamGroup(folder / "progress") as streams:
        streams.to_topic("metrics_topic", metrics, topic)
        streams.wait()
    return to_ntz_timestamps(
        revisions.get_latest_published_metrics(topic.read()).drop("symbol")
    )


def stream_metrics_sql_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expose all metrics as the `stock_metrics` SQL view and query each symbol's busiest window."""
    metrics = compute_symbol_metrics(
        stream_table(spark, data_dir, "ticks"), lateness=None, paired=True
    )
    run_to_snapshot(
        "stock_metrics",
        to_stored_metrics(metrics),
        resolve_job_folder(spark, output_dir),
    )
    return to_ntz_timestamps(spark.sql(BUSIEST_WINDOWS_SQL))


def stream_metrics_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a metrics stream crash between a sink write and its commit, then recover.

    Returns the table's latest revisions, which match those of an uninterrupted run.
    """
    folder = resolve_job_folder(spark, output_dir)
    ticks = read_table(spark, data_dir, "ticks").select(
        *_TICK_COLUMNS, "percent_change"
    )
    replay = Replay.by_ranges(ticks, "event_time", 3, folder / "replay")
    metrics = compute_symbol_metrics(replay.stream())
    table = BatchTable(folder / "metrics", metrics.schema)
    replay_with_crash("metrics", metrics, table, replay, folder / "progress")
    latest_revisions = get_latest_revisions(
        table.read(), key=["period_start", "symbol"]
    )
    return to_ntz_timestamps(latest_revisions.select(metrics.columns))


def stream_metrics_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive by arrival date and return each window's full revision history."""
    folder = resolve_job_folder(spark, output_dir)
    ticks = read_table(spark, data_dir, "ticks").select(*_TICK_COLUMNS, "received_at")
    replay = Replay.by_date(ticks, "received_at", folder / "replay")
    metrics = compute_metrics_by_arrival_date(replay.stream())
    stored_metrics = replay_to_table("metrics", metrics, replay, folder)
    history = revisions.with_revision_numbers(
        stored_metrics, key=["window_start", "symbol"]
    )
    key_columns = metrics.columns[:3]
    metric_columns = metrics.columns[3:]
    return to_ntz_timestamps(
        history.select(*key_columns, "revision", "is_latest", *metric_columns)
    )


def quotes_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: publish quotes, store metrics and return the dashboard rows."""
    folder = resolve_job_folder(spark, output_dir)
    topic = FolderTopic(folder / "ticks")
    with StreamGroup(folder / "progress") as streams:
        start_producer(streams, stream_table(spark, data_dir, "quote_responses"), topic)
        streams.wait()
    table = store_metrics(topic.stream(folder / "progress", start="earliest"), folder)
    return to_ntz_timestamps(
        revisions.current_windows(table.newest(revisions.DASHBOARD_ROWS))
    )


def dashboard_table_takeover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append live metrics to a copy of the dashboard's 11-column table, with a simulated crash.

    Returns all table rows plus the 50 dashboard rows, distinguished by `view_name`.
    """
    folder = resolve_job_folder(spark, output_dir)
    existing_metrics = read_table(spark, data_dir, "stock_aggregates").select(
        STORED_METRICS_SCHEMA.names
    )
    write_once(existing_metrics, folder, "metrics")
    table = ExternalParquetTable(folder / "metrics", STORED_METRICS_SCHEMA)
    ticks = read_table(spark, data_dir, "ticks").select(*_TICK_COLUMNS)
    replay = Replay.by_date(ticks, "event_time", folder / "replay")
    metrics = to_stored_metrics(compute_symbol_metrics(replay.stream()))
    replay_with_crash("metrics", metrics, table, replay, folder / "progress")

    stored_metrics = table.read()
    dashboard_rows = revisions.latest_rows(
        stored_metrics, columns=stored_metrics.columns
    )
    table_rows = stored_metrics.select(lit("table").alias("view_name"), "*")
    return to_ntz_timestamps(
        table_rows.union(dashboard_rows.select(lit("dashboard"), "*"))
    )


def dashboard_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 stored metric rows by window start, including revisions and replays."""
    return to_ntz_timestamps(
        revisions.latest_rows(read_table(spark, data_dir, "stock_aggregates"))
    )


def dashboard_current_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent stored windows, deduplicated to their latest revision."""
    stored_metrics = read_table(spark, data_dir, "stock_aggregates")
    return to_ntz_timestamps(revisions.current_windows(stored_metrics))


def dashboard_symbol_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored window per symbol, so less active symbols still appear."""
    stored_metrics = read_table(spark, data_dir, "stock_aggregates")
    return to_ntz_timestamps(revisions.get_latest_window_per_symbol(stored_metrics))


def aggregates_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the stored metrics with only each window's latest revision."""
    latest_revisions = get_latest_revisions(
        read_table(spark, data_dir, "stock_aggregates")
    )
    compacted = latest_revisions.select(
        *STORED_METRICS_SCHEMA.names, "run_id", "batch_id", "stored_rows"
    )
    return to_ntz_timestamps(
        save_snapshot(compacted, resolve_job_folder(spark, output_dir) / "metrics")
    )


def aggregates_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write stored metrics partitioned by date, with hourly rollups for all but the latest date."""
    retained_metrics = apply_retention(read_table(spark, data_dir, "stock_aggregates"))
    metrics_with_date = retained_metrics.withColumn(
        "window_date", utc_date("window_start")
    )
    folder = resolve_job_folder(spark, output_dir) / "retained_metrics"
    return to_ntz_timestamps(
        save_snapshot(metrics_with_date, folder, ["window_date"]).drop("window_date")
    )


def aggregates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current, superseded and duplicate metric rows per run."""
    return revisions.audit_runs(read_table(spark, data_dir, "stock_aggregates"))


def metrics_backfill_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute metrics from the archive and upsert them into a copy of the stored metrics."""
    store = WindowStore(resolve_job_folder(spark, output_dir) / "metrics")
    store.seed(read_table(spark, data_dir, "stock_aggregates"))
    store.upsert(
        to_stored_metrics(compute_symbol_metrics(read_table(spark, data_dir, "ticks")))
    )
    return to_ntz_timestamps(store.read())
