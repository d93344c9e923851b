"""Jobs that publish, decode, archive and clean ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, octet_length, when

from tapeline.functions.clock import (
    DAY,
    period_number,
    utc_clock,
    utc_date,
    to_ntz_timestamps,
)
from tapeline.operators import quotes
from tapeline.operators.messages import (
    TOPIC_ORDER,
    VALID,
    decode_ticks,
    filter_rejected_ticks,
)
from tapeline.operators.profiles import build_profile_history
from tapeline.operators.watchlists import filter_by_watchlists
from tapeline.sinks.merges import LatestQuoteStore
from tapeline.sinks.parquet import save_snapshot
from tapeline.sources.replay import Replay
from tapeline.sources.tables import read_table, stream_table
from tapeline.sources.topics import FolderTopic
from tapeline.storage import resolve_job_folder
from tapeline.streaming.group import StreamGroup, processing_time_trigger
from tapeline.streaming.producer import start_producer
from tapeline.streaming.runners import run_to_files, run_to_table
from tapeline.streaming.tick_streams import distinct_ticks


def quote_publish_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid provider responses for watchlist symbols as keyed JSON ticks.

    Returns the messages in the `<output_dir>/ticks` topic with their decoded fields.
    """
    folder = resolve_job_folder(spark, output_dir)
    topic = FolderTopic(folder / "ticks")
    responses = stream_table(spark, data_dir, "quote_responses")
    with StreamGroup(folder / "progress") as streams:
        start_producer(
            streams, responses, topic, read_table(spark, data_dir, "watchlists")
        )
        streams.wait()
    return quotes.decode_published_ticks(topic.read())


def quotes_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid provider responses for all symbols into typed ticks, without publishing."""
    responses = read_table(spark, data_dir, "quote_responses")
    return quotes.normalize_quotes(quotes.classify_responses(responses))


def ticks_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into a typed tick with a single price and event time."""
    decoded = decode_ticks(read_table(spark, data_dir, "tick_records"))
    return to_ntz_timestamps(decoded.drop("outcome"))


def ticks_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid topic messages with their rejection reason and payload size."""
    records = read_table(spark, data_dir, "tick_records")
    rejected_ticks = filter_rejected_ticks(decode_ticks(records, keep=["msg_value"]))
    payload_size = octet_length("msg_value").alias("value_bytes")
    return to_ntz_timestamps(
        rejected_ticks.select(
            *TOPIC_ORDER, "outcome", "symbol", "source", "event_time", payload_size
        )
    )


def watchlist_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks for symbols on at least one watchlist."""
    ticks = read_table(spark, data_dir, "ticks").select(
        "tick_id", "symbol", "price", "event_time"
    )
    watchlists = read_table(spark, data_dir, "watchlists")
    return to_ntz_timestamps(
        filter_by_watchlists(ticks, watchlists, spread_by="tick_id")
    )


def profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write company profiles as an SCD Type 2 history with a validity interval per version."""
    versions = build_profile_history(read_table(spark, data_dir, "company_profiles"))
    return to_ntz_timestamps(
        save_snapshot(versions, resolve_job_folder(spark, output_dir) / "profiles")
    )


def stream_archive_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the topic by event date and quarantine invalid messages with their raw payload.

    Both outputs are partitions of `<output_dir>/landed`: `shelf=archive` and `shelf=quarantine`.
    A single query writes them, so each message is decoded once and written exactly once. Returns
    the rows read back from both partitions.
    """
    is_valid = col("outcome") == VALID
    records = stream_table(spark, data_dir, "tick_records")
    routed_ticks = decode_ticks(records, keep=["msg_value"]).withColumns(
        {
            "msg_value": when(~is_valid, col("msg_value")),
            "shelf": when(is_valid, "archive").otherwise("quarantine"),
            "event_date": utc_date("event_time"),
        }
    )
    folder = resolve_job_folder(spark, output_dir)
    stored_ticks = run_to_files(
        "landed", to_ntz_timestamps(routed_ticks), folder, ["shelf", "event_date"]
    )
    return stored_ticks.select(
        *TOPIC_ORDER, "outcome", "symbol", "price", "event_time", "event_date"
    )


def stream_from_latest_offsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a consumer that starts at the latest offsets and later resumes from a checkpoint.

    The first day's messages form the skipped backlog. Of the rest, morning messages arrive while
    the consumer is running and afternoon messages while it is stopped. Returns a summary of the
    consumed messages per partition.
    """
    folder = resolve_job_folder(spark, output_dir)
    topic = FolderTopic(folder / "ticks")
    records = read_table(spark, data_dir, "tick_records")
    day = period_number("broker_time", DAY)
    is_morning = hour(utc_clock("broker_time")) < 12
    segment = (
        when(day == records.agg(F.min(day)).first()[0], 1)
        .when(is_morning, 2)
        .otherwise(3)
    )

    def publish_segment(segment_number: int) -> None:
        if topic.last_segment() < segment_number:
            topic.append_records(records.filter(segment == segment_number))

    def subscribe() -> DataFrame:
        messages = topic.stream(folder / "progress", start="latest")
        return to_ntz_timestamps(messages.select(*TOPIC_ORDER, "broker_time"))

    publish_segment(1)
    with StreamGroup(folder / "progress", processing_time_trigger()) as streams:
        streams.to_files("consumed", subscribe(), folder / "consumed")
        publish_segment(2)
        streams.catch_up()
    publish_segment(3)
    return (
        run_to_files("consumed", subscribe(), folder)
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("message_count"),
            F.max("broker_time").alias("last_broker_time"),
        )
    )


def stream_dedup_ticks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append ticks to a table, dropping duplicates caused by retries and replays."""
    deduped_ticks = distinct_ticks(stream_table(spark, data_dir, "ticks"))
    stored_ticks = run_to_table(
        "distinct_ticks", deduped_ticks, resolve_job_folder(spark, output_dir)
    )
    return to_ntz_timestamps(stored_ticks.select(deduped_ticks.columns))


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive in arrival order and upsert the latest quote for each symbol."""
    folder = resolve_job_folder(spark, output_dir)
    quote_store = LatestQuoteStore(folder / "latest_quotes")
    ticks = read_table(spark, data_dir, "ticks").select(
        *quote_store.read().columns, "received_at"
    )
    replay = Replay.by_ranges(ticks, "received_at", 2, folder / "replay")
    with StreamGroup(folder / "progress", processing_time_trigger()) as streams:
        streams.for_each_batch(
            "latest_quotes",
            replay.stream(),
            "append",
            lambda batch, _: quote_store.update(batch),
        )
        streams.at_stop(quote_store.retire)
        streams.play(replay)
    return to_ntz_timestamps(quote_store.read())
