"""Start, monitor and stop a job's streaming queries as a group."""

import threading
import time
from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeline.operators.messages import encode_rows
from tapeline.session import default_settings, stream_defaults
from tapeline.sinks.parquet import SnapshotTable
from tapeline.sources.replay import Replay
from tapeline.sources.topics import Topic
from tapeline.storage import Folder, create_empty_df
from tapeline.streaming.relay import Relay

Trigger = Mapping[str, object]
BatchHandler = Callable[[DataFrame, int], None]
# A per-batch transform for operations that streaming DataFrames do not support, such as ranking.
BatchTransform = Callable[[DataFrame], DataFrame]

# Process all data available at startup, then terminate.
AVAILABLE_NOW: Trigger = {"availableNow": True}

CONSOLE_ROWS = 20
_CONSOLE_LOCK = threading.Lock()

_GRACE_SECONDS = 30
_POLL_SECONDS = 0.05
_RETIRE_SECONDS = 30


def processing_time_trigger(seconds: float = 0) -> Trigger:
    """Return a trigger that fires indefinitely at this interval, or as soon as input arrives if 0."""
    return {"processingTime": f"{seconds} seconds"}


def unchanged(batch: DataFrame) -> DataFrame:
    """Return the batch as is (the identity `BatchTransform`)."""
    return batch


def infer_output_schema(stream_df: DataFrame, finish: BatchTransform) -> StructType:
    """Return the schema produced by applying `finish` to a micro-batch of the stream."""
    return finish(create_empty_df(stream_df.sparkSession, stream_df.schema)).schema


class AppendableTable(Protocol):
    """Interface for tables that a streaming query can append to."""

    def append(self, df: DataFrame, run_id: int, batch_id: int) -> bool: ...

    def read(self) -> DataFrame: ...


class StreamGroup:
    """Named streaming queries that share a checkpoint directory and fail and stop together.

    Reopening a group on the same directory resumes from its checkpoints. Exiting a `with` block
    stops all its queries.
    """

    def __init__(self, checkpoint_dir: Folder, trigger: Trigger = AVAILABLE_NOW):
        self.spark = checkpoint_dir.spark
        self.progress = checkpoint_dir
        self.trigger = trigger
        self.queries: list[StreamingQuery] = []
        self._stop_requested = False
        self._relays: dict[int, Relay] = {}
        self._at_stop: list[Callable[[], None]] = []
        # Batch IDs restart at 0 in every new checkpoint directory; the run ID disambiguates them.
        self.run_id = checkpoint_dir.remember("run_id", time.time_ns() // 1000)

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def share(
        self,
        name: str,
        stream_df: DataFrame,
        folder: Folder,
        finish: BatchTransform = unchanged,
    ) -> DataFrame:
        """Compute a stateless stream once and share it with all queries started afterwards.

        Each batch is staged in a folder, which is read back as a stream. Spark would otherwise
        reread and recompute `stream_df` for every downstream query.
        """
        # Batch IDs restart with every run, so each run needs its own folder.
        relay = Relay(
            name, folder / f"run-{self.run_id}", infer_output_schema(stream_df, finish)
        )
        self.for_each_batch(
            name,
            stream_df,
            "append",
            lambda batch, batch_id: relay.land(finish(batch), batch_id),
        )
        self._relays[len(self.queries)] = relay
        if self.trigger == AVAILABLE_NOW:
            # Downstream availableNow queries only see data that is staged before they start.
            self.wait()
        return relay.stream()

    def to_console(
        self, name: str, stream_df: DataFrame, output_mode: str = "complete"
    ) -> None:
        """Print each batch's top rows in descending order of the first column, such as a timestamp.

        Unlike Spark's console sink, this collects only the rows that it prints.
        """

        def show(batch: DataFrame, batch_id: int) -> None:
            _show_batch(name, batch_id, batch.orderBy(batch[0].desc()))

        self.for_each_batch(name, stream_df, output_mode, show)

    def to_files(
        self,
        name: str,
        stream_df: DataFrame,
        folder: Folder,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append each finalized row to a Parquet folder exactly once, even across restarts.

        The folder is tied to this group's checkpoint; use `to_table` for output that must outlive it.
        """
        writer = stream_df.writeStream.format("parquet").option("path", folder.path)
        self._start(name, writer.partitionBy(list(partition_by)), "append")

    def to_table(
        self,
        name: str,
        stream_df: DataFrame,
        table: AppendableTable,
        output_mode: str = "update",
        console: bool = False,
        finish: BatchTransform = unchanged,
        order: Sequence[Column] = (),
    ) -> None:
        """Append each batch to `table`, tagged with its run ID and batch ID.

        If `console` is set, also print the batch's first rows, sorted by `order`.
        """

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            if not table.append(finish(batch), self.run_id, batch_id):
                # The batch is already stored, but must still be evaluated to update the state store.
                batch.write.format("noop").mode("append").save()
            elif console:
                stored_df = table.read().filter(
                    f"run_id = {self.run_id} AND batch_id = {batch_id}"
                )
                stored_df = stored_df.drop("run_id", "batch_id")
                _show_batch(
                    name, batch_id, stored_df.orderBy(*order) if order else stored_df
                )

        self.for_each_batch(name, stream_df, output_mode, append_batch)

    def to_board(
        self,
        name: str,
        stream_df: DataFrame,
        folder: Folder,
        console: bool = False,
        finish: BatchTransform = unchanged,
        order: Sequence[Column] = (),
        cache: bool = False,
    ) -> SnapshotTable:
        """After each batch, publish the complete result as a snapshot table and temp view `name`.

        Unlike Spark's memory sink, this never collects the result on the driver. The snapshot is
        sorted by `order` on read, because files are not read in the order they were written.
        If `finish` reads its batch more than once, set `cache` to avoid repeating the state update.
        """
        snapshot = SnapshotTable(
            folder, infer_output_schema(stream_df, finish), order=order
        )
        self.at_stop(snapshot.retire)
        snapshot.read().createOrReplaceTempView(name)

        def refresh_snapshot(batch: DataFrame, batch_id: int) -> None:
            if cache:
                # Spark fails on a cached batch with a sort aggregate's ordering; shuffle to drop it.
                batch = batch.repartition(*batch.columns).persist()
            try:
                snapshot.replace(finish(batch))
            finally:
                if cache:
                    batch.unpersist()
            snapshot.read().createOrReplaceTempView(name)
            if console:
                _show_batch(name, batch_id, snapshot.read())

        self.for_each_batch(name, stream_df, "complete", refresh_snapshot)
        return snapshot

    def to_topic(
        self, name: str, stream_df: DataFrame, topic: Topic, output_mode: str = "update"
    ) -> None:
        """Publish each batch's rows as JSON messages keyed by symbol."""

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            topic.publish(batch, label=self.label(name, batch_id))

        self.for_each_batch(name, encode_rows(stream_df), output_mode, publish_batch)

    def label(self, name: str, batch_id: int) -> str:
        """Return a unique identifier for a query's batch that is stable across replays."""
        return f"{name}-{self.run_id}-{batch_id}"

    def at_stop(self, callback: Callable[[], None]) -> None:
        """Register a cleanup callback to run after all queries have stopped."""
        self._at_stop.append(callback)

    def for_each_batch(
        self, name: str, stream_df: DataFrame, output_mode: str, handler: BatchHandler
    ) -> None:
        """Call `handler` with each batch and its ID. It must be idempotent, as batches can be retried."""
        self._start(name, stream_df.writeStream.foreachBatch(handler), output_mode)

    def wait(self) -> None:
        """Block until all queries terminate or a stop is requested. Query failures are raised."""
        active_queries, last_cleanup = list(self.queries), time.monotonic()
        while active_queries and not self._stop_requested:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            if time.monotonic() > last_cleanup + _RETIRE_SECONDS:
                self._retire_shared_batches()
                last_cleanup = time.monotonic()

    def catch_up(self) -> None:
        """Block until every query has processed all available input and is idle."""
        for query in self.queries:
            query.processAllAvailable()

    def play(self, replay: Replay) -> None:
        """Replay pending deliveries one at a time, waiting for the queries to process each."""
        self.catch_up()
        for delivery_number in replay.pending():
            replay.release(delivery_number)
            self.catch_up()

    def request_stop(self) -> None:
        """Make `wait` return. This is safe to call from another thread or a signal handler."""
        self._stop_requested = True

    def stop(self) -> None:
        """Stop all queries. After `request_stop`, in-flight batches get a grace period to finish.

        Any batch that is still interrupted is reprocessed after a restart.
        """
        deadline = time.monotonic() + _GRACE_SECONDS
        for query in self.queries:
            if self._stop_requested:
                _await_end_of_batch(query, deadline)
            query.stop()
        self._retire_shared_batches()
        for callback in self._at_stop:
            callback()

    def _retire_shared_batches(self) -> None:
        for first_consumer_index, relay in self._relays.items():
            relay.retire(self.queries[first_consumer_index:])

    def _start(self, name: str, writer: DataStreamWriter, output_mode: str) -> None:
        writer = writer.queryName(name).outputMode(output_mode).trigger(**self.trigger)
        writer = writer.option("checkpointLocation", (self.progress / name).path)
        # A streaming query copies the session config when it starts.
        with default_settings(
            self.spark, stream_defaults(self.spark, self.progress.path)
        ):
            self.queries.append(writer.start())


def _await_end_of_batch(query: StreamingQuery, deadline: float) -> None:
    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    initial_timestamp = get_last_progress_timestamp()
    while time.monotonic() < deadline and query.status["isTriggerActive"]:
        if get_last_progress_timestamp() != initial_timestamp:
            return
        time.sleep(_POLL_SECONDS)


def _show_batch(name: str, batch_id: int, df: DataFrame) -> None:
    """Print a header and the first rows untruncated, holding a lock to avoid interleaved output."""
    with _CONSOLE_LOCK:
        print(f"{name}, batch {batch_id}")
        df.show(CONSOLE_ROWS, truncate=False)
