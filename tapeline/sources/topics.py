"""Topics of keyed messages, backed by Kafka or, for replays and development, by a folder.

Both are read with `schemas.ENVELOPE_SCHEMA` and publish DataFrames with `msg_key`, `msg_value`
and optionally `headers`. Kafka writes are at-least-once. Folder writes are exactly-once for
labelled batches.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tapeline.operators.slices import SLICE_KEY, UNSLICED, Slices
from tapeline.sources.files import stream_files
from tapeline.sources.schemas import ENVELOPE_SCHEMA
from tapeline.storage import Folder, resolve_job_folder

StartingOffsets = Literal["earliest", "latest"]


class Topic(Protocol):
    """Common interface of `KafkaTopic` and `FolderTopic`."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self, checkpoint_folder: Folder, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Stream the topic. `start` applies only if `checkpoint_folder` has no saved position."""

    def publish(
        self, messages: DataFrame, order_by: Sequence[str] = (), label: str = ""
    ) -> None:
        """Append messages, ordered within each key by the `order_by` columns.

        `label` is an idempotency key: a stream passes the same value when it replays a batch.
        """


class KafkaTopic:
    """Topic on a Kafka broker. Requires the Spark connector given by `kafka_package`.

    `options` are passed through to the connector and override the defaults. Use them for security
    settings, or to limit the batch size with `maxOffsetsPerTrigger`.
    """

    connector = "kafka"

    # Skip expired offsets, and split reads of large partitions across multiple tasks.
    CONSUMER_DEFAULTS = {
        "failOnDataLoss": "false",
        "includeHeaders": "true",
        "maxRecordsPerPartition": "1000000",
    }

    # Require acks from all replicas. With one request in flight, retries preserve per-key order.
    PRODUCER_DEFAULTS = {
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.in.flight.requests.per.connection": "1",
    }

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.connector)
        return _to_envelope(reader.load(**self._consumer_options("earliest")))

    def stream(
        self, checkpoint_folder: Folder, start: StartingOffsets = "latest"
    ) -> DataFrame:
        reader = self.spark.readStream.format(self.connector)
        return _to_envelope(reader.load(**self._consumer_options(start)))

    def publish(
        self, messages: DataFrame, order_by: Sequence[str] = (), label: str = ""
    ) -> None:
        """Write messages to Kafka, ordered within each key by the `order_by` columns.

        Ordering requires that only one task sends a given key at a time. Non-skewed keys are sent
        in a single write. Skewed keys are sent slice by slice, so no task gets more than one slice.
        """
        if not order_by:
            self._send(messages)
            return
        slices = Slices.measure(messages, *order_by[:2], key="msg_key")
        sliced_df = slices.assign(messages)
        self._send_in_order(sliced_df.filter(col("slice") == UNSLICED), order_by)
        if not slices.busy:
            return
        skewed_df = sliced_df.filter(col("slice") != UNSLICED).repartition(*SLICE_KEY)
        staging = resolve_job_folder(self.spark).publish(
            "outbox", skewed_df.write.partitionBy(*SLICE_KEY).parquet
        )
        try:
            for slice_id in staging.numbers("slice"):
                for share_id in (staging / f"slice={slice_id}").numbers("share"):
                    partition_df = self.spark.read.parquet(
                        f"{staging.path}/slice={slice_id}/share={share_id}"
                    )
                    self._send_in_order(partition_df, order_by)
        finally:
            staging.withdraw()

    def _send_in_order(self, messages: DataFrame, order_by: Sequence[str]) -> None:
        self._send(messages.repartition("msg_key").sortWithinPartitions(*order_by))

    def _consumer_options(self, start: StartingOffsets) -> dict[str, str]:
        subscription = {"subscribe": self.name, "startingOffsets": start}
        return {**self.CONSUMER_DEFAULTS, **subscription, **self.options}

    def _send(self, messages: DataFrame) -> None:
        records = _with_headers(messages).select(
            col("msg_key").alias("key"), col("msg_value").alias("value"), "headers"
        )
        options = {**self.PRODUCER_DEFAULTS, "topic": self.name, **self.options}
        records.write.format(self.connector).mode("append").save(**options)


class FolderTopic:
    """Parquet-backed topic in which each `publish` adds a `segment=N` folder of message envelopes.

    A key always maps to the same partition. Offsets increase within a partition but are not
    consecutive, so any number of tasks can write to a hot partition in parallel.
    """

    def __init__(self, folder: Folder, num_partitions: int = 6):
        self.folder = folder.create()
        self.name = folder.path.rsplit("/", 1)[-1]
        self.partitions = num_partitions
        self._schema = StructType(list(ENVELOPE_SCHEMA)).add("segment", "long")

    def read(self) -> DataFrame:
        return (
            self.folder.spark.read.schema(self._schema)
            .parquet(self.folder.path)
            .drop("segment")
        )

    def stream(
        self, checkpoint_folder: Folder, start: StartingOffsets = "latest"
    ) -> DataFrame:
        initial_position = self.last_segment() if start == "latest" else 0
        start_after = checkpoint_folder.remember(
            f"{self.name}_joined_after", initial_position
        )
        records = stream_files(self.folder.spark, self.folder.path, self._schema)
        return records.filter(col("segment") > start_after).drop("segment")

    def publish(
        self, messages: DataFrame, order_by: Sequence[str] = (), label: str = ""
    ) -> None:
        if label and self.folder.matching(f"segment=*/_label-{label}"):
            # The batch is already written, but must be evaluated for streaming state to advance.
            messages.write.format("noop").mode("append").save()
            return
        ordered_df = messages.orderBy(*order_by) if order_by else messages
        envelope_columns = {
            "msg_offset": monotonically_increasing_id() + self._next_offset(),
            "partition_id": pmod(xxhash64("msg_key"), lit(self.partitions)),
            "topic": lit(self.name),
            "broker_time": current_timestamp(),
            "timestamp_type": lit(1),
        }
        self.append_records(ordered_df.withColumns(envelope_columns), label)

    def append_records(self, records: DataFrame, label: str = "") -> None:
        """Append records that already have envelope columns, such as those saved from a broker."""

        def write_segment(path: str) -> None:
            _with_headers(records).select(ENVELOPE_SCHEMA.names).write.parquet(path)
            if label:
                Folder(self.folder.spark, f"{path}/_label-{label}").create()

        self.folder.publish(f"segment={self.last_segment() + 1}", write_segment)

    def last_segment(self) -> int:
        """Return the latest segment number, or 0 if the topic has never been written to."""
        return max(self.folder.numbers("segment"), default=0)

    def _next_offset(self) -> int:
        """Return the maximum offset in the latest non-empty segment plus one, or 0 if none."""
        for segment_id in reversed(self.folder.numbers("segment")):
            reader = self.folder.spark.read.schema(ENVELOPE_SCHEMA)
            segment_df = reader.parquet(f"{self.folder.path}/segment={segment_id}")
            (last_offset,) = segment_df.agg(F.max("msg_offset")).first()
            if last_offset is not None:
                return last_offset + 1
        return 0


def kafka_package(spark_version: str) -> str:
    """Return the Kafka connector's Maven coordinates for `--packages`. Spark 4 uses Scala 2.13."""
    return f"org.apache.spark:spark-sql-kafka-0-10_2.13:{spark_version}"


def _to_envelope(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("partition_id"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("broker_time"),
        col("timestampType").alias("timestamp_type"),
        "headers",
    )


def _with_headers(messages: DataFrame) -> DataFrame:
    if "headers" in messages.columns:
        return messages
    return messages.withColumn(
        "headers", lit(None).cast(ENVELOPE_SCHEMA["headers"].dataType)
    )
