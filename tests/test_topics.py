"""Publishing to and consuming from topics, using a Python data source as a fake Kafka connector."""

import json
import sys
import time
from datetime import UTC
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tapeline.operators.messages import decode_ticks
from tapeline.operators.slices import SLICE_COUNT_SETTING
from tapeline.sinks.jdbc import JdbcTable
from tapeline.sources.schemas import ENVELOPE_SCHEMA
from tapeline.sources.tables import stream_table
from tapeline.sources.topics import FolderTopic, KafkaTopic
from tapeline.streaming.group import StreamGroup, processing_time_trigger
from tapeline.streaming.live import store_metrics
from tapeline.streaming.producer import publish_quotes, start_producer
from tapeline.streaming.runners import read_committed_files, run_to_files
from tapeline.streaming.service import BROKER_SETTING, DATABASE_SETTING, Service
from tests.rows import (
    at,
    make_df,
    quote,
    make_record,
    make_response,
    values,
    write_tables,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BROKER_TIME = at(0).replace(tzinfo=UTC)


class SingleBatchReader(SimpleDataSourceStreamReader):
    def __init__(self, records):
        self.records = records

    def initialOffset(self):
        return {"read": 0}

    def read(self, start):
        return self.readBetweenOffsets(start, None), {"read": len(self.records)}

    def readBetweenOffsets(self, start, end):
        return iter(self.records[start["read"] :])


class FakeKafkaConnector(DataSource, DataSourceReader, DataSourceWriter):
    """Emits its options as one message; writes one file per task to the bootstrap servers path."""

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset long,"
            " timestamp timestamp, timestampType int,"
            " headers array<struct<key:string,value:binary>>"
        )

    def reader(self, schema):
        return self

    def simpleStreamReader(self, schema):
        return SingleBatchReader(list(self.read(None)))

    def writer(self, schema, overwrite):
        return self

    def read(self, partition):
        options = json.dumps(dict(self.options)).encode()
        yield b"A", options, self.options["subscribe"], 3, 17, BROKER_TIME, 1, None

    def write(self, records):
        sent = [[record.key.decode(), json.loads(record.value)] for record in records]
        log_path = Path(
            self.options["kafka.bootstrap.servers"], f"{time.time_ns()}.json"
        )
        log_path.write_text(json.dumps({"options": dict(self.options), "sent": sent}))
        return WriterCommitMessage()


@pytest.fixture
def kafka(spark, tmp_path):
    spark.dataSource.register(FakeKafkaConnector)
    topic = KafkaTopic(spark, str(tmp_path), "ticks", {"kafka.retries": "9"})
    topic.connector = FakeKafkaConnector.name()
    return topic


def test_producer_publishes_valid_responses_and_counts_drops_by_reason(
    spark, folder, caplog
):
    responses = [
        make_response(quote(0)),
        make_response(quote("7.5", d=None), symbol=""),
        make_response(quote(1), symbol="other"),
        make_response(quote(1), http_status=None),
        make_response(quote(1), http_status=429),
        make_response(quote(1), http_status=503),
        make_response(quote(1)[:-1]),
        make_response(quote(None)),
        make_response('{"c": 1}'),
    ]
    entries = [
        {"watchlist_id": 1, "symbol": s, "interval_seconds": 5} for s in ("A", "A", "")
    ]
    topic = FolderTopic(folder)
    outcomes = publish_quotes(
        make_df(spark, "quote_responses", responses),
        topic,
        make_df(spark, "watchlists", entries),
    )
    reasons = "unwatched no_reply rate_limited http_error unreadable no_data incomplete".split()
    assert outcomes == {"ok": 2, **dict.fromkeys(reasons, 1)}
    assert "published 2 replies and dropped 7" in caplog.text
    ticks = decode_ticks(topic.read(), keep=["msg_key"])
    assert values(ticks, "symbol", "msg_key", "price") == [
        ("", None, None),
        ("A", b"A", 0.0),
    ]


def test_messages_are_partitioned_by_symbol_in_fetch_order(spark, folder):
    topic = FolderTopic(folder)
    for seconds in (range(30), [], range(30, 60)):
        responses = [make_response(quote(n), n, "AB"[n % 2]) for n in reversed(seconds)]
        publish_quotes(make_df(spark, "quote_responses", responses), topic)
    ticks = values(
        decode_ticks(topic.read()), "symbol", "msg_offset", "price", "partition_id"
    )
    assert [price for _, _, price, _ in ticks] == [*range(0, 60, 2), *range(1, 60, 2)]
    assert len({(symbol, partition) for symbol, _, _, partition in ticks}) == 2


def test_crash_between_publish_and_commit_creates_no_duplicates(
    spark, folder, tmp_path
):
    class CrashingTopic(FolderTopic):
        def publish(self, *args):
            super().publish(*args)
            raise InterruptedError("published, but not confirmed")

    def produce(topic):
        with StreamGroup(folder / "progress") as streams:
            start_producer(
                streams, stream_table(spark, data_dir, "quote_responses"), topic
            )
            streams.wait()

    data_dir = write_tables(
        tmp_path / "data", quote_responses=[make_response(quote(n)) for n in (1, 2)]
    )
    with pytest.raises(Exception, match="not confirmed"):
        produce(CrashingTopic(folder / "topic"))
    produce(topic := FolderTopic(folder / "topic"))
    assert values(decode_ticks(topic.read()), "price") == [1.0, 2.0]
    metrics = store_metrics(topic.stream(folder / "progress", "earliest"), folder)
    assert values(metrics.read(), "tick_count") == [2, 2, 2]


def test_consumer_skips_backlog_only_on_first_start(spark, folder):
    topic = FolderTopic(folder / "topic")

    def append_and_consume(offset):
        topic.append_records(
            make_df(spark, "tick_records", [make_record("{}", msg_offset=offset)])
        )
        messages = topic.stream(folder / "progress", start="latest")
        return values(run_to_files("consumed", messages, folder), "msg_offset")

    assert [append_and_consume(offset) for offset in (1, 5, 90)] == [[], [5], [5, 90]]


def test_consumer_can_start_on_empty_topic(spark, folder):
    topic = FolderTopic(folder / "topic")
    with StreamGroup(folder / "progress", processing_time_trigger()) as streams:
        messages = topic.stream(streams.progress)
        streams.to_files("consumed", messages, folder / "consumed")
        streams.catch_up()
        topic.append_records(
            make_df(spark, "tick_records", [make_record("{}", msg_offset=4)])
        )
        streams.catch_up()
    assert values(
        read_committed_files(folder / "consumed", messages), "msg_offset"
    ) == [4]


@pytest.mark.parametrize("streaming, start", [(False, "earliest"), (True, "latest")])
def test_kafka_read_uses_envelope_schema_and_skips_expired_offsets(
    kafka, folder, streaming, start
):
    records = (
        run_to_files("read", kafka.stream(folder), folder)
        if streaming
        else kafka.read()
    )
    assert records.schema == ENVELOPE_SCHEMA
    ((*envelope, options),) = values(records, *ENVELOPE_SCHEMA.names[:5])
    assert envelope == [17, 3, "ticks", b"A"]
    expected_options = {"failondataloss": "false", "startingoffsets": start}
    assert json.loads(options).items() >= expected_options.items()


def test_hot_key_is_split_across_tasks_and_published_in_order(spark, kafka, tmp_path):
    spark.conf.set(SLICE_COUNT_SETTING, "3")
    responses = [make_response(quote(n), n) for n in reversed(range(30))]
    publish_quotes(make_df(spark, "quote_responses", responses), kafka)

    tasks = [
        json.loads(log_path.read_text()) for log_path in sorted(tmp_path.glob("*.json"))
    ]
    sent = [
        (key, tick["current_price"]) for task in tasks for key, tick in task["sent"]
    ]
    assert sent == [("A", price) for price in range(30)]
    assert max(len(task["sent"]) for task in tasks) == 10
    expected_options = {"topic": "ticks", "kafka.acks": "all", "kafka.retries": "9"}
    assert tasks[0]["options"].items() >= expected_options.items()


def test_publish_sends_cold_keys_in_one_job_and_splits_hot_key_burst_across_jobs(spark):
    kafka = KafkaTopic(spark, "unused", "ticks")
    spark.conf.set(SLICE_COUNT_SETTING, "6")
    cold_key_rows = [make_response(quote(n), n, f"Q{n}") for n in range(20)]
    hot_key_rows = [make_response(quote(n), 5, "busy") for n in range(40)]
    jobs = []
    kafka._send = lambda messages: jobs.append(
        [row.request_id for row in messages.collect()]
    )
    publish_quotes(
        make_df(spark, "quote_responses", cold_key_rows + hot_key_rows), kafka
    )
    assert sorted(jobs[0]) == [row["request_id"] for row in cold_key_rows]
    assert sum(jobs[1:], []) == [row["request_id"] for row in hot_key_rows]
    assert max(map(len, jobs[1:])) <= 10


def test_service_uses_broker_and_database_from_session_config(spark, folder):
    # The addresses and user are placeholders; no connection is opened.
    settings = {
        BROKER_SETTING: "broker.example:9092",
        "spark.tapeline.kafka.option.maxOffsetsPerTrigger": "100",
        "spark.tapeline.topic.ticks": "quotes",
        DATABASE_SETTING: "jdbc:postgresql://db.example/prices",
        "spark.tapeline.jdbc.option.user": "writer",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    topic = Service(folder).tick_topic()
    table = Service(folder).metrics_table()
    assert isinstance(topic, KafkaTopic) and isinstance(table, JdbcTable)
    assert (topic.name, topic.options["maxOffsetsPerTrigger"]) == ("quotes", "100")
    assert (table.name, table.properties) == ("stock_aggregates", {"user": "writer"})
