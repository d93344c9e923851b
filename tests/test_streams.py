"""Test streaming across micro-batches: late data, state, restarts, failures and shutdown."""

import os
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.operators import windows
from tapeline.operators.messages import decode_prices
from tapeline.operators.revisions import STORED_METRICS_SCHEMA
from tapeline.plans import get_all_jobs
from tapeline.sinks.jdbc import JdbcTable
from tapeline.sinks.parquet import BatchTable
from tapeline.sources.replay import Replay
from tapeline.sources.schemas import TABLE_SCHEMAS
from tapeline.sources.tables import stream_table
from tapeline.streaming import tick_streams
from tapeline.streaming.drills import replay_with_crash
from tapeline.streaming.group import StreamGroup, processing_time_trigger
from tapeline.streaming.live import start_live_analytics, start_whole_board
from tapeline.streaming.move_alerts import passed_over_ticks, start_move_alerts
from tapeline.streaming.relay import Relay
from tapeline.streaming.runners import read_committed_files, run_to_files, run_to_table
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_df,
    quote,
    make_response,
    tick,
    make_tick_record,
    values,
    write_tables,
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamInput:
    """File-based streaming source for an input table, written one batch at a time by tests."""

    def __init__(self, folder, table="ticks"):
        self.folder = (folder / "feed").create()
        self.table = table

    def stream(self):
        reader = self.folder.spark.readStream.schema(TABLE_SCHEMAS[self.table])
        return reader.option("recursiveFileLookup", "true").parquet(self.folder.path)

    def send(self, *rows):
        writer = make_df(self.folder.spark, self.table, rows).coalesce(1).write
        self.folder.publish(f"batch={len(self.folder.labels('batch'))}", writer.parquet)

    def play(self, streams, *batches):
        for rows in batches:
            self.send(*rows)
            streams.catch_up()


@pytest.fixture(autouse=True)
def little_state(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "1")


@pytest.fixture
def feed(folder):
    return StreamInput(folder)


@pytest.fixture
def streams(folder):
    with StreamGroup(folder / "progress", processing_time_trigger()) as group:
        yield group


def count_state_rows(streams):
    progress = {
        query.name: [report for report in query.recentProgress if report.stateOperators]
        for query in streams.queries
    }
    return {
        name: reports[-1].stateOperators[0].numRowsTotal
        for name, reports in progress.items()
        if reports
    }


def test_spike_is_emitted_once_on_window_close_and_ignores_late_ticks(
    folder, feed, streams
):
    spikes = windows.price_spikes(feed.stream())
    streams.to_files("spikes", spikes, folder / "spikes")
    feed.play(streams, [tick(10, 100.0), tick(119, 100.0)], [tick(50, 103.0)])
    assert values(read_committed_files(folder / "spikes", spikes)) == []

    feed.play(streams, [tick(120, 100.0)], [tick(55, 999.0)])
    emitted = read_committed_files(folder / "spikes", spikes)
    assert values(emitted, "window_start", "end_price") == [(at(0), 103.0)]
    assert count_state_rows(streams) == {"spikes": 2}


def test_metrics_append_only_updated_windows(folder, feed, streams):
    metrics = windows.compute_symbol_metrics(feed.stream())
    table = BatchTable(folder / "metrics", metrics.schema)
    streams.to_table("metrics", metrics, table)
    feed.play(streams, [tick(5, 1.0)], [tick(25, 3.0)])
    assert values(table.read(), "period_start", "avg_price") == [
        (at(-20), 1.0),
        (at(-10), 1.0),
        (at(0), 1.0),
        (at(0), 2.0),
        (at(10), 3.0),
        (at(20), 3.0),
    ]


def test_board_is_queryable_while_running_and_accepts_late_ticks(
    spark, folder, feed, streams, capsys
):
    movers = windows.top_movers(feed.stream())
    order = windows.top_movers_order()
    streams.to_board("top_movers", movers, folder / "top", console=True, order=order)
    assert spark.sql("SELECT * FROM top_movers").isEmpty()

    long_symbol = "L" * 40
    feed.play(streams, [tick(300 * n, 100.0, long_symbol) for n in range(30)])
    assert capsys.readouterr().out.count(long_symbol) == 20

    feed.play(streams, [tick(901, 150.0, long_symbol)])
    changes = [
        row.change_pct for row in spark.sql("SELECT * FROM top_movers").collect()
    ]
    assert changes == [50.0] + [0.0] * 29


def test_metrics_sql_table_stores_two_windows_per_state_row(spark, folder, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ticks=[tick(10 * n, 1.0) for n in range(10)]
    )
    get_all_jobs()["stream_metrics_sql_table"](spark, data_dir, folder.path)
    state = spark.read.format("statestore").load(
        (folder / "progress" / "stock_metrics").path
    )
    assert (spark.table("stock_metrics").count(), state.count()) == (12, 6)
    assert spark.table("stock_metrics").columns == STORED_METRICS_SCHEMA.names


@pytest.mark.parametrize("seconds, slide", [(30, 10), (25, 7)])
def test_paired_metrics_match_unpaired_for_edge_cases_and_late_ticks(
    folder, feed, streams, seconds, slide
):
    def start_board(name, paired):
        metrics = windows.compute_symbol_metrics(
            feed.stream(), seconds, slide, lateness=None, paired=paired
        )
        return streams.to_board(name, metrics, folder / name)

    unpaired = start_board("single", False)
    paired = start_board("paired", True)
    # Synthetic data covering window boundaries, ties, nulls and a pre-epoch timestamp.
    quotes = [
        (0, 1.0),
        (0, 2.0),
        (9.999999, None),
        (10, 0.0),
        (30, -3.0),
        (115, None),
        (-2e9, 4.0),
    ]
    ticks = [
        tick(*args, symbol, percent_change=1.5)
        for args in quotes
        for symbol in ("A", None)
    ]
    edge_cases = [tick(0, 7.0, tick_id=-(2**63)), tick(5, 8.0, event_time=None)]
    feed.play(streams, ticks[::3] + ticks[1::3], ticks[2::3] + ticks[:4] + edge_cases)
    assert 0 in values(unpaired.read(), "tick_count")
    assert_same_rows(paired.read(), unpaired.read())


def test_paired_metrics_reject_watermark(feed):
    with pytest.raises(ValueError, match="never close"):
        windows.compute_symbol_metrics(feed.stream(), paired=True)


def test_moving_averages_board_updates_state_once_per_batch(folder, streams):
    topic = StreamInput(folder, "tick_records")
    board = start_whole_board(
        streams, "moving_averages", decode_prices(topic.stream()), folder
    )
    topic.play(streams, [make_tick_record(0, 1.0)], [make_tick_record(60, 3.0)])
    assert values(board.read(), "ma_5min") == [1.0, 2.0, 2.0, 2.0, 2.0, 3.0]
    assert count_state_rows(streams) == {"moving_averages": 2}


@pytest.mark.parametrize("whole_boards", [True, False])
def test_live_analytics_resume_and_retain_old_state_only_for_whole_boards(
    folder, whole_boards
):
    topic = StreamInput(folder, "tick_records")

    def run(*records):
        topic.send(*records)
        with StreamGroup(folder / "progress") as group:
            outputs = start_live_analytics(
                group, topic.stream(), folder, whole_boards=whole_boards
            )
            group.wait()
            return outputs, count_state_rows(group)

    run(
        make_tick_record(10, 100.0),
        make_tick_record(20, 110.0),
        make_tick_record(3600, 100.0),
    )
    outputs, state = run(make_tick_record(30, 200.0), make_tick_record(3601, 101.0))

    first_change = 100.0 if whole_boards else 10.0
    movers = values(outputs.top_movers.read(), "window_start", "change_pct")
    assert movers == [(at(0), first_change), (at(3600), 1.0)]
    assert values(outputs.price_spikes.read(), "change_pct") == [10.0]
    assert values(
        outputs.moving_averages.read(), "window_start", "change_pct_5min"
    ) == [
        (at(minute_start + offset), change)
        for minute_start, change in ((0, first_change), (3600, 1.0))
        for offset in range(-240, 1, 60)
    ]
    assert (state["moving_averages"], state["top_movers"]) == (
        (2, 2) if whole_boards else (5, 1)
    )
    assert (state["metrics"], state["price_spikes"]) == (3, 1)


def test_live_metrics_are_written_to_jdbc_table(spark, folder, database_url):
    topic = StreamInput(folder, "tick_records")
    topic.send(make_tick_record(1, 10.0), make_tick_record(2, 11.0))
    table = JdbcTable(
        spark, database_url, "metrics", STORED_METRICS_SCHEMA, connections=2
    )
    with StreamGroup(folder / "progress") as group:
        start_live_analytics(group, topic.stream(), folder, metrics_table=table)
        group.wait()
    stored = values(table.read(), "window_start", "period_change_pct")
    assert stored == [(at(start), 10.0) for start in (-20, -10, 0)]


def test_shared_stream_fans_out_to_concurrent_sinks(folder, feed, streams):
    shared = streams.share("shared", feed.stream().select("price"), folder / "shared")
    for name in ("one", "other"):
        streams.to_files(name, shared, folder / name)
    feed.play(streams, [tick(0, 1.0)], [tick(1, 2.0)])
    for name in ("one", "other"):
        assert values(read_committed_files(folder / name, shared), "price") == [
            1.0,
            2.0,
        ]


def test_shared_stream_excludes_rows_from_previous_run(folder):
    for run_name, price in (("first", 1.0), ("second", 2.0)):
        feed = StreamInput(folder / run_name)
        feed.send(tick(0, price))
        with StreamGroup(folder / run_name / "progress") as group:
            shared = group.share("shared", feed.stream(), folder / "shared")
            group.to_files("copy", shared, folder / run_name / "copy")
            group.wait()
        assert values(
            read_committed_files(folder / run_name / "copy", shared), "price"
        ) == [price]


def test_replay_of_written_but_uncommitted_batch_is_idempotent(spark, folder):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    ticks = make_df(spark, "ticks", [tick(second, 1.0) for second in (1, 4, 7)])
    replay = Replay.by_ranges(ticks, "event_time", 3, folder / "replay")
    moves = windows.compute_price_moves(replay.stream())
    table = BatchTable(folder / "moves", moves.schema)
    replay_with_crash("moves", moves, table, replay, folder / "progress")
    assert values(table.read(), "tick_count") == [1, 2, 3]


def test_directory_table_streams_each_file_once(spark, folder, tmp_path):
    def add_file_and_run(price):
        ticks = make_df(spark, "ticks", [tick(0, price)])
        ticks.write.mode("append").parquet(str(tmp_path / "ticks.parquet"))
        copied = run_to_files(
            "copy", stream_table(spark, str(tmp_path), "ticks"), folder
        )
        return values(copied, "price")

    assert [add_file_and_run(price) for price in (1.0, 2.0)] == [[1.0], [1.0, 2.0]]


def test_new_checkpoint_location_gets_higher_run_id(folder):
    first_id = StreamGroup(folder / "first").run_id
    assert (
        StreamGroup(folder / "first").run_id
        == first_id
        < StreamGroup(folder / "second").run_id
    )


def test_query_failure_stops_all_queries_in_group(spark, folder, feed):
    def fail(batch_df, batch_id):
        raise ValueError("the disk is full")

    feed.send(tick(0, 1.0))
    with (
        pytest.raises(StreamingQueryException, match="the disk is full"),
        StreamGroup(folder / "progress", processing_time_trigger()) as group,
    ):
        group.to_files("healthy", feed.stream(), folder / "healthy")
        group.for_each_batch("broken", feed.stream(), "append", fail)
        group.wait()
    assert spark.streams.active == []


def test_graceful_shutdown_completes_current_batch(spark, folder, feed):
    table = BatchTable(folder / "ticks", TABLE_SCHEMAS["ticks"])

    def request_stop_and_sleep(batch_df):
        group.request_stop()
        time.sleep(0.5)
        return batch_df

    feed.send(tick(0, 1.0))
    with StreamGroup(folder / "progress", processing_time_trigger()) as group:
        group.to_table("ticks", feed.stream(), table, finish=request_stop_and_sleep)
        group.to_console("summary", windows.price_summary(feed.stream()))
        group.wait()
    assert spark.streams.active == []
    assert values(table.read(), "price") == [1.0]


def test_deduplicates_across_restarts_and_evicts_expired_state(folder, feed, streams):
    deduplicated = tick_streams.distinct_ticks(feed.stream())
    feed.send(tick(0, 0.0), tick(0, 2.0), tick(0, 2.0), tick(0, None, None))
    assert values(run_to_table("unique", deduplicated, folder), "price") == [
        None,
        0.0,
        2.0,
    ]

    table = BatchTable(folder / "unique", deduplicated.schema)
    streams.to_table("unique", deduplicated, table)
    feed.play(streams, [tick(0, -0.0), tick(0, None, None), tick(121, 3.0)])
    assert values(table.read(), "price") == [None, 0.0, 2.0, 3.0]
    assert count_state_rows(streams) == {"unique": 1}


def test_session_spans_batches_and_gap_of_exactly_one_minute(folder, feed, streams):
    sessions = tick_streams.sessionize_ticks(feed.stream())
    streams.to_files("bursts", sessions, folder / "bursts")
    feed.play(
        streams,
        [tick(0, 1.0)],
        [tick(60, 2.0), tick(120.000001, 3.0), tick(180, 4.0, "B")],
    )
    emitted = read_committed_files(folder / "bursts", sessions)
    assert values(emitted, "first_time", "last_time", "close_price") == [
        (at(0), at(60), 2.0)
    ]


def test_anchors_persist_across_restarts_and_redelivered_tick_emits_no_alert(
    folder, feed
):
    def run(*ticks):
        feed.send(*ticks)
        with StreamGroup(folder / "progress") as group:
            alerts = start_move_alerts(group, feed.stream(), folder)
            group.wait()
        return values(alerts.read(), "alert_number", "anchor_price", "price")

    first_tick = tick(0, 100.0)
    assert run(first_tick, tick(1, 103.0), tick(2, 104.5)) == [(1, 100.0, 103.0)]
    assert run(first_tick, tick(3, 105.5)) == [(1, 100.0, 103.0), (2, 103.0, 105.5)]
    assert len(run(tick(2.5, 999.0))) == 2
    assert values(passed_over_ticks(folder).read(), "price") == [100.0, 999.0]


@pytest.fixture
def resumed(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the input tables and starts or resumes a job.

    The function's `streams` attribute holds the `StreamGroup` from the latest run.
    """
    original_stop = StreamGroup.stop

    def capture_and_stop(group):
        run.streams = group
        original_stop(group)

    def run(job_name, **tables):
        for table, rows in tables.items():
            path = str(tmp_path / f"{table}.parquet")
            make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(path)
        return get_all_jobs()[job_name](spark, str(tmp_path), str(tmp_path / "output"))

    monkeypatch.setattr(StreamGroup, "stop", capture_and_stop)
    return run


@pytest.mark.parametrize(
    "job, figure, closed, most_state",
    [
        ("stream_bar_rollup", "tick_count", [2], 1),
        ("stream_quote_tick_match", "tick_avg", [105.0], 1),
        ("stream_watchlist_alerts", "change_pct", [10.0], 1),
        ("stream_gainers_losers", "change_pct", [10.0], 1),
        ("stream_moving_averages_15min", "ma_15min", [105.0] * 15, 15),
        ("stream_price_spikes", "end_price", [110.0], 1),
    ],
)
def test_window_aggregates_across_batches_emits_once_and_evicts_state(
    resumed, job, figure, closed, most_state
):
    def run(*quotes):
        tables = {"ticks": [tick(*args) for args in quotes]}
        if job == "stream_quote_tick_match":
            tables["quote_responses"] = [
                make_response(quote(price), second) for second, price in quotes
            ]
        elif job == "stream_watchlist_alerts":
            entry = {"watchlist_id": 1, "symbol": "A", "interval_seconds": 5}
            tables |= {"watchlists": [entry], "company_profiles": []}
        elif job in ("stream_moving_averages_15min", "stream_price_spikes"):
            tables = {"tick_records": [make_tick_record(*args) for args in quotes]}
        return values(resumed(job, **tables), figure)

    assert run((1, 100.0)) == []
    assert run((2, 110.0), (7200, 100.0)) == closed
    assert run((3, 999.0), (7201, 100.0)) == closed
    (query,) = resumed.streams.queries
    assert (
        sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        == most_state
    )


def test_pre_epoch_ticks_are_not_dropped_as_late(spark, tmp_path):
    timestamps = [
        datetime(1901, 1, 1),
        datetime(1969, 12, 31, 23),
        datetime(1970, 1, 1),
        at(0),
    ]
    data_dir = write_tables(
        tmp_path, ticks=[tick(0, 1.0, event_time=ts) for ts in timestamps]
    )
    assert (
        values(get_all_jobs()["stream_dedup_ticks"](spark, data_dir), "event_time")
        == timestamps
    )
    assert get_all_jobs()["stream_metrics_to_topic"](
        spark, data_dir
    ).count() == 3 * len(timestamps)


def test_reads_late_arriving_file_with_nine_day_old_mtime(spark, folder, tmp_path):
    def add_file_and_run(price, days_old):
        table_path = tmp_path / "ticks.parquet"
        existing_files = set(table_path.glob("*.parquet"))
        make_df(spark, "ticks", [tick(0, price)]).write.mode("append").parquet(
            str(table_path)
        )
        for file in set(table_path.glob("*.parquet")) - existing_files:
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        return values(
            run_to_files("copy", stream_table(spark, str(tmp_path), "ticks"), folder)
        )

    assert [len(add_file_and_run(*args)) for args in [(1.0, 0), (2.0, 9)]] == [1, 2]


def test_relay_retains_batches_until_consumed_by_slowest_reader(spark, folder):
    relay = Relay("shared", folder / "relay", spark.range(0).schema)

    def run_reader(name):
        with StreamGroup(folder / "progress") as group:
            group.to_files(name, relay.stream(), folder / name)
            group.wait()
        return group.queries[0]

    def write_batches(*batch_ids):
        for batch_id in batch_ids:
            relay.land(spark.range(batch_id, batch_id + 1), batch_id)

    write_batches(0, 1)
    slow_query = run_reader("slow")
    write_batches(2, 3, 3)
    relay.retire([fast_query := run_reader("quick"), slow_query])
    assert (folder / "relay").numbers("relayed_batch") == [1, 2, 3]
    relay.retire([fast_query, run_reader("slow")])
    assert (folder / "relay").numbers("relayed_batch") == [3]
    assert values(read_committed_files(folder / "slow", relay.stream()), "id") == [
        0,
        1,
        2,
        3,
    ]


def test_replay_has_no_empty_batches_despite_time_gaps_and_tied_timestamps(
    spark, folder
):
    ticks = [tick(86_400 * day, 1.0) for day in (0, *[1] * 20, 4)]
    replay = Replay.by_ranges(make_df(spark, "ticks", ticks), "event_time", 3, folder)
    assert replay.pending() == [0, 1, 2]


@pytest.mark.parametrize(
    "job, ends",
    [
        ("live_analytics_job", ("open_price", "close_price")),
        ("stream_moving_averages", ("open_5min", "close_5min")),
        ("stream_price_spikes", ("start_price", "end_price")),
        ("stream_metrics_to_table", ("period_open", "period_close")),
        ("stream_top_movers", ("start_price", "current_price")),
    ],
)
def test_breaks_ties_by_partition_and_offset_without_sorting_ticks(
    resumed, capsys, job, ends
):
    sort_keys = [
        (5, 2**40, 0),
        (5, 0, 2**62),
        (5, 0, 2**62 + 1),
        (6, 0, 2**63 - 1),
        (6, 1, -9),
    ]
    records = [
        make_tick_record(
            second, float(price), partition_id=partition, msg_offset=offset
        )
        for price, (second, partition, offset) in enumerate(
            [*sort_keys, (6, 1, -(2**63))], 1
        )
    ]
    result = resumed(
        job,
        tick_records=[
            *records,
            make_tick_record(7, None),
            make_tick_record(900, 1.0, "B"),
        ],
    )
    assert set(values(result.filter("symbol = 'A'"), *ends)) == {(2.0, 5.0)}

    for query in resumed.streams.queries:
        query.explain()
    sort_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "SortAggregate" in line
    ]
    assert not any("_by(price#" in line for line in sort_nodes)


def test_live_analytics_print_and_return_top_movers_by_descending_gain(folder, capsys):
    topic = StreamInput(folder, "tick_records")
    closes = {"FLAT": 100, "NONE": None, "DOWN": 90, "UP": 120}
    opens = [
        make_tick_record(1, price and 100, symbol) for symbol, price in closes.items()
    ]
    topic.send(
        *opens,
        *(make_tick_record(2, price, symbol) for symbol, price in closes.items()),
    )
    with StreamGroup(folder / "progress") as group:
        outputs = start_live_analytics(
            group, topic.stream(), folder, whole_boards=False, console=True
        )
        group.wait()
    expected_order = ["UP", "FLAT", "DOWN", "NONE"]
    assert [row.symbol for row in outputs.top_movers.read().collect()] == expected_order
    console_output = capsys.readouterr().out.partition("top_movers, batch 0")[2]
    assert sorted(closes, key=console_output.index) == expected_order
