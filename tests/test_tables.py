"""Table sinks: replayed and failed writes, merges, and storage directories."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from tapeline.operators.revisions import (
    STORED_METRICS_SCHEMA,
    to_stored_metrics,
    current_windows,
)
from tapeline.operators.windows import compute_symbol_metrics
from tapeline.plans.bars.jobs import bars_daily_merge
from tapeline.session import default_settings, stream_defaults
from tapeline.sinks.jdbc import JdbcTable
from tapeline.sinks.merges import BarStore, LatestQuoteStore, WindowStore
from tapeline.sinks.parquet import (
    BatchTable,
    DatePartitionedTable,
    SnapshotTable,
    save_snapshot,
)
from tapeline.sinks.revision_table import RevisionTable
from tapeline.sources.schemas import TABLE_SCHEMAS
from tapeline.sources.tables import read_table
from tapeline.storage import resolve_job_folder, get_shared_root
from tests.rows import at, make_df, tick, values, write_tables

DAY = 86_400


def make_ticks_df(spark, *quotes):
    return make_df(spark, "ticks", [tick(*tick_args) for tick_args in quotes])


def make_windows_df(spark, *quotes):
    return to_stored_metrics(
        compute_symbol_metrics(make_ticks_df(spark, *quotes), slide=30)
    )


def with_failing_task(df, column):
    """Append a partition whose task always fails, simulating an unrecoverable executor loss."""
    error_expr = when(spark_partition_id() >= 0, raise_error("lost for good"))
    return df.union(df.repartition(1).withColumn(column, error_expr.cast("double")))


@pytest.fixture(params=["folder", "database"])
def growing_table(request, spark, folder, database_url):
    if request.param == "folder":
        return BatchTable(folder, TABLE_SCHEMAS["ticks"])
    return JdbcTable(
        spark, database_url, "ticks", TABLE_SCHEMAS["ticks"], connections=2
    )


@pytest.fixture
def cluster():
    """Return a stub cluster session with no shared directory configured."""
    context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_table_starts_empty_and_batch_append_is_idempotent(spark, growing_table):
    assert values(growing_table.read()) == []
    df = make_ticks_df(spark, (0.000001, 1.5, "Ö'"), (1, None, None))
    appended = [
        growing_table.append(df, run, batch) for run, batch in [(1, 0), (1, 0), (2, 0)]
    ]
    assert appended == [True, False, True]
    assert values(growing_table.read()) == [
        (*row, run, 0) for row in values(df) for run in (1, 2)
    ]


def test_partially_failed_batch_is_not_visible_and_can_be_retried(spark, growing_table):
    df = make_ticks_df(spark, (0, 1.0))
    with pytest.raises(Exception, match="lost for good"):
        growing_table.append(with_failing_task(df, "price"), 1, 0)
    assert values(growing_table.read()) == []
    assert growing_table.append(df, 1, 0)
    assert values(growing_table.read(), "price") == [1.0]


def test_jdbc_table_rejects_unsafe_table_name(spark):
    with pytest.raises(ValueError, match="not a plain table name"):
        JdbcTable(spark, "jdbc:none", "ticks; DROP TABLE ticks", TABLE_SCHEMAS["ticks"])


def test_snapshot_prunes_old_versions_from_current_run_only(spark, folder):
    df = spark.range(1, numPartitions=1)
    SnapshotTable(folder, df.schema).replace(df)
    table = SnapshotTable(folder, df.schema)
    for version in range(2, 13):
        table.replace(df.withColumn("id", col("id") + version))
    assert values(table.read(), "id") == [12]
    assert folder.numbers("version") == [1, *range(3, 13)]
    table.retire()
    assert folder.numbers("version") == [1, 12]


def test_save_snapshot_creates_no_new_version_for_unchanged_data(spark, folder):
    for count, versions in [(3, [1]), (3, [1]), (4, [1, 2])]:
        assert save_snapshot(spark.range(count), folder).count() == count
        assert folder.numbers("version") == versions


def test_jdbc_append_preserves_existing_table_schema(spark, database_url):
    table = JdbcTable(
        spark, database_url, "stock_aggregates", STORED_METRICS_SCHEMA, connections=2
    )
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in table.schema
    )
    table._run(
        f"CREATE TABLE stock_aggregates ({columns.replace('string', 'VARCHAR(20)')})"
    )
    first = make_windows_df(spark, (0, 1.0), (30, 2.0, None))
    second = make_windows_df(spark, (0, 1), (1, 3))
    appended = [
        table.append(df, 1, batch)
        for df, batch in [(first, 0), (second, 1), (first, 0)]
    ]
    assert appended == [True, True, False]
    assert table.read().columns == STORED_METRICS_SCHEMA.names
    assert values(table.read()) == values(first.union(second))
    assert values(current_windows(table.newest(2)), "avg_price") == [2.0, 2.0]


def test_batch_rejected_by_database_is_not_marked_committed(spark, database_url):
    table = JdbcTable(spark, database_url, "prices", spark.range(0).schema)
    table._run("CREATE TABLE prices (id BIGINT CHECK (id < 2))")
    with pytest.raises(Exception, match="check constraint"):
        table.append(spark.range(3), 1, 0)
    assert table.append(spark.range(2), 1, 0)


def test_jdbc_table_fetches_only_latest_rows(spark, database_url):
    table = JdbcTable(
        spark, database_url, "metrics", STORED_METRICS_SCHEMA, connections=2
    )
    quotes = [(30 * n, 1.0, symbol) for n in range(40) for symbol in ("a", None, "B")]
    table.append(make_windows_df(spark, *quotes), 1, 0)
    assert values(table.newest(4), "window_start") == [at(1140)] * 3 + [at(1170)] * 3
    assert values(table.latest_rows(4), "window_start", "symbol") == [
        (at(1140), "B"),
        *((at(1170), symbol) for symbol in (None, "B", "a")),
    ]
    query = "SELECT COUNT(*) FROM SYS.SYSCONGLOMERATES WHERE conglomeratename = 'METRICS_NEWEST'"
    assert table._number(query) == 1


def test_revision_table_compacts_batches_and_dashboard_read_prunes_old_date_partitions(
    spark, folder
):
    table = RevisionTable(
        folder / "the revisions", STORED_METRICS_SCHEMA, merge_every=2
    )
    assert values(table.read()) == values(table.newest(1)) == []
    for batch in range(5):
        assert table.append(
            make_windows_df(spark, (DAY * (batch // 2), float(batch))), 7, batch
        )
    before = values(table.read(), "run_id", "batch_id", "avg_price")
    table.retire()
    assert (table.folder / "run_id=7").labels("batches") == ["0-3", "4-4"]
    assert not table.append(make_windows_df(spark, (0, 9.0)), 7, 2)
    assert values(table.read(), "run_id", "batch_id", "avg_price") == before
    assert before == [(7, batch, batch) for batch in range(5)]

    latest_df = table.newest(2)
    assert values(current_windows(latest_df, 2), "avg_price") == [3.0, 4.0]
    assert not any(str(at(0).date()) in file for file in latest_df.inputFiles())


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(spark, folder):
    def make_windows(*quotes):
        return to_stored_metrics(
            compute_symbol_metrics(make_ticks_df(spark, *quotes), slide=30)
        )

    store = WindowStore(folder)
    store.upsert(make_windows((0, 1.0, None), (DAY, 2.0, None)))
    with pytest.raises(Exception, match="lost for good"):
        store.upsert(with_failing_task(make_windows((0, 9.0, None)), "avg_price"))
    assert values(store.read(), "avg_price") == [1.0, 2.0]

    store.upsert(make_windows((DAY, 3.0, None)))
    assert values(store.read(), "avg_price", "origin") == [
        (1.0, "inserted"),
        (3.0, "updated"),
    ]
    assert (folder / "version=2").labels("window_date") == [str(at(DAY).date())]


def test_interrupted_load_resumes_and_merges_late_tick_once(spark, folder, monkeypatch):
    late_tick = tick(5, 1.0, received_at=at(2 * DAY))
    ticks = make_df(spark, "ticks", [tick(10, 2.0), tick(20, 6.0), late_tick])
    store = BarStore(folder)
    replace_dates = DatePartitionedTable.replace_dates

    def fail_after_first_load(table, rows, version):
        if table.versions():
            raise InterruptedError
        replace_dates(table, rows, version)

    def read_bar_metrics():
        return values(
            store.read(), "open_price", "close_price", "avg_price", "load_count"
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "replace_dates", fail_after_first_load)
        BarStore(folder).load(ticks)
    assert read_bar_metrics() == [(2.0, 6.0, 4.0, 1)]
    for _ in range(2):
        store.load(ticks)
        assert read_bar_metrics() == [(1.0, 6.0, 3.0, 2)]


def test_date_partitioned_table_rejects_out_of_order_version(spark, folder):
    df = spark.sql("SELECT 1 AS amount, DATE '2025-01-01' AS day")
    table = DatePartitionedTable(folder, df.schema, "day")
    table.replace_dates(df, version=3)
    with pytest.raises(ValueError, match="does not follow"):
        table.replace_dates(df, version=2)


def test_daily_merge_loads_new_days_incrementally(spark, tmp_path):
    def run_job(*ticks):
        data_dir = write_tables(tmp_path / "data", ticks=list(ticks))
        bars = bars_daily_merge(spark, data_dir, str(tmp_path / "output"))
        return values(bars, "open_price", "tick_count", "load_count")

    on_time_tick = tick(10, 2.0)
    late_tick = tick(5, 1.0, received_at=at(DAY))
    assert run_job(on_time_tick) == [(2.0, 1, 1)]
    assert run_job(on_time_tick, late_tick) == [(1.0, 2, 2)]


def test_load_completes_partial_day_and_rejects_backfill_of_loaded_range(
    spark, folder, tmp_path
):
    def load(*ticks):
        store = BarStore(folder)
        store.load(make_df(spark, "ticks", ticks))
        return values(store.read(), "tick_count", "close_price", "load_count")

    first_tick = tick(10, 2.0)
    null_price_tick = tick(DAY, None)
    remaining_ticks = [
        tick(20, 9.0),
        null_price_tick,
        tick(15, 5.0, received_at=at(2 * DAY)),
    ]
    assert load(first_tick) == [(1, 2.0, 1)]
    assert load(first_tick, *remaining_ticks) == [(3, 9.0, 2)]
    assert len(list(tmp_path.glob("*/bar_date=*"))) == 2 and not list(
        tmp_path.glob("_staging*")
    )
    with pytest.raises(ValueError, match="times that are loaded"):
        load(first_tick, *remaining_ticks, tick(12, 1.0))


def test_stale_tick_does_not_overwrite_latest_quote(spark, folder):
    store = LatestQuoteStore(folder)
    store.update(make_ticks_df(spark, (10, 2.0)))
    store.update(make_df(spark, "ticks", [tick(5, 1.0, feed="slow"), tick(20, None)]))
    assert values(store.read(), "price", "feed") == [(2.0, None)]


def test_publish_rejects_existing_directory_and_cleans_up_staging(
    spark, folder, tmp_path
):
    (folder / "taken").create()
    with pytest.raises(FileExistsError):
        folder.publish("taken", spark.range(1).write.parquet)
    assert list(tmp_path.rglob("*")) == [tmp_path / "taken"]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ticks.parquet"):
        read_table(spark, str(tmp_path), "ticks")


def test_job_folder_resolves_under_configured_shared_root(spark):
    assert resolve_job_folder(spark).path.startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_cluster_requires_configured_shared_root(cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster)


def test_cluster_streams_default_to_rocksdb_state_store_and_200_shuffle_partitions(
    cluster,
):
    settings = stream_defaults(cluster, "hdfs://store/progress")
    assert settings["spark.sql.shuffle.partitions"] == "200"
    assert "RocksDB" in settings["spark.sql.streaming.stateStore.providerClass"]


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    spark.conf.set("own", "kept")
    with default_settings(spark, {"own": "ignored", "lent": "used"}):
        assert (spark.conf.get("own"), spark.conf.get("lent")) == ("kept", "used")
    assert (spark.conf.get("own"), spark.conf.get("lent", None)) == ("kept", None)
