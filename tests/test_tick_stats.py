"""Per-tick statistics: shuffle counts, and correctness of results regardless of partitioning."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tapeline.functions.clock import HOUR, MINUTE
from tapeline.operators.bars import WINDOWS_PER_TASK_SETTING
from tapeline.operators.slices import SLICE_COUNT_SETTING
from tapeline.operators.tick_stats import (
    TICKS_PER_TASK_SETTING,
    find_band_breaches,
    compute_trailing_stats,
)
from tapeline.plans import get_all_jobs
from tests.compare import assert_same_rows, run_sql_definition
from tests.rows import make_df, tick, values, write_tables

EPOCH = -1_740_996_000


@pytest.fixture
def shuffles_of(capsys):
    """Provide a helper that runs a query and returns each shuffle's columns and the final plan."""

    def get_shuffles(df):
        df.toArrow()
        df.explain("formatted")
        tree, *nodes = capsys.readouterr().out.split("\n\n(")
        final_plan = tree.partition("== Initial Plan ==")[0]
        exchanges = (
            node
            for node in nodes
            if f" Exchange ({node.partition(')')[0]})" in final_plan
        )
        return [node.splitlines()[1] for node in exchanges], final_plan

    return get_shuffles


def make_sparse_ticks(symbols=20, each=150, seconds=3 * HOUR):
    rng = random.Random(5)
    return [
        tick(rng.randrange(seconds), rng.uniform(90, 110), f"S{symbol_index}")
        for symbol_index in range(symbols)
        for _ in range(each)
    ]


def make_edge_case_ticks():
    """Build synthetic ticks with nulls, ties and duplicates near hour and epoch boundaries."""
    rng = random.Random(7)
    offsets = [
        -300.000001,
        -300,
        -299.999999,
        -61,
        -0.000001,
        0,
        0.000001,
        61,
        299.999999,
        300,
    ]
    ticks = [
        tick(
            boundary + offset,
            rng.choice([None, 0.0, -1.0, 4.0, 4.5, 5.0, 5.5, 50.0]),
            symbol,
        )
        for boundary in (0, HOUR, EPOCH, EPOCH - HOUR)
        for offset in offsets * 3
        for symbol in ("A", "a", "A ", "", None)
    ]
    conflicting_duplicates = [{**row, "price": 77.0} for row in ticks[::11]]
    return ticks + ticks[::7] + conflicting_duplicates


def make_tick_burst(count):
    """Build ticks that share one symbol and one timestamp in the last minute of an hour."""
    return [tick(HOUR - 1, 500.0 + n % 97, "A") for n in range(count)]


def count_rows_per_partition(df):
    return values(df.groupBy(spark_partition_id()).count(), "count")


def test_trailing_stats_shuffle_ticks_once_without_replicated_rows(spark, shuffles_of):
    (columns,), _ = shuffles_of(
        compute_trailing_stats(make_df(spark, "ticks", make_sparse_ticks()))
    )
    assert "echo" not in columns


@pytest.mark.parametrize("busy", [0, 1500])
def test_trailing_stats_match_sql_definition_on_edge_cases(spark, tmp_path, busy):
    spark.conf.set(SLICE_COUNT_SETTING, "12")
    data_dir = write_tables(
        tmp_path,
        ticks=make_sparse_ticks() + make_edge_case_ticks() + 2 * make_tick_burst(busy),
    )
    stats = get_all_jobs()["trailing_tick_stats"](spark, data_dir)
    assert_same_rows(stats, run_sql_definition("trailing_tick_stats", data_dir))


@pytest.mark.parametrize("minutes", [1, 7, 90])
def test_trailing_stats_skip_null_event_times_for_any_window_length(spark, minutes):
    spark.conf.set(SLICE_COUNT_SETTING, "2")
    ticks = [tick(n * minutes * MINUTE / 2, n + 1.0) for n in range(200)]
    null_time_tick = tick(0, 999.0, event_time=None)
    stats = compute_trailing_stats(
        make_df(spark, "ticks", [*ticks, null_time_tick]), minutes
    )
    assert values(stats, f"ma_{minutes}min") == [1.0] + [n + 0.5 for n in range(1, 200)]


@pytest.mark.parametrize("symbols", [100, 400])
def test_trailing_stats_partition_size_stays_bounded_as_input_grows(spark, symbols):
    spark.conf.set(TICKS_PER_TASK_SETTING, "300")
    sizes = count_rows_per_partition(
        compute_trailing_stats(
            make_df(spark, "ticks", make_sparse_ticks(symbols, each=15))
        )
    )
    assert sum(sizes) == 15 * symbols
    assert max(sizes) < 450


def test_trailing_stats_spread_tick_burst_across_partitions(spark):
    spark.conf.set(SLICE_COUNT_SETTING, "40")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stats = compute_trailing_stats(
        make_df(spark, "ticks", make_sparse_ticks() + make_tick_burst(3000))
    )
    sizes = count_rows_per_partition(stats.filter("symbol = 'A'"))
    assert sum(sizes) == 3000
    assert max(sizes) < 1000


def test_band_aggregation_reuses_tick_shuffle_from_join(spark, tmp_path, shuffles_of):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_tables(tmp_path, ticks=make_sparse_ticks())
    shuffles, plan = shuffles_of(
        get_all_jobs()["volatility_band_breaches"](spark, data_dir)
    )
    tick_shuffles = [columns for columns in shuffles if "tick_id" in columns]
    assert (len(shuffles), len(tick_shuffles), plan.count("ReusedExchange")) == (
        4,
        2,
        1,
    )
    assert not any("minute" in columns for columns in tick_shuffles)


@pytest.mark.parametrize(
    "busy, windows_per_task", [(0, 500_000), (0, 1000), (1500, 1000)]
)
def test_band_breaches_match_sql_definition_on_edge_cases(
    spark, tmp_path, busy, windows_per_task
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(WINDOWS_PER_TASK_SETTING, str(windows_per_task))
    data_dir = write_tables(
        tmp_path,
        ticks=make_sparse_ticks() + make_edge_case_ticks() + 2 * make_tick_burst(busy),
    )
    expected = run_sql_definition("volatility_band_breaches", data_dir)
    assert expected.num_rows > busy
    assert_same_rows(
        get_all_jobs()["volatility_band_breaches"](spark, data_dir), expected
    )


@pytest.mark.parametrize("minutes", [1, 5])
def test_band_tick_count_excludes_duplicates_and_null_event_times(spark, minutes):
    below_min, at_min = (
        [tick(n, n + 1.0, f"S{count}") for n in range(count)] for count in (4, 5)
    )
    outliers = [
        tick(60, 99.0, "S4"),
        tick(60, 99.0, "S5"),
        tick(0, 9.0, "S4", event_time=None),
    ]
    breaches = find_band_breaches(
        make_df(spark, "ticks", 2 * (below_min + at_min + outliers)), minutes
    )
    assert values(breaches, "symbol", f"ma_{minutes}min") == [("S5", 3.0)]


def test_partition_count_scales_with_band_count(spark):
    spark.conf.set(WINDOWS_PER_TASK_SETTING, "1000")
    assert (
        len(
            count_rows_per_partition(
                find_band_breaches(make_df(spark, "ticks", make_sparse_ticks()))
            )
        )
        >= 9
    )
