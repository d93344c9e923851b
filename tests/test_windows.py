"""Batch window aggregations: edge cases and Spark query plans."""

import random
import re
import statistics

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tapeline.functions.clock import DAY, HOUR, MINUTE
from tapeline.operators import windows
from tapeline.operators.bars import WINDOWS_PER_TASK_SETTING, price_bars, windowed_bars
from tapeline.plans import get_all_jobs
from tapeline.sources.tables import PARSE_TASKS_SETTING, read_table
from tests.compare import assert_same_rows
from tests.rows import at, make_df, tick, values, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("seconds", [60, 1800, 3600])
def test_open_and_close_order_by_event_time_then_id_and_skip_null_prices(
    spark, seconds
):
    ticks = [
        tick(50, None),
        tick(40, 6.5, tick_id=2**62 - 1),
        tick(40, 6.0, tick_id=2**62),
        tick(40, 7.0, tick_id=2**62 + 1),
        tick(10, 4.0, tick_id=1),
        tick(10, 5.0, tick_id=-(2**63)),
        tick(0, None),
    ]
    moves = windows.compute_price_moves(make_df(spark, "ticks", ticks), seconds)
    assert values(moves) == [(at(0), "A", 5.0, 7.0, 7.0, 4.0, 7, 40.0)]


def test_spike_requires_absolute_change_over_two_percent_from_nonzero_price(spark):
    series = {
        "exact": (100, 102),
        "up": (100, 102.01),
        "down": (100, 97),
        "zero": (0, 1),
    }
    ticks = [
        tick(n, price, symbol)
        for symbol, prices in series.items()
        for n, price in enumerate(prices)
    ]
    assert values(windows.price_spikes(make_df(spark, "ticks", ticks)), "symbol") == [
        "down",
        "up",
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    movers = windows.compute_movers(
        make_df(spark, "ticks", [tick(299.999999, 1.0), tick(300, 2.0)])
    )
    assert values(movers, "window_start", "start_price") == [
        (at(0), 1.0),
        (at(300), 2.0),
    ]


def test_tick_is_assigned_to_every_overlapping_sliding_window(spark):
    ticks = make_df(spark, "ticks", [tick(25, 3.0)])
    averages = values(windows.moving_averages(ticks), "window_start", "window_end")
    assert averages == [(at(start), at(start + 300)) for start in range(-240, 1, 60)]
    metrics = windows.compute_symbol_metrics(ticks)
    assert values(metrics, "period_start", "price_stddev", "period_change_pct") == [
        (at(start), None, 0.0) for start in (0, 10, 20)
    ]
    assert values(price_bars(ticks, 25, 10), "bar_start") == [at(10), at(20)]


def test_ticks_with_null_symbol_and_price_form_group_with_null_price_metrics(spark):
    ticks = make_df(spark, "ticks", [tick(1, None, None), tick(2, None, None)])
    assert values(windows.price_summary(ticks)) == [
        (at(0), at(30), None, None, 2, None, None)
    ]
    assert (
        values(windows.compute_symbol_metrics(ticks), "tick_count", "avg_price")
        == [(0, None)] * 3
    )


def test_volatility_is_numerically_stable_for_large_prices_with_small_moves(spark):
    prices = [1e7 + cents / 100 for cents in (1, 4, 2, 2, 9, 5, 7)]
    ticks = make_df(
        spark, "ticks", [tick(41 * n, price) for n, price in enumerate(prices)]
    )
    full_windows = windows.moving_averages(ticks).filter("count_5min = 7")
    assert values(full_windows, "volatility_5min") == [
        pytest.approx(statistics.stdev(prices), rel=1e-6)
    ]


def test_bars_merged_from_panes_match_direct_aggregation_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [
        tick(rng.randrange(200), rng.choice([None, rng.random()]), rng.choice("AB"))
        for _ in range(500)
    ]
    expected = windowed_bars(make_df(spark, "ticks", rows), 30, 10).drop("window")
    rng.shuffle(rows)
    actual = price_bars(make_df(spark, "ticks", rows).repartition(7), 30, 10)
    assert_same_rows(actual.select(expected.columns), expected)


@pytest.mark.parametrize(
    "seconds, slide", [(30, 10), (900, 60), (77, 11), (3 * DAY, 6 * HOUR)]
)
def test_windows_spanning_midnight_are_emitted_once_and_include_both_days(
    spark, seconds, slide
):
    rng, midnight = random.Random(2), 14 * HOUR
    rows = [
        tick(midnight + rng.randrange(-2 * seconds, 2 * seconds), rng.random(), symbol)
        for symbol in ["A", "B", None] * 60
    ]
    ticks = make_df(spark, "ticks", rows)
    expected = windowed_bars(ticks, seconds, slide).drop(
        "window", "first_tick", "last_tick"
    )
    assert_same_rows(
        price_bars(ticks, seconds, slide).select(expected.columns), expected
    )


def count_rows_per_partition(df):
    return values(df.groupBy(spark_partition_id()).count(), "count")


@pytest.mark.parametrize("symbols", [10, 40])
def test_moving_averages_partition_size_stays_bounded_as_input_grows(spark, symbols):
    spark.conf.set(WINDOWS_PER_TASK_SETTING, "600")
    ticks = [
        tick(n * 15 * MINUTE, 1.0, str(symbol))
        for symbol in range(symbols)
        for n in range(20)
    ]
    sizes = count_rows_per_partition(
        windows.moving_averages(make_df(spark, "ticks", ticks), minutes=15)
    )
    assert sum(sizes) == 15 * len(ticks)
    assert max(sizes) <= 600


def test_moving_averages_write_avoids_small_files_per_task_and_date(spark, tmp_path):
    spark.conf.set(WINDOWS_PER_TASK_SETTING, "300")
    ticks = [
        tick(day * DAY, 1.0, str(symbol)) for symbol in range(40) for day in range(5)
    ]
    output_df = get_all_jobs()["moving_averages_15min"](
        spark, write_tables(tmp_path, ticks=ticks)
    )
    assert output_df.count() == 3000
    assert len(output_df.inputFiles()) == 10


@pytest.mark.parametrize("days", [10, 40])
def test_symbol_metrics_spread_long_single_symbol_history_across_partitions(
    spark, days
):
    spark.conf.set(WINDOWS_PER_TASK_SETTING, "120")
    ticks = [tick(day * DAY + n * 30, 1.0) for day in range(days) for n in range(20)]
    sizes = count_rows_per_partition(
        windows.compute_symbol_metrics(make_df(spark, "ticks", ticks))
    )
    assert sum(sizes) == 3 * len(ticks)
    assert max(sizes) <= 120


@pytest.mark.parametrize("panes, tasks", [(50, 5), (200, 20)])
def test_only_stages_sized_by_window_count_have_two_hash_aggregates(
    spark, plan_of, panes, tasks
):
    spark.conf.set(WINDOWS_PER_TASK_SETTING, "30")
    ticks = make_df(spark, "ticks", [tick(n * 10, 1.0) for n in range(panes)])
    plan = plan_of(windows.compute_symbol_metrics(ticks))
    assert [stage.count(") HashAggregate") for stage in plan.split(") Exchange")] == [
        1,
        1,
        2,
        2,
    ]
    assert re.findall(r"partitioning\(.*, (\d+)\)", plan)[1:] == [str(tasks)] * 2


def test_repartitioned_panes_preserve_tick_id_order_across_int64_range(spark):
    spark.conf.set(WINDOWS_PER_TASK_SETTING, "60")
    rng = random.Random(3)
    rows = [
        tick(
            rng.randrange(0, 30, 5), rng.choice([None, rng.random()]), symbol, tick_id=n
        )
        for id_offset, symbol in enumerate([None, *"ABCDEFGHIJKLMNOPQRS"])
        for n in range(-(2**63) + id_offset, 2**63, 2**61)
    ]
    ticks = make_df(spark, "ticks", rows + rows[:20])
    expected = windowed_bars(ticks, 30, 10).drop("window")
    assert_same_rows(price_bars(ticks, 30, 10).select(expected.columns), expected)


def test_view_prunes_columns_and_pushes_down_symbol_filter(spark, table_sets, plan_of):
    averages = windows.moving_averages(read_table(spark, table_sets["sample"], "ticks"))
    plan = plan_of(averages.filter(col("symbol") == "A"))
    assert "EqualTo(symbol,A)" in plan
    assert (
        "struct<tick_id:bigint,symbol:string,price:double,event_time:timestamp>" in plan
    )


def test_ticks_are_preaggregated_before_first_shuffle_and_never_sorted(
    spark, table_sets, plan_of
):
    plan = plan_of(
        windows.compute_symbol_metrics(read_table(spark, table_sets["sample"], "ticks"))
    )
    assert plan.index(") HashAggregate") < plan.index(") Exchange")
    assert "Sort" not in plan


@pytest.mark.parametrize(
    "name, step",
    [
        ("dashboard_latest_windows", "TakeOrderedAndProject"),
        ("dashboard_current_windows", "TakeOrderedAndProject"),
        ("top_gainers_losers", "WindowGroupLimit"),
    ],
)
def test_top_n_queries_apply_limit_per_partition(
    spark, table_sets, plan_of, name, step
):
    assert step in plan_of(get_all_jobs()[name](spark, table_sets["sample"]))


@pytest.mark.parametrize(
    "name", ["volatility_band_breaches", "tick_volume_profile", "market_beta"]
)
def test_both_join_sides_share_one_tick_scan(spark, table_sets, plan_of, name):
    df = get_all_jobs()[name](spark, table_sets["sample"])
    df.toArrow()
    final_plan = plan_of(df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


@pytest.mark.parametrize(
    "name, column",
    [
        ("quote_tick_divergence", "event_time"),
        ("dashboard_current_windows", "window_start"),
    ],
)
def test_time_range_filter_is_pushed_down_to_scan(
    spark, table_sets, plan_of, name, column
):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    assert f"GreaterThanOrEqual({column}," in plan_of(
        get_all_jobs()[name](spark, table_sets["sample"])
    )


def test_messages_are_repartitioned_for_parsing_only_when_configured(
    spark, table_sets, plan_of
):
    assert "Exchange" not in plan_of(
        read_table(spark, table_sets["awkward"], "tick_records")
    )
    spark.conf.set(PARSE_TASKS_SETTING, "4")
    assert "Exchange" in plan_of(
        read_table(spark, table_sets["awkward"], "tick_records")
    )
