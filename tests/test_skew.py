"""Test that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from tapeline.operators.anchors import anchor_moves
from tapeline.operators.co_spikes import co_spike_groups
from tapeline.operators.components import component_roots
from tapeline.operators.joins import BROADCAST_LIMIT_SETTING, join_tiled, join_lookup
from tapeline.operators.slices import (
    SLICE_KEY,
    SLICE_COUNT_SETTING,
    RunningAggregate,
    Slices,
    WindowFrame,
    with_running_aggregates,
)
from tapeline.operators.tick_stats import find_band_breaches
from tapeline.operators.watchlists import filter_by_watchlists
from tests.compare import assert_same_rows
from tests.rows import make_df, tick, values

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of rows share a key and half of those share `at`."""
    spark.conf.set(SLICE_COUNT_SETTING, "30")
    return spark.range(ROWS).selectExpr(
        "id",
        "if(id % 3 > 0, 'hot', string(id % 500)) AS key",
        "if(id % 3 = 1, 700, pmod(hash(id), 1000)) AS at",
        "nullif(id % 7, 0) AS amount",
    )


def test_slices_split_hot_key_even_with_tied_timestamps(skewed):
    sliced = Slices.measure(skewed, "at", "id", key="key").assign(skewed)
    sizes = values(sliced.groupBy("key", *SLICE_KEY).count(), "count")
    assert sum(sizes) == ROWS
    assert max(sizes) < ROWS / 12


@pytest.mark.parametrize("key", ["key", None])
def test_running_totals_match_window_partitioned_by_key(skewed, key):
    totals = {
        frame.name: RunningAggregate(F.sum, col("amount"), frame)
        for frame in WindowFrame
    }
    actual = with_running_aggregates(
        skewed, ["key"], Slices.measure(skewed, "at", "id", key), **totals
    )
    frames = {
        "BEFORE": "at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        "AFTER": "at DESC, id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        "UP_TO": "at",
        "FROM": "at DESC",
    }
    expected_columns = {
        name: expr(f"sum(amount) OVER (PARTITION BY key ORDER BY {frame_sql})")
        for name, frame_sql in frames.items()
    }
    assert_same_rows(actual, skewed.withColumns(expected_columns))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, capsys, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4)], ["key", "label"]
    )
    for limit, expect_broadcast in (("10000", True), ("100", False)):
        spark.conf.set(BROADCAST_LIMIT_SETTING, limit)
        joined = join_lookup(skewed, lookup, ["key"], how, spread_by="id")
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
        assert_same_rows(joined, skewed.join(lookup, "key", how))


def test_watchlists_are_computed_once_for_sizing_and_join(spark, skewed):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        read_count.add(1)
        yield from batches

    watchlists = spark.range(1, numPartitions=1).select(
        lit("hot").alias("symbol"), lit(60).alias("interval_seconds")
    )
    df = skewed.withColumnRenamed("key", "symbol")
    filtered = filter_by_watchlists(
        df, watchlists.mapInArrow(count_reads, watchlists.schema), "id"
    )
    assert_same_rows(filtered, df.filter("symbol = 'hot'"))
    assert read_count.value == 1


def test_tiled_join_matches_plain_join(spark, skewed):
    small = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), ("none", 4)], ["key", "label"]
    )
    assert_same_rows(
        join_tiled(small, skewed, "key", spread_by="id"), small.join(skewed, "key")
    )


def test_band_breaches_use_aqe_skew_join_for_skewed_minute(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ticks = [tick(n, 100.0 + n) for n in range(5)] + [
        tick(60, 200.0) for _ in range(ROWS)
    ]
    breaches = find_band_breaches(make_df(spark, "ticks", ticks))
    assert breaches.toArrow().num_rows == ROWS
    breaches.explain()
    assert "skew=true" in capsys.readouterr().out


def test_finds_connected_components_in_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
    ]
    roots = dict(
        values(component_roots(spark.createDataFrame(edges, ["one", "other"])))
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_co_spike_groups_match_brute_force_with_market_wide_spike(spark):
    rng = random.Random(8)
    events = {
        f"{i:03d}": {0, *rng.sample(range(1, 900), rng.choice([0, 1, 1, 2, 3, 9]))}
        for i in range(300)
    }
    events |= {f"twin {i}": {0, 1000} for i in range(70)}
    graph = {
        a: {b for b in events if a != b and len(events[a] & events[b]) > 1}
        for a in events
    }
    groups = {symbol: {symbol} for symbol in events}
    for symbol, neighbours in graph.items():
        merged = groups[symbol].union(*(groups[neighbour] for neighbour in neighbours))
        groups |= dict.fromkeys(merged, merged)

    spikes = [
        (symbol, minute * 60, 3.0) for symbol in events for minute in events[symbol]
    ]
    bars = spark.createDataFrame(spikes, ["symbol", "second", "change_pct"])
    bars = bars.withColumn("bar_start", timestamp_seconds("second"))
    assert values(co_spike_groups(bars, quiet_events=3)) == sorted(
        (symbol, len(events[symbol]), len(graph[symbol]), min(group), len(group))
        for symbol, group in groups.items()
    )


@pytest.mark.parametrize("slices", [1, 9])
def test_random_walk_anchors_are_independent_of_slice_count(spark, slices):
    rng, prices = random.Random(6), [100.0]
    while len(prices) < 20_000:
        prices.append(round(prices[-1] + rng.gauss(0, 0.08), 2))
    anchors = prices[:1]
    for price in prices:
        if abs((price - anchors[-1]) / anchors[-1] * 100) > 2:
            anchors.append(price)

    spark.conf.set(SLICE_COUNT_SETTING, str(slices))
    ticks = make_df(
        spark, "ticks", [tick(n, price) for n, price in enumerate(prices)]
    ).withColumns(
        {
            "anchor_price": lit(None).cast("double"),
            "alert_number": lit(None).cast("long"),
        }
    )
    moves = anchor_moves(
        ticks, Slices.measure(ticks, "event_time", "tick_id", key="symbol")
    )
    assert values(moves, "alert_number", "price") == list(enumerate(anchors))
