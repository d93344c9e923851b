"""Watchlist membership, filtering, alert routing and price movement statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from tapeline.functions.clock import DAY, period_number
from tapeline.operators.joins import join_tiled, join_lookup
from tapeline.operators.profiles import get_latest_profiles
from tapeline.storage import materialize


def get_memberships(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols of each watchlist."""
    return (
        watchlists.select("watchlist_id", "symbol").dropna(subset="symbol").distinct()
    )


def get_watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Return each symbol on any watchlist with its minimum requested `interval_seconds`."""
    min_interval = F.min("interval_seconds").alias("interval_seconds")
    return watchlists.dropna(subset="symbol").groupBy("symbol").agg(min_interval)


def filter_by_watchlists(
    df: DataFrame, watchlists: DataFrame, spread_by: str
) -> DataFrame:
    """Filter a batch or streaming DataFrame to watched symbols; `spread_by` is its id column."""
    symbols = materialize(get_watched_symbols(watchlists).select("symbol"))
    return join_lookup(df, symbols, ["symbol"], "left_semi", spread_by).select(
        df.columns
    )


def route_to_watchlists(
    alerts: DataFrame, watchlists: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Fan out each alert to the watchlists containing its symbol, with the latest company name."""
    company_names = get_latest_profiles(profiles, ["company_name"])
    routes = materialize(
        get_memberships(watchlists).join(company_names, "symbol", "left")
    )
    routed = join_lookup(alerts, routes, ["symbol"], "inner", spread_by="window_start")
    return routed.select("watchlist_id", *alerts.columns, "company_name")


def compute_watchlist_movers(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute the mean change and the best and worst performer per watchlist and window.

    Ties go to the symbol that sorts first.
    """
    members = materialize(get_memberships(watchlists))
    member_counts = members.groupBy("watchlist_id").agg(
        count("*").alias("member_count")
    )
    changes = bars.select(
        "symbol", col("bar_start").alias("window_start"), "change_pct"
    )
    # Co-locating a window's bars lets a watchlist's members be aggregated without shuffling them.
    # If the watchlists are too large to broadcast, the join redistributes the window's bars again.
    by_window = changes.hint("rebalance", "window_start")
    change = col("change_pct")
    moves = (
        join_lookup(by_window, members, ["symbol"], "inner", spread_by="window_start")
        .groupBy("watchlist_id", "window_start")
        .agg(
            count("*").alias("quoted_count"),
            avg(change).alias("avg_change_pct"),
            F.min(struct(-change, "symbol"))["symbol"].alias("best_symbol"),
            F.max(change).alias("best_change_pct"),
            F.min(struct(change, "symbol"))["symbol"].alias("worst_symbol"),
            F.min(change).alias("worst_change_pct"),
        )
    )
    key_cols = moves.columns[:2]
    metric_cols = moves.columns[2:]
    return moves.join(member_counts, "watchlist_id").select(
        *key_cols, "member_count", *metric_cols
    )


def compute_watchlist_correlations(
    bars: DataFrame, bar_seconds: int, watchlists: DataFrame, min_windows: int = 10
) -> DataFrame:
    """Correlate the price changes of each symbol pair on a watchlist over their common windows.

    The correlation is null if either symbol's changes are constant over those windows. Changes are
    packed into one array per symbol and day, so a pair joins one row per day instead of per window.
    """
    daily_changes = materialize(_build_change_arrays(bars, bar_seconds))
    window_counts = daily_changes.groupBy("symbol").agg(
        F.sum("windows").alias("windows")
    )
    eligible = window_counts.filter(col("windows") >= min_windows)
    pairs = _find_watchlist_pairs(
        get_memberships(watchlists).join(eligible, "symbol", "left_semi")
    )

    changes_a = daily_changes.select("symbol", "day", "changes").toDF(
        "symbol_a", "day", "of_a"
    )
    changes_b = changes_a.toDF("symbol_b", "day", "of_b")
    joined_a = join_lookup(
        pairs, changes_a, ["symbol_a"], "inner", spread_by="symbol_b"
    )
    joined = join_lookup(
        joined_a, changes_b, ["symbol_b", "day"], "inner", spread_by="symbol_a"
    )
    aligned = joined.select(
        "symbol_a", "symbol_b", inline(arrays_zip("of_a", "of_b"))
    ).dropna()

    both_vary = (F.min("of_a") < F.max("of_a")) & (F.min("of_b") < F.max("of_b"))
    stddev_product = stddev_pop("of_a") * stddev_pop("of_b")
    correlation = when(both_vary, try_divide(covar_pop("of_a", "of_b"), stddev_product))
    return (
        aligned.groupBy("symbol_a", "symbol_b")
        .agg(count("*").alias("window_count"), correlation.alias("correlation"))
        .filter(col("window_count") >= min_windows)
    )


def _build_change_arrays(bars: DataFrame, bar_seconds: int) -> DataFrame:
    """Build a `changes` array per symbol and `day`, indexed by window and null for empty windows.

    The `windows` column counts the non-empty windows.
    """
    slot = pmod(period_number("bar_start", bar_seconds), lit(DAY // bar_seconds))
    daily_maps = bars.groupBy(
        "symbol", period_number("bar_start", DAY).alias("day")
    ).agg(
        map_from_entries(collect_list(struct(slot, "change_pct"))).alias("by_slot"),
        F.max(slot).alias("last_slot"),
    )
    changes = transform(sequence(lit(0), "last_slot"), lambda i: col("by_slot")[i])
    return daily_maps.select(
        "symbol", "day", size("by_slot").alias("windows"), changes.alias("changes")
    )


def _find_watchlist_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct symbol pairs that share a watchlist.

    The output needs every pair, so the self-join cannot be pruned.
    """
    left = members.withColumnRenamed("symbol", "symbol_a")
    right = members.withColumnRenamed("symbol", "symbol_b")
    pairs = join_tiled(left, right, "watchlist_id", spread_by="symbol_b")
    return pairs.filter("symbol_a < symbol_b").select("symbol_a", "symbol_b").distinct()
