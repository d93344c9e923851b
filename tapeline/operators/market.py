"""Cross-sectional analytics: rankings, market breadth, industry moves and market betas.

All take bars as input. A period has a row for every symbol, so they avoid sorting it in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lag,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    var_pop,
    when,
)

from tapeline.functions.clock import utc_date
from tapeline.functions.prices import clip_pct, pct_change
from tapeline.operators.profiles import join_profiles_as_of
from tapeline.operators.slices import (
    RunningAggregate,
    Slices,
    WindowFrame,
    with_running_aggregates,
)
from tapeline.storage import materialize

# A series with variance below this threshold is treated as constant.
_VARIANCE_EPSILON = 1e-12


def gainers_and_losers(bars: DataFrame, places: int = 5) -> DataFrame:
    """Return the top gainers and losers per window, breaking ties by ascending symbol.

    Spark pushes the `row_number` limit below the shuffle, so each task sends only its top rows.
    """
    change = col("change_pct")
    rank_window = Window.partitionBy("bar_start", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        bars.filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            col("bar_start").alias("window_start"),
            "side",
            "place",
            "symbol",
            col("open_price").alias("start_price"),
            col("close_price").alias("current_price"),
            change,
        )
    )


def daily_summary(daily_bars: DataFrame) -> DataFrame:
    """Return daily bars with gap and change from the prior close, ranked by change per date."""
    prior_close = lag("close_price").over(
        Window.partitionBy("symbol").orderBy("bar_start")
    )
    changes = materialize(
        daily_bars.select(
            "symbol",
            utc_date("bar_start").alias("trade_date"),
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "tick_count",
            prior_close.alias("prior_close"),
        ).withColumns(
            {
                "gap_pct": pct_change("prior_close", "open_price"),
                "change_pct": pct_change("prior_close", "close_price"),
            }
        )
    )
    ranks = _ranked_changes(changes, "trade_date").select(
        "trade_date", "change_pct", (col("greater") + 1).cast("int").alias("mover_rank")
    )
    ranked = changes.join(ranks, ["trade_date", "change_pct"], "left")
    return ranked.select(*changes.columns, "mover_rank")


def market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged symbols per window.

    The result also includes the median change and the intraday advance-decline line.
    """
    changes = materialize(
        bars.select(col("bar_start").alias("window_start"), "change_pct")
    )
    change = col("change_pct")
    count = col("equal")
    # A change is a median if at most half of the symbols lie on either side of it.
    is_median = F.abs(col("greater") - col("less")) <= count
    sides = {"advancers": change > 0, "decliners": change < 0, "unchanged": change == 0}
    breadth = (
        _ranked_changes(changes, "window_start")
        .groupBy("window_start")
        .agg(
            *(
                F.sum(when(side, count).otherwise(0)).alias(name)
                for name, side in sides.items()
            ),
            avg(when(is_median, change)).alias("median_change_pct"),
        )
    )
    intraday_window = Window.partitionBy(utc_date("window_start")).orderBy(
        "window_start"
    )
    net_advances = F.sum(col("advancers") - col("decliners")).over(intraday_window)
    return breadth.withColumn("net_advance_line", net_advances)


def industry_moves(bars: DataFrame, bar_seconds: int, profiles: DataFrame) -> DataFrame:
    """Compute mean change per window and industry, unweighted and weighted by as-of market cap."""
    weight = when(col("market_cap") > 0, col("market_cap"))
    changes = bars.select("symbol", "bar_start", "change_pct")
    return (
        join_profiles_as_of(changes, bar_seconds, profiles, ["industry", "market_cap"])
        .groupBy(col("bar_start").alias("window_start"), "industry")
        .agg(
            F.count("*").alias("symbol_count"),
            avg("change_pct").alias("avg_change_pct"),
            (F.sum(col("change_pct") * weight) / F.sum(weight)).alias(
                "weighted_change_pct"
            ),
        )
    )


def market_betas(bars: DataFrame, min_windows: int = 10) -> DataFrame:
    """Fit an OLS regression of each symbol's clipped change on the other symbols' mean change."""
    change, market = col("own"), col("market")
    changes = bars.select(
        "symbol", "bar_start", clip_pct(col("change_pct")).alias("own")
    )
    totals = changes.groupBy("bar_start").agg(
        F.sum(change).alias("total"), F.count("*").alias("n")
    )
    can_fit = var_pop(market) >= _VARIANCE_EPSILON
    return (
        changes.join(totals.filter("n > 1"), "bar_start")
        .withColumn("market", (col("total") - change) / (col("n") - 1))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("window_count"),
            when(can_fit, regr_slope(change, market)).alias("beta"),
            when(can_fit, regr_intercept(change, market)).alias("alpha"),
            when(
                can_fit & (var_pop(change) >= _VARIANCE_EPSILON),
                regr_r2(change, market),
            ).alias("r_squared"),
        )
        .filter(col("window_count") >= min_windows)
    )


def _ranked_changes(changes: DataFrame, period_col: str) -> DataFrame:
    """Count the `equal`, `less` and `greater` values for each distinct `change_pct` in a period."""
    non_null = changes.filter(col("change_pct").isNotNull())
    value_counts = non_null.groupBy(period_col, "change_pct").agg(
        F.count("*").alias("equal")
    )
    return with_running_aggregates(
        value_counts,
        [period_col],
        Slices.measure(non_null, "change_pct"),
        less=RunningAggregate(F.sum, col("equal"), WindowFrame.BEFORE),
        greater=RunningAggregate(F.sum, col("equal"), WindowFrame.AFTER),
    ).fillna(0, ["less", "greater"])
