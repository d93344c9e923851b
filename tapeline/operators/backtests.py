"""Backtests of trading strategies on archived minute bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, first, lag, last, lead, product

from tapeline.operators.series import compute_minute_trends


def crossover_trades(
    minutes: DataFrame, short_window: int = 5, long_window: int = 15
) -> DataFrame:
    """Backtest a moving-average crossover strategy, returning one row per trade.

    A symbol is held while its short moving average is above its long one. Orders fill at the first
    price at or after the signal, and are skipped if there is none. Open positions are marked to the
    last price. `growth` compounds the symbol's trades so far, and `hold_growth` is the buy-and-hold
    benchmark since the first entry.
    """
    by_time = Window.partitionBy("symbol").orderBy("signal_time")
    by_time_desc = Window.partitionBy("symbol").orderBy(desc("signal_time"))
    fill_columns = {
        "fill": last("open_price", ignorenulls=True).over(by_time_desc),
        "last_price": first("close_price", ignorenulls=True).over(by_time_desc),
    }
    exit_columns = {
        "exit_signal": lead("signal_time").over(by_time),
        "exit_price": coalesce(lead("fill").over(by_time), "last_price"),
    }
    return (
        compute_minute_trends(minutes, short_window, long_window)
        .withColumns(fill_columns)
        .filter("direction IS NOT NULL AND fill IS NOT NULL")
        .withColumn("held", lag("direction", default="down").over(by_time))
        .filter("direction != held")
        .withColumns(exit_columns)
        .filter("direction = 'up'")
        .select(
            "symbol",
            col("signal_time").alias("entry_signal"),
            col("fill").alias("entry_price"),
            "exit_signal",
            "exit_price",
            product(col("exit_price") / col("fill")).over(by_time).alias("growth"),
            (col("exit_price") / first("fill").over(by_time)).alias("hold_growth"),
        )
    )
