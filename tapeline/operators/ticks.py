"""Tick filters and deduplication shared by most analyses.

A tick DataFrame has `symbol`, `price`, `event_time` and a `tick_id` that breaks ties between ticks
with the same timestamp. Rows with the same `tick_id` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_ticks_with_symbol(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null symbol."""
    return ticks.filter(col("symbol").isNotNull())


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null symbol and price, including zero and negative prices."""
    return filter_ticks_with_symbol(ticks).filter(col("price").isNotNull())


def positive_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null symbol and a positive price."""
    return filter_ticks_with_symbol(ticks).filter(col("price") > 0)


def deduplicate_ticks(ticks: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Select each tick's id, symbol, time and price, dropping duplicates from replayed writes.

    Columns in `extra_keys` are also kept, and a tick appears once per combination of their values.
    """
    return ticks.select(
        "tick_id", "symbol", "event_time", "price", *extra_keys
    ).distinct()
