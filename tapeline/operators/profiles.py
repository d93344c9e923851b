"""Company profiles, which are fetched again and again and change over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, last, lit, max_by, struct

from tapeline.functions.clock import ceil_time
from tapeline.operators.runs import find_constant_runs
from tapeline.operators.slices import Slices

VERSIONED_FIELDS = ("company_name", "industry", "exchange_name")


def build_profile_history(
    profiles: DataFrame, fields: Sequence[str] = VERSIONED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a symbol's `fields`.

    Ties on fetch time are broken by the highest `fetch_id`. `valid_to` is null for the current
    version.
    """
    snapshots = (
        profiles.groupBy("symbol", "fetched_at")
        .agg(_newest(fields))
        .select("symbol", "fetched_at", "profile.*")
    )
    slices = Slices.measure(profiles, "fetched_at", key="symbol")
    return find_constant_runs(snapshots, ["symbol"], fields, slices).select(
        "symbol",
        col("run_start").alias("valid_from"),
        col("next_start").alias("valid_to"),
        *fields,
        col("run_length").alias("fetch_count"),
    )


def get_latest_profiles(profiles: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return `fields` from each symbol's latest fetch, without filling nulls from older fetches."""
    return profiles.groupBy("symbol").agg(_newest(fields)).select("symbol", "profile.*")


def join_profiles_as_of(
    bars: DataFrame, bar_seconds: int, profiles: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """As-of join each bar to the `fields` of the latest profile fetched at or before its start.

    Fetches are first deduplicated to the latest one per bar boundary, so a symbol has at most two
    rows per period regardless of fetch frequency.
    """
    profiles_by_bar = profiles.groupBy(
        "symbol", ceil_time("fetched_at", bar_seconds).alias("bar_start")
    )
    timeline = bars.withColumn("is_bar", lit(True)).unionByName(
        profiles_by_bar.agg(_newest(fields)), allowMissingColumns=True
    )
    symbol_window = Window.partitionBy("symbol").orderBy("bar_start")
    return (
        timeline.withColumn(
            "profile", last("profile", ignorenulls=True).over(symbol_window)
        )
        .filter("is_bar")
        .select(*bars.columns, "profile.*")
    )


def _newest(fields: Sequence[str]) -> Column:
    return max_by(struct(*fields), struct("fetched_at", "fetch_id")).alias("profile")
