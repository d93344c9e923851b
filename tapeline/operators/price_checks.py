"""Price data quality checks: consistency, outliers, stale quotes and cross-source divergence."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    count_if,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tapeline.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_literal,
    micros_between,
    utc_date,
)
from tapeline.functions.prices import pct_change
from tapeline.operators.runs import find_constant_runs
from tapeline.operators.slices import (
    RunningAggregate,
    Slices,
    WindowFrame,
    with_running_aggregates,
)
from tapeline.operators.ticks import (
    deduplicate_ticks,
    positive_ticks,
    filter_priced_ticks,
)
from tapeline.storage import materialize

# Feeds round their reported values to two decimal places.
_PRICE_TOLERANCE = 0.005


def build_consistency_report(ticks: DataFrame) -> DataFrame:
    """Validate ticks against their own daily statistics and count the results per feed and rule.

    A rule is skipped for a tick if any of its inputs is null.
    """
    price = col("price")
    low = col("day_low")
    high = col("day_high")
    change_error = price - col("previous_close") - col("price_change")
    percent_error = pct_change("previous_close", "price") - col("percent_change")
    rules = {
        "positive_price": price > 0,
        "range_order": low <= high,
        "price_in_range": when(
            low.isNotNull() & high.isNotNull(), price.between(low, high)
        ),
        "change_matches": F.abs(change_error) <= _PRICE_TOLERANCE,
        "percent_matches": F.abs(percent_error) <= _PRICE_TOLERANCE,
    }
    rule_counts = (
        struct(
            lit(name).alias("rule_name"),
            count(condition).alias("checked_count"),
            count_if(~condition).alias("failed_count"),
            (count("*") - count(condition)).alias("skipped_count"),
        )
        for name, condition in rules.items()
    )
    counts_by_feed = ticks.groupBy("feed").agg(array(*rule_counts).alias("tallies"))
    return counts_by_feed.select("feed", inline("tallies"))


def find_stale_price_runs(
    ticks: DataFrame, min_ticks: int = 3, min_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Find runs of consecutive ticks with an unchanged positive price, per symbol and date."""
    dated_ticks = deduplicate_ticks(positive_ticks(ticks)).withColumn(
        "date", utc_date("event_time")
    )
    is_stale = (col("run_length") >= min_ticks) & (
        micros_between("run_start", "run_end") >= min_seconds * MICROS_PER_SECOND
    )
    slices = Slices.measure(ticks, "event_time", "tick_id", key="symbol")
    return find_constant_runs(
        dated_ticks, ["symbol", "date"], ["price"], slices, keep=is_stale
    ).select(
        col("first_tie").alias("first_tick_id"),
        "symbol",
        "price",
        "run_start",
        "run_end",
        col("run_length").alias("tick_count"),
    )


def find_price_outliers(
    ticks: DataFrame, radius: int = 5, factor: float = 2.0, min_neighbours: int = 4
) -> DataFrame:
    """Find ticks whose price deviates from their neighbours' median by a ratio above `factor`.

    Neighbours are the `radius` ticks on either side, and usually lie in the same slice. Ticks near
    a slice boundary get a second pass that includes the boundary rows of the symbol's other slices.
    """
    slices = Slices.measure(ticks, "event_time", "tick_id", key="symbol")
    deduplicated = deduplicate_ticks(filter_priced_ticks(ticks))
    slice_window = slices.within("symbol")

    def exceeds_threshold(low: Column, high: Column) -> Column:
        return (col("price") < high / factor) | (col("price") > low * factor)

    candidates = (
        slices.assign(deduplicated)
        .withColumns(
            {
                "around": _neighbour_prices(slice_window, radius),
                "cut_off": _is_near_boundary(slice_window, radius),
                "near_cut": _is_near_boundary(slice_window, 2 * radius),
            }
        )
        .filter(
            col("near_cut")
            | exceeds_threshold(array_min("around"), array_max("around"))
        )
    )
    interior_tick_id = when(~col("near_cut"), col("tick_id"))
    boundary_window = Window.partitionBy("symbol", interior_tick_id).orderBy(
        *slices.order
    )
    cross_slice_prices = _neighbour_prices(boundary_window, radius)
    neighbour_prices = when(col("cut_off"), cross_slice_prices).otherwise(col("around"))
    median = col("neighbour_median")
    return (
        candidates.withColumn("around", sort_array(array_compact(neighbour_prices)))
        .filter(size("around") >= min_neighbours)
        .select(
            *deduplicated.columns, _median_of_sorted("around").alias("neighbour_median")
        )
        .filter((median > 0) & exceeds_threshold(median, median))
    )


def compute_quote_divergence(
    quotes: DataFrame, ticks: DataFrame, max_age_seconds: int = MINUTE
) -> DataFrame:
    """As-of join each quote to its symbol's latest positive tick and compute the price divergence.

    `quotes` is the output of `quotes.extract_quote_prices`. Ticks older than `max_age_seconds` are
    not matched. Both inputs are unioned into one timeline, so each quote matches at most one tick.
    """
    quote_events = materialize(
        quotes.withColumnsRenamed({"request_id": "id", "fetched_at": "at"})
    )
    min_ts, max_ts = quote_events.agg(
        F.min(unix_micros("at")), F.max(unix_micros("at"))
    ).first()
    max_age_micros = max_age_seconds * MICROS_PER_SECOND
    tick_events = (
        positive_ticks(ticks)
        .select(
            "symbol", col("event_time").alias("at"), col("tick_id").alias("id"), "price"
        )
        .filter(
            col("at").between(
                timestamp_literal((min_ts or 0) - max_age_micros),
                timestamp_literal(max_ts),
            )
        )
    )
    deduplicated_ticks = tick_events.groupBy("symbol", "at").agg(
        F.max("id").alias("id"), max_by("price", "id").alias("price")
    )
    all_events = quote_events.unionByName(tick_events, allowMissingColumns=True)
    timeline = quote_events.unionByName(deduplicated_ticks, allowMissingColumns=True)
    slices = Slices.measure(all_events, "at", "id", key="symbol")
    tick = when(col("price").isNotNull(), struct("at", "id", "price"))
    latest_tick = RunningAggregate(F.max, tick, WindowFrame.UP_TO)
    is_recent = micros_between("latest.at", "at") <= max_age_micros
    return (
        with_running_aggregates(
            timeline, ["symbol"], slices, source=all_events, latest=latest_tick
        )
        .filter(col("quote_price").isNotNull())
        .withColumn("match", when(is_recent, col("latest")))
        .select(
            col("id").alias("request_id"),
            "symbol",
            col("at").alias("fetched_at"),
            "quote_price",
            col("match.id").alias("tick_id"),
            col("match.price").alias("tick_price"),
            micros_between("match.at", "at").alias("age_micros"),
            pct_change("match.price", "quote_price").alias("divergence_pct"),
        )
    )


def _neighbour_prices(window: WindowSpec, radius: int) -> Column:
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    return array(*(lead("price", offset).over(window) for offset in offsets))


def _is_near_boundary(window: WindowSpec, offset: int) -> Column:
    lag_id, lead_id = (
        shift_fn("tick_id", offset).over(window) for shift_fn in (lag, lead)
    )
    return lag_id.isNull() | lead_id.isNull()


def _median_of_sorted(array_col: str) -> Column:
    lower, upper = (
        get(array_col, shiftright(size(array_col) - offset, 1)) for offset in (1, 0)
    )
    return (lower + upper) / 2
