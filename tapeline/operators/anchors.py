"""Alerts on price moves relative to an anchor price, which resets on every alert.

Each alert depends on the previous one, so a naive approach needs one task per symbol. However, for
any initial anchor, a slice's first alert is a tick that sets a new high or low within the slice,
and that tick alone determines all later alerts. This allows parallel processing in three steps:

1. per slice, compute the alert chain from each of the few first-alert candidates;
2. per symbol, scan only those candidates to propagate the anchor from slice to slice;
3. per slice, emit the chain triggered by its initial anchor.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from tapeline.functions.prices import SPIKE_PCT
from tapeline.operators.slices import SLICE_KEY, Slices
from tapeline.storage import materialize

_GROUP_KEYS = ["symbol", *SLICE_KEY]
_SORT_KEYS = ["micros", "tick_id"]
_STATE_COLUMNS = ["anchor_price", "alert_number"]

# The next alert within this many ticks is precomputed for all ticks; later ones need a search.
_LOOKAHEAD_TICKS = 8


def anchor_moves(
    ticks: DataFrame, slices: Slices, threshold_pct: float = SPIKE_PCT
) -> DataFrame:
    """Return the ticks that set a new anchor, with the prior `anchor_price` and an `alert_number`.

    `ticks` must be deduplicated, have positive prices, and carry their symbol's current
    `anchor_price` and `alert_number`. If these are null, the symbol's first tick sets the anchor
    and gets number 0.
    """
    filled = ticks.fillna({"anchor_price": math.nan, "alert_number": -1})
    sliced = slices.assign(filled).select(
        *_GROUP_KEYS,
        unix_micros("event_time").alias("micros"),
        "tick_id",
        "price",
        *_STATE_COLUMNS,
    )
    chain_schema = (
        f"{sliced.schema.toDDL()}, may_be_first boolean, exit_price double, alerts long"
    )
    candidates = materialize(
        sliced.groupBy(_GROUP_KEYS).applyInArrow(
            lambda slice_ticks: _resolve_alert_chains(
                _sort_ticks(slice_ticks), threshold_pct
            ),
            chain_schema,
        )
    )
    initial_states = (
        candidates.filter("may_be_first")
        .repartition("symbol")
        .sortWithinPartitions("symbol", *_SORT_KEYS)
        .mapInArrow(
            lambda batches: _propagate_anchor_state(batches, threshold_pct),
            sliced.select(*_GROUP_KEYS, *_STATE_COLUMNS).schema,
        )
    )
    with_anchor = (
        candidates.drop(*_STATE_COLUMNS)
        .join(initial_states, _GROUP_KEYS)
        .select(sliced.columns)
    )
    alerts = with_anchor.groupBy(_GROUP_KEYS).applyInArrow(
        lambda slice_ticks: _emit_alerts(_sort_ticks(slice_ticks), threshold_pct),
        sliced.schema,
    )
    return alerts.select(
        "tick_id",
        "symbol",
        timestamp_micros("micros").alias("event_time"),
        "price",
        *_STATE_COLUMNS,
    )


def _is_within_threshold(
    price: float | np.ndarray, anchor: float | np.ndarray, threshold_pct: float
):
    """Return whether `price` is within the threshold of `anchor`; false if it is missing (NaN)."""
    return abs((price - anchor) / anchor * 100) <= threshold_pct


def _sort_ticks(ticks: pa.Table) -> pa.Table:
    return ticks.sort_by([(name, "ascending") for name in _SORT_KEYS])


def _resolve_alert_chains(ticks: pa.Table, threshold_pct: float) -> pa.Table:
    """Return the ticks in a slice that could trigger an alert for some initial anchor.

    Each row includes the slice's resulting final anchor and the alert count from that tick onward.
    """
    prices = ticks["price"].to_numpy()
    first_candidates = _first_alert_candidates(prices, threshold_pct)
    find_next_alert = _make_alert_finder(prices, threshold_pct)
    outcomes: dict[int, tuple[float, int]] = {}
    for index in first_candidates.tolist():
        chain = []
        while index is not None and index not in outcomes:
            chain.append(index)
            index = find_next_alert(index)
        exit_price, later_alerts = (
            (prices[chain[-1]], 0) if index is None else outcomes[index]
        )
        for alert_count, alert_index in enumerate(reversed(chain), later_alerts + 1):
            outcomes[alert_index] = exit_price, alert_count
    reachable_indices = list(outcomes)
    exit_prices, alert_counts = zip(*outcomes.values(), strict=True)
    return (
        ticks.take(reachable_indices)
        .append_column(
            "may_be_first", pa.array(np.isin(reachable_indices, first_candidates))
        )
        .append_column("exit_price", pa.array(exit_prices))
        .append_column("alerts", pa.array(alert_counts))
    )


def _first_alert_candidates(prices: np.ndarray, threshold_pct: float) -> np.ndarray:
    """Return indices of new highs and lows, until the running range is too wide for any anchor."""
    high = np.maximum.accumulate(prices)[:-1]
    low = np.minimum.accumulate(prices)[:-1]
    range_within_threshold = (high - low) / (high + low) * 100 <= threshold_pct + 1e-6
    is_new_extreme = (prices[1:] > high) | (prices[1:] < low)
    return np.flatnonzero(np.r_[True, is_new_extreme & range_within_threshold])


def _make_alert_finder(
    prices: np.ndarray, threshold_pct: float
) -> Callable[[int], int | None]:
    """Build a function that finds the next alert's index, skipping blocks by their min and max."""
    breach_offsets = np.zeros(len(prices), int)
    for offset in range(_LOOKAHEAD_TICKS, 0, -1):
        breach_offsets[:-offset][
            ~_is_within_threshold(prices[offset:], prices[:-offset], threshold_pct)
        ] = offset

    block_size = max(256, math.isqrt(len(prices)))
    block_starts = np.arange(0, len(prices), block_size)
    block_extremes = np.stack(
        [
            np.maximum.reduceat(prices, block_starts),
            np.minimum.reduceat(prices, block_starts),
        ]
    )

    def find_first_breach(start: int, anchor: float) -> int | None:
        within_threshold = _is_within_threshold(
            prices[start : start + block_size], anchor, threshold_pct
        )
        return (
            None if within_threshold.all() else start + int(within_threshold.argmin())
        )

    def find_next_alert(index: int) -> int | None:
        if breach_offsets[index]:
            return index + int(breach_offsets[index])
        if breach_index := find_first_breach(index + 1, prices[index]):
            return breach_index
        next_block = index // block_size + 1
        within_threshold = _is_within_threshold(
            block_extremes[:, next_block:], prices[index], threshold_pct
        ).all(axis=0)
        if within_threshold.all():
            return None
        return find_first_breach(
            (next_block + int(within_threshold.argmin())) * block_size, prices[index]
        )

    return find_next_alert


def _propagate_anchor_state(
    batches: Iterator[pa.RecordBatch], threshold_pct: float
) -> Iterator[pa.RecordBatch]:
    """Scan sorted first-alert candidates and yield the initial state of each slice with an alert."""
    symbol = resolved_key = anchor = alert_number = None
    for batch in batches:
        initial_states = []
        for candidate in batch.to_pylist():
            if candidate["symbol"] != symbol:
                symbol, anchor, alert_number = (
                    candidate[name] for name in ("symbol", *_STATE_COLUMNS)
                )
            group_key = {name: candidate[name] for name in _GROUP_KEYS}
            if group_key != resolved_key and not _is_within_threshold(
                candidate["price"], anchor, threshold_pct
            ):
                initial_states.append(
                    {**group_key, "anchor_price": anchor, "alert_number": alert_number}
                )
                resolved_key = group_key
                anchor = candidate["exit_price"]
                alert_number = alert_number + candidate["alerts"]
        yield pa.RecordBatch.from_pylist(
            initial_states, batch.select(_GROUP_KEYS + _STATE_COLUMNS).schema
        )


def _emit_alerts(ticks: pa.Table, threshold_pct: float) -> pa.Table:
    """Scan a slice's candidates from its initial anchor and return those that trigger an alert."""
    anchor = ticks["anchor_price"][0].as_py()
    alert_number = ticks["alert_number"][0].as_py()
    previous_anchors = {}
    for index, price in enumerate(ticks["price"].to_numpy().tolist()):
        if not _is_within_threshold(price, anchor, threshold_pct):
            previous_anchors[index], anchor = anchor, price
    return (
        ticks.take(list(previous_anchors))
        .drop_columns(_STATE_COLUMNS)
        .append_column("anchor_price", pa.array(previous_anchors.values()))
        .append_column(
            "alert_number",
            pa.array(alert_number + 1 + np.arange(len(previous_anchors))),
        )
    )
