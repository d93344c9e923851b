"""Calm and turbulent volatility regimes, from a two-state hidden Markov model per symbol.

Each state models a minute's change as a zero-mean Gaussian with its own variance. A symbol's days
are independent sequences that share one model, fitted with Baum-Welch. Each Spark task processes a
batch of symbols, vectorizing every time step across all of their days.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from tapeline.functions.clock import DAY
from tapeline.functions.prices import clip_pct, pct_change
from tapeline.operators.series import with_previous_close
from tapeline.storage import materialize

_MINUTES_PER_BATCH = 100_000
# A fit converges when no variance or transition changes by more than this fraction per iteration.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 2000

# Transition pseudocounts that favour staying in the same state and prevent zero probabilities.
_PRIOR_TRANSITIONS = np.array([[9.5, 0.5], [1.0, 4.0]])
# Prices stay flat for long periods; without a floor, the calm state would collapse onto them.
_MIN_VARIANCE = 0.02**2

_REGIME_SCHEMA = (
    "symbol string, second long, change_pct double, turbulent_probability double,"
    " calm_volatility double, turbulent_volatility double, converged boolean"
)


class _RegimeModels(NamedTuple):
    """State variances and transition probabilities, with one model per row."""

    variances: np.ndarray
    transitions: np.ndarray


def volatility_regimes(minutes: DataFrame) -> DataFrame:
    """Label each minute with its likely `regime` (`calm` or `turbulent`) and both volatilities.

    `change_pct` is the clipped change from the previous close on the same day, falling back to the
    minute's own open. Labels are smoothed, so they look ahead to later minutes. `converged` is
    false for a symbol whose model did not converge within the iteration limit.
    """
    start_price = coalesce("previous_close", "open_price")
    changes = materialize(
        with_previous_close(minutes)
        .withColumn("start_price", start_price)
        .select(
            "symbol",
            unix_seconds("bar_start").alias("second"),
            clip_pct(pct_change("start_price", "close_price")).alias("change_pct"),
        )
    )
    parallelism = minutes.sparkSession.sparkContext.defaultParallelism
    num_batches = max(parallelism, math.ceil(changes.count() / _MINUTES_PER_BATCH))
    regime = when(col("turbulent_probability") > 0.5, "turbulent").otherwise("calm")
    return (
        changes.withColumn(
            "parcel", pmod(xxhash64("symbol"), lit(num_batches)).cast("int")
        )
        .repartitionById(num_batches, "parcel")
        .groupBy("parcel")
        .applyInPandas(_label_batch, _REGIME_SCHEMA)
        .select(
            "symbol",
            timestamp_seconds("second").alias("minute_start"),
            "change_pct",
            regime.alias("regime"),
            "turbulent_probability",
            "calm_volatility",
            "turbulent_volatility",
            "converged",
        )
    )


def _label_batch(minutes: pd.DataFrame) -> pd.DataFrame:
    minutes = minutes.drop(columns="parcel").sort_values(
        ["symbol", "second"], ignore_index=True
    )
    symbol = pd.factorize(minutes["symbol"])[0]
    squared_changes = minutes["change_pct"].to_numpy() ** 2
    time_steps = (
        minutes.groupby([symbol, minutes["second"] // DAY]).cumcount().to_numpy()
    )
    models, unconverged = _fit_models(squared_changes, symbol, time_steps)
    state_posteriors, _ = _forward_backward(
        squared_changes, symbol, _indices_by_time_step(time_steps), models
    )
    calm_volatility, turbulent_volatility = np.sqrt(models.variances[symbol]).T
    return minutes.assign(
        turbulent_probability=state_posteriors[:, 1],
        calm_volatility=calm_volatility,
        turbulent_volatility=turbulent_volatility,
        converged=~unconverged[symbol],
    )


def _fit_models(
    squared_changes: np.ndarray, symbol: np.ndarray, time_steps: np.ndarray
) -> tuple[_RegimeModels, np.ndarray]:
    """Return each symbol's fitted model and a mask of unconverged ones. Converged fits stop early."""
    overall_variance = np.bincount(symbol, squared_changes) / np.bincount(symbol)
    models = _constrain_models(
        np.outer(overall_variance, [0.25, 4]), np.zeros((len(overall_variance), 2, 2))
    )
    unconverged = np.ones(len(overall_variance), bool)
    for _ in range(_MAX_ITERATIONS):
        row_mask = unconverged[symbol]
        squared_changes = squared_changes[row_mask]
        symbol = symbol[row_mask]
        time_steps = time_steps[row_mask]
        updated = _reestimate(
            squared_changes,
            symbol,
            *_forward_backward(
                squared_changes, symbol, _indices_by_time_step(time_steps), models
            ),
        )
        relative_change = np.maximum(
            abs(updated.variances / models.variances[unconverged] - 1).max(axis=1),
            abs(updated.transitions / models.transitions[unconverged] - 1).max(
                axis=(1, 2)
            ),
        )
        models.variances[unconverged], models.transitions[unconverged] = updated
        unconverged[np.flatnonzero(unconverged)] = relative_change > _TOLERANCE
        if not unconverged.any():
            break
    return models, unconverged


def _indices_by_time_step(time_steps: np.ndarray) -> list[np.ndarray]:
    end_offsets = np.cumsum(np.bincount(time_steps))
    return np.split(np.argsort(time_steps, kind="stable"), end_offsets[:-1])


def _forward_backward(
    squared_changes: np.ndarray,
    symbol: np.ndarray,
    rows_by_step: list[np.ndarray],
    models: _RegimeModels,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior probabilities of each minute's state and of the transitions into it.

    `rows_by_step[t]` holds the row indices of every day's t-th minute. Rows must be sorted so that
    each minute directly follows the previous minute of its sequence.
    """
    variances = models.variances[symbol]
    transitions = models.transitions[symbol]
    log_density = -0.5 * (squared_changes[:, None] / variances + np.log(variances))
    likelihood = np.exp(log_density - log_density.max(axis=1, keepdims=True))

    stationary_weights = transitions[:, [1, 0], [0, 1]]
    forward = _normalize(stationary_weights * likelihood)
    backward = np.ones_like(likelihood)
    transition_posteriors = np.zeros_like(transitions)
    for rows in rows_by_step[1:]:
        predicted = np.einsum("ri,rij->rj", forward[rows - 1], transitions[rows])
        forward[rows] = _normalize(predicted * likelihood[rows])
    for rows in reversed(rows_by_step[1:]):
        backward_terms = (
            transitions[rows] * (likelihood[rows] * backward[rows])[:, None, :]
        )
        backward[rows - 1] = _normalize(backward_terms.sum(axis=2))
        joint = forward[rows - 1, :, None] * backward_terms
        transition_posteriors[rows] = joint / joint.sum(axis=(1, 2), keepdims=True)
    return _normalize(forward * backward), transition_posteriors


def _reestimate(
    squared_changes: np.ndarray,
    symbol: np.ndarray,
    state_posteriors: np.ndarray,
    transition_posteriors: np.ndarray,
) -> _RegimeModels:
    symbol_offsets = np.flatnonzero(np.diff(symbol, prepend=-1))
    state_occupancy = np.add.reduceat(state_posteriors, symbol_offsets)
    weighted_squares = np.add.reduceat(
        state_posteriors * squared_changes[:, None], symbol_offsets
    )
    variances = weighted_squares / np.maximum(state_occupancy, np.finfo(float).tiny)
    return _constrain_models(
        variances, np.add.reduceat(transition_posteriors, symbol_offsets)
    )


def _constrain_models(
    variances: np.ndarray, transition_counts: np.ndarray
) -> _RegimeModels:
    """Apply the variance floor and transition prior, keeping the second state the turbulent one."""
    ordered_variances = np.maximum.accumulate(
        np.maximum(variances, _MIN_VARIANCE), axis=1
    )
    return _RegimeModels(
        ordered_variances, _normalize(transition_counts + _PRIOR_TRANSITIONS)
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
