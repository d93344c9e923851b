"""A hidden Markov model over integer symbols, trained with distributed Baum-Welch.

See Rabiner, "A Tutorial on Hidden Markov Models", 1989. The forward and backward passes rescale at
every step to avoid underflow on long sequences. They are vectorized across all sequences in a
block, sorted by descending length.
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.texts import iter_blocks, from_binary, concat_ranges

SYMBOL_DTYPE = np.dtype("<u2")

# Training splits sequences into chunks of this length to bound the backward pass's memory use.
_TRAINING_STEPS = 256
_TRAINING_BLOCK_BYTES = 1 << 20
# Emission pseudocounts per state, distributed according to the corpus symbol frequencies.
_PRIOR_EMISSIONS = 500
_PRIOR_TRANSITIONS = 0.1


class MarkovModel(NamedTuple):
    """The parameters of a hidden Markov model.

    `starts[state]` holds the initial probabilities, `moves[from, to]` the transition probabilities
    and `emits[state, symbol]` the emission probabilities.
    """

    starts: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each full sequence, marginalized over state paths."""
        order, steps = _batch_by_time_step(symbols, offsets)
        totals = np.zeros(len(order))
        for _, _, _, scale in self._forward(steps):
            totals[: len(scale)] += np.log(scale)
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step and return its statistics as a flat array.

        The expected start, transition and emission counts are followed by the log-likelihood.
        """
        trellis = list(self._forward(_batch_by_time_step(symbols, offsets)[1]))
        transition_counts = np.zeros(self.moves.shape)
        log_likelihood = 0.0
        weighted_beta = np.empty((len(self.starts), 0), self.moves.dtype)
        for _, emission_probs, state_probs, scale in reversed(trellis):
            num_continuing = weighted_beta.shape[1]
            transition_counts += state_probs[:, :num_continuing] @ weighted_beta.T
            beta = self.moves @ weighted_beta
            state_probs[:, :num_continuing] *= beta
            weighted_beta = emission_probs / scale
            weighted_beta[:, :num_continuing] *= beta
            log_likelihood += np.log(scale).sum(dtype=float)
        observations = np.concatenate([step[0] for step in trellis])
        emission_counts = [
            np.bincount(
                observations,
                np.concatenate([step[2][state] for step in trellis]),
                len(probs),
            )
            for state, probs in enumerate(self.emits)
        ]
        start_counts = trellis[0][2].sum(axis=1, dtype=float)
        return np.concatenate(
            [
                start_counts,
                (transition_counts * self.moves).ravel(),
                *emission_counts,
                [log_likelihood],
            ]
        )

    def _forward(self, steps: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's observations, emission probabilities, scaled alpha and scale factor."""
        predicted_probs = self.starts[:, None]
        for observations in steps:
            emission_probs = self.emits.take(observations, axis=1)
            alpha = predicted_probs[:, : len(observations)] * emission_probs
            scale = alpha.sum(axis=0)
            alpha /= scale
            predicted_probs = self.moves.T @ alpha
            yield observations, emission_probs, alpha, scale


def train_markov_model(
    sequences: DataFrame,
    symbol_freqs: np.ndarray,
    num_states: int,
    tolerance: float,
    max_iterations: int,
    seed: int,
) -> MarkovModel:
    """Fit a model to the `symbols` column of `sequences`, given the corpus-wide `symbol_freqs`.

    Each iteration sums the expected counts across partitions. Training stops when the per-symbol
    log-likelihood improves by less than `tolerance`, or with a warning after `max_iterations`.
    """
    # Distinct initial emissions and strong self-transitions help states specialize quickly.
    noise = np.random.default_rng(seed).lognormal(
        sigma=0.5, size=(num_states, len(symbol_freqs))
    )
    transitions = np.eye(num_states) + 0.01 / num_states
    model = MarkovModel(
        *map(_normalize, (np.ones(num_states), transitions, symbol_freqs * noise))
    )
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        counts = _aggregate_expected_counts(sequences, model)
        starts, transitions, emissions = np.split(
            counts[:-1], [num_states, num_states + num_states**2]
        )
        model = MarkovModel(
            _normalize(starts + _PRIOR_TRANSITIONS),
            _normalize(transitions.reshape(num_states, -1) + _PRIOR_TRANSITIONS),
            _normalize(
                emissions.reshape(num_states, -1) + _PRIOR_EMISSIONS * symbol_freqs
            ),
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = counts[-1] / max(emissions.sum(), 1)
        if log_likelihood - prev_log_likelihood < tolerance:
            return model
    warnings.warn(
        f"the model was still improving after {max_iterations} passes", stacklevel=2
    )
    return model


def _aggregate_expected_counts(sequences: DataFrame, model: MarkovModel) -> np.ndarray:
    sc = sequences.sparkSession.sparkContext
    broadcast_model = sc.broadcast([param.astype(np.float32) for param in model])
    size = sum(param.size for param in model) + 1

    def compute_partition_counts(batches):
        local_model = MarkovModel(*broadcast_model.value)
        totals = np.zeros(size)
        for block in iter_blocks(batches, "symbols", _TRAINING_BLOCK_BYTES):
            symbols, offsets = from_binary(block["symbols"], SYMBOL_DTYPE)
            totals += local_model.expected_counts(
                symbols, _split_long_sequences(offsets)
            )
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": indices, "count": totals[indices]})

    partial_counts = sequences.select("symbols").mapInArrow(
        compute_partition_counts, "cell long, count double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    broadcast_model.destroy()
    return np.bincount(
        total_counts["cell"].to_numpy(), total_counts["count"].to_numpy(), size
    )


def _split_long_sequences(offsets: np.ndarray) -> np.ndarray:
    chunk_counts = -(-np.diff(offsets) // _TRAINING_STEPS)
    starts = (
        np.repeat(offsets[:-1], chunk_counts)
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _TRAINING_STEPS
    )
    return np.append(starts, offsets[-1])


def _batch_by_time_step(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, Iterator]:
    """Return the sequence indices, longest first, and the active sequences' symbols per step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    steps = (
        symbols[starts[:size] + step].astype(np.intp)
        for step, size in enumerate(batch_sizes)
    )
    return order, steps


def _normalize(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
