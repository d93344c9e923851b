"""Per-document aggregation of term metrics, for a vocabulary of any size.

A bounded set of the most frequent terms is broadcast and joined map-side to each document's term
frequencies. The remaining terms use a shuffle join, which avoids skew because the hot keys have
already been handled.
"""

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, inline, length, lit, log2

from tapeline.llm.texts import Terms, iter_blocks, lengths_to_offsets, reduce_segments

COMMON_TERMS = 500_000

_MAX_COMMON_TERM_LENGTH = 128
_BINS_PER_DOUBLING = 8


def count_terms(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], Terms],
    selected: Column | None = None,
) -> DataFrame:
    """Count each distinct `term` in all rows (`occurrences`) and in the `selected` rows."""

    def count_batch_terms(batches):
        for block in iter_blocks(batches):
            terms = tokenize(block["text"])
            is_selected = np.repeat(
                block["selected"].to_numpy(zero_copy_only=False), terms.lengths()
            )
            yield pa.record_batch(
                {
                    "term": terms.distinct.cast(pa.binary()),
                    "occurrences": np.bincount(
                        terms.codes, minlength=len(terms.distinct)
                    ),
                    "selected": np.bincount(
                        terms.codes[is_selected], minlength=len(terms.distinct)
                    ),
                }
            )

    return (
        docs.select(
            "text", (lit(True) if selected is None else selected).alias("selected")
        )
        .mapInArrow(count_batch_terms, "term binary, occurrences long, selected long")
        .groupBy("term")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("selected").alias("selected"),
        )
    )


def most_frequent_terms(vocab_df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return up to `limit` top short terms by `count_col`, using a histogram to avoid a sort."""
    candidates_df = vocab_df.filter(
        (length("term") <= _MAX_COMMON_TERM_LENGTH) & (col(count_col) > 0)
    )
    bin_index = floor(log2(count_col) * _BINS_PER_DOUBLING)
    histogram = sorted(candidates_df.groupBy(bin_index).count().collect(), reverse=True)
    cumulative_counts = itertools.accumulate(num_terms for _, num_terms in histogram)
    excluded_bins = [
        row[0] for row, total in zip(histogram, cumulative_counts) if total > limit
    ]
    return candidates_df.filter(bin_index > max(excluded_bins, default=-1))


class CommonTerms:
    """Broadcast lookup table of metrics for a vocabulary's most frequent terms."""

    def __init__(
        self, vocab_df: DataFrame, metrics: Sequence[str], limit: int = COMMON_TERMS
    ):
        common_df = most_frequent_terms(vocab_df, "occurrences", limit).select(
            "term", *metrics
        )
        metrics_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in common_df.dtypes[1:]
        )
        self.schema = f"{metrics_ddl}, rare array<struct<term binary, frequency long>>"
        self._figures = list(metrics)
        self._shared = vocab_df.sparkSession.sparkContext.broadcast(
            {"table": common_df.toArrow()}
        )

    def sum_over(self, terms: Terms) -> dict[str, np.ndarray | pa.Array]:
        """Return the `schema` columns: each text's common-term metric sums and its rare terms."""
        state = self._shared.value
        if "rows" not in state:
            state["rows"] = dict(
                zip(state["table"]["term"].to_numpy(), itertools.count())
            )
        lookup_results = map(state["rows"].get, terms.spellings(), itertools.repeat(-1))
        unique_terms, frequencies = terms.frequencies()
        row_indices = np.fromiter(lookup_results, np.int64)[unique_terms.codes]
        is_common = row_indices >= 0
        row_indices, offsets = (
            row_indices[is_common],
            lengths_to_offsets(is_common)[unique_terms.bounds],
        )
        sums = {
            name: reduce_segments(
                state["table"][name].to_numpy()[row_indices] * frequencies[is_common],
                offsets,
            )
            for name in self._figures
        }
        rare_terms = pa.StructArray.from_arrays(
            [
                terms.distinct.take(unique_terms.codes[~is_common]).cast(pa.binary()),
                frequencies[~is_common],
            ],
            ["term", "frequency"],
        )
        return {
            **sums,
            "rare": pa.ListArray.from_arrays(unique_terms.bounds - offsets, rare_terms),
        }


def sum_rare_term_metrics(
    docs: DataFrame, vocab_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Sum each metric per `row` as `rare_<metric>`, over the terms not covered by `CommonTerms`."""
    agg_exprs = [
        F.sum(col(name) * col("frequency")).alias(f"rare_{name}") for name in metrics
    ]
    rare_df = docs.select("row", inline("rare"))
    return (
        rare_df.join(vocab_df.select("term", *metrics), "term")
        .groupBy("row")
        .agg(*agg_exprs)
    )


def metric_total(metric: str) -> Column:
    """Return a metric's sum over all terms, after a left join with `sum_rare_term_metrics`."""
    return col(metric) + coalesce(f"rare_{metric}", lit(0))
