"""Document quality scoring by weak supervision, with rule accuracies learned without labels.

Each rule votes good, votes bad, or abstains. Assuming the rules are conditionally independent given
a document's true quality, expectation-maximization estimates each rule's vote distribution on good
and bad documents (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016). Documents are
scored by posterior probability, so a single negative vote does not automatically reject one.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exp,
    lit,
    struct,
    try_divide,
    when,
)

from tapeline.llm.staging import stage
from tapeline.llm.text_signals import text_signals

# Documents are counted per vote pattern, so this caps the number of groups at 3 ** 12.
MAX_RULES = 12

# Prior pseudo-counts. Rows: bad, good documents. Columns: negative vote, abstention, positive vote.
_PRIOR_VOTES = np.array([[0.8, 1.0, 0.2], [0.2, 4.0, 3.8]])
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 10_000


def vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Return a rule's vote: -1 if `bad` is true, else 1 if `good` is true, else 0 (abstain)."""
    return when(lit(bad), -1).when(lit(good), 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Return the default rules over `SIGNALS`.

    Rules that detect prose can vote either way. Rules that detect noise only vote bad or abstain.
    """

    def ratio(signal: str, denominator: str = "n_words") -> Column:
        return try_divide(col(signal), col(denominator))

    plain = ratio("n_plain_words")
    stop = ratio("n_stop_words")
    sentences = ratio("n_sentences")
    return {
        "plain_words": vote(good=plain >= 0.85, bad=plain < 0.7),
        "stop_words": vote(good=stop >= 0.1, bad=stop < 0.03),
        "sentences": vote(
            good=sentences.between(0.025, 0.3), bad=~sentences.between(0.01, 0.5)
        ),
        "word_length": vote(bad=~ratio("word_chars").between(3, 12)),
        "symbols": vote(bad=ratio("n_symbols") > 0.1),
        "letterless_words": vote(bad=ratio("n_letterless_words") > 0.2),
        "capitals": vote(bad=ratio("n_capital_words") > 0.3),
        "exclamations": vote(bad=ratio("n_exclamations") > 0.2),
        "repeated_lines": vote(bad=ratio("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(bad=ratio("n_repeat_words") > 0.3),
        "dominant_word": vote(bad=ratio("top_word_count") > 0.25),
        "insults": vote(bad=(col("n_insults") >= 2) & (ratio("n_insults") > 0.005)),
    }


def fails_base_checks(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Check whether a text is too short or too repetitive to keep, regardless of rule votes."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


@dataclass(frozen=True)
class LabelModel:
    """A label model fitted to the votes of `rules`.

    `counts[quality, rule, vote + 1]` is the expected number of bad (0) or good (1) documents on
    which the rule casts that vote.
    """

    rules: Mapping[str, Column]
    counts: np.ndarray

    @classmethod
    def fit(cls, signals: DataFrame, rules: Mapping[str, Column]) -> "LabelModel":
        """Fit the model to the votes on all rows. A weak prior dominates where data is sparse."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules")
        patterns = (
            signals.groupBy(array(*rules.values()).alias("votes")).count().toArrow()
        )
        votes = (
            patterns["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(rules))
        )
        order = np.lexsort(votes.T)
        return cls(
            rules, _fit_label_model(votes[order], patterns["count"].to_numpy()[order])
        )

    @property
    def good_share(self) -> float:
        return float(self.counts[1].sum() / self.counts.sum())

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        correct = self.counts[0, :, 0] + self.counts[1, :, 2]
        return dict(
            zip(
                self.rules, (correct / self.counts[:, :, ::2].sum(axis=(0, 2))).tolist()
            )
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        prior, weights = _log_odds(self.counts)
        evidence = (
            lit(w)[rule + 1] for w, rule in zip(weights.tolist(), self.rules.values())
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))

    def keeps(self, threshold: float) -> Column:
        return ~fails_base_checks() & (self.probability() >= threshold)

    def objections(self) -> Column:
        """Return the names of the rules that vote against a document."""
        names = (when(rule < 0, lit(name)) for name, rule in self.rules.items())
        return array_compact(array(*names))


def score_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the `SIGNALS`, `base_failed`, `kept`, `quality` and `objections` per row.

    `quality` is the posterior probability. A document is kept if this is at least `threshold` and
    `fails_base_checks` is false. Null and empty texts get no votes and fail the base checks.
    Duplicate rows are each counted and returned; other input columns are ignored.
    """
    signals = docs.select("doc_id", text_signals().alias("signals"))
    signals = stage(signals.select("doc_id", "signals.*"))
    model = LabelModel.fit(signals, rules or default_rules())
    return signals.withColumns(
        {
            "base_failed": fails_base_checks(),
            "kept": model.keeps(threshold),
            "quality": model.probability(),
            "objections": model.objections(),
        }
    )


def filter_quality_documents(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all their original columns.

    Signals are computed twice, once to fit and once to filter, to avoid shuffling the texts.
    """
    with_signals = docs.select(
        struct("*").alias("row"), text_signals().alias("signals")
    )
    with_signals = with_signals.select("row", "signals.*")
    model = LabelModel.fit(with_signals, rules or default_rules())
    return with_signals.filter(model.keeps(threshold)).select("row.*")


def _fit_label_model(votes: np.ndarray, n_docs: np.ndarray) -> np.ndarray:
    """Run expectation-maximization over distinct vote patterns, weighted by document count."""
    one_hot = votes[:, :, None] == np.array([-1, 0, 1])
    counts = pseudo_counts = np.repeat(_PRIOR_VOTES[:, None, :], votes.shape[1], axis=1)
    for _ in range(_MAX_ITERATIONS):
        prior, weights = _log_odds(counts)
        n_good = n_docs / (1 + np.exp(-prior - np.tensordot(one_hot, weights)))
        previous = counts
        counts = pseudo_counts + np.tensordot(
            [n_docs - n_good, n_good], one_hot, axes=1
        )
        if np.abs(counts - previous).max() <= _TOLERANCE * n_docs.sum():
            return counts
    warnings.warn(
        f"rule accuracies have not settled in {_MAX_ITERATIONS} steps", stacklevel=3
    )
    return counts


def _log_odds(counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the prior log odds of a good document and log-likelihood ratios per rule and vote."""
    prior = float(np.log(counts[1].sum() / counts[0].sum()))
    return prior, np.log(counts[1] / counts[0]) - prior
