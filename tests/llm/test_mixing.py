"""Tests for mixture targets against exact water-filling, and for document sampling."""

import itertools
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tapeline.llm import jobs
from tapeline.llm.mixing import Mixture
from tests.llm.corpus import documents, to_sorted_tuples, split_words


def compute_exact_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, itertools.cycle([5, 2, 1])))
    targets = {}
    while weights:
        level = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            name for name, weight in weights.items() if weight * level > 3 * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(weights.pop(name) * level, 3 * sizes[name])
    return targets


def assert_mix_matches_targets(decisions, rows):
    source_sizes = Counter()
    doc_sizes = defaultdict(Counter)
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        source_sizes[source] += len(split_words(text))
        doc_sizes[source][doc_id] += len(split_words(text))
    targets, decisions = compute_exact_targets(source_sizes), decisions.collect()
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], source)
        for doc_id, text, source in rows
    ]
    assert to_sorted_tuples(
        (*row[:3], row.source) for row in decisions
    ) == to_sorted_tuples(expected)
    for row in decisions:
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        assert row.taken == row.size * row.repetitions <= 3 * row.size
        assert abs(row.repetitions * row.source_size - row.target) <= row.source_size
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target) <= max(doc_sizes[source].values()) / 2
        )


def test_each_source_is_within_half_a_document_of_target(spark, rows, corpus_dir):
    decisions = jobs.source_mixture(spark, corpus_dir)
    assert [dtype for _, dtype in decisions.dtypes[:5]] == [
        *["bigint"] * 3,
        "double",
        "bigint",
    ]
    assert_mix_matches_targets(decisions, rows)


def test_redistributes_excess_across_many_sources_and_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = [None, "", "Z", "a", "￿", "\U00010000", *(f"site{i}" for i in range(40))]
    rows = [(i, "word " * (i % 46) ** 2, sources[i % 46]) for i in range(200)]
    hot_key_rows = [(i, "word " * (i % 9), "hot") for i in range(200, 20_000)]
    assert_mix_matches_targets(
        Mixture(documents(spark, rows + hot_key_rows), [5, 2, 1]).decisions(),
        rows + hot_key_rows,
    )


def test_sampling_matches_decisions_and_is_deterministic_per_seed(spark):
    docs = documents(
        spark, [(i, "word " * (1 + i % 7), "abc"[i % 3]) for i in range(300)]
    )

    def count_sampled_docs(df, seed):
        mixed = Mixture(df, [5, 2, 1], seed=seed).documents()
        assert mixed.dtypes == docs.dtypes
        return Counter(row.doc_id for row in mixed.collect())

    decisions = Mixture(docs, [5, 2, 1]).decisions().select("doc_id", "repetitions")
    assert (
        Counter(dict(decisions.collect()))
        == count_sampled_docs(docs.repartition(7), 0)
        != count_sampled_docs(docs, 1)
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs = documents(
        spark, [(1, "a b", "small"), (2, "c d e", None), (3, "f " * 95, "unlisted")]
    )
    weights = spark.createDataFrame(
        [("small", 1), (None, 9)], "source string, weight int"
    )
    decisions = Mixture(docs, weights, max_epochs=2).decisions()
    assert to_sorted_tuples(decisions.select("doc_id", "target", "taken")) == [
        (1, 4.0, 4),
        (2, 6.0, 6),
        (3, 0.0, 0),
    ]
