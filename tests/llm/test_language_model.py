"""Tests for the HMM against brute-force path enumeration, and for scores against unigram counts."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapeline.llm import jobs
from tapeline.llm.language_model import score_texts
from tapeline.llm.markov import SYMBOL_DTYPE, MarkovModel, train_markov_model
from tapeline.llm.texts import lengths_to_offsets
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)


def compute_expected_scores(rows, is_held_out):
    docs = [
        (row[0], is_held_out(row[0]), [*split_lowercase_words(row[1]), None])
        for row in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return to_sorted_tuples(
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, held_out, tokens in docs
    )


def assert_scores_match(scores, expected):
    scores = to_sorted_tuples(scores)
    assert [row[:5] for row in scores] == [row[:5] for row in expected]
    assert [row[5] for row in scores] == pytest.approx(
        [row[5] for row in expected], rel=1e-11
    )
    assert all(-math.inf < row[6] < 0 for row in scores)


def test_base_scores_match_unigram_reference(spark, rows, corpus_dir):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    scores = jobs.language_model_scores(spark, corpus_dir)
    expected_types = [
        "bigint",
        "boolean",
        "bigint",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in scores.dtypes] == expected_types
    assert_scores_match(scores, compute_expected_scores(rows, is_held_out))


def test_scores_match_reference_for_non_broadcast_terms(spark):
    docs = documents(spark, make_edge_case_rows())
    scores = score_texts(docs, col("doc_id") % 3 == 0, word_symbols=5, common_terms=10)
    assert_scores_match(
        scores,
        compute_expected_scores(
            make_edge_case_rows(), lambda doc_id: doc_id is not None and doc_id % 3 == 0
        ),
    )


def test_scores_are_finite_with_empty_training_set(spark):
    rows = [(1, "some words"), (2, None)]
    assert_scores_match(
        score_texts(documents(spark, rows), lit(True)),
        compute_expected_scores(rows, bool),
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = MarkovModel(
        *(rng.dirichlet(np.ones(n), m) for n, m in [(3, None), (3, 3), (4, 3)])
    )
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 0, 2, 1]]
    counts = MarkovModel(*map(np.zeros_like, model))
    log_likelihoods = []
    for seq in sequences:
        paths = [list(path) for path in itertools.product(range(3), repeat=len(seq))]
        path_probs = [
            model.starts[p[0]]
            * model.moves[p[:-1], p[1:]].prod()
            * model.emits[p, seq].prod()
            for p in paths
        ]
        log_likelihoods.append(math.log(sum(path_probs)))
        for path, weight in zip(paths, np.divide(path_probs, sum(path_probs))):
            counts.starts[path[0]] += weight
            np.add.at(counts.moves, (path[:-1], path[1:]), weight)
            np.add.at(counts.emits, (path, seq), weight)

    symbols = np.concatenate(sequences)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    assert model.log_likelihoods(symbols, offsets) == pytest.approx(log_likelihoods)
    expected = np.concatenate([*map(np.ravel, counts), [sum(log_likelihoods)]])
    assert model.expected_counts(symbols, offsets) == pytest.approx(expected)


def test_training_is_independent_of_partitioning_and_warns_if_not_converged(spark):
    rng = np.random.default_rng(0)
    rows = [
        (rng.integers(i % 2, 3, 50 * i + 1).astype(SYMBOL_DTYPE).tobytes(),)
        for i in range(20)
    ]
    sequences = spark.createDataFrame(rows, "symbols binary")
    with pytest.warns(UserWarning, match="still improving"):
        single_partition_model, multi_partition_model = (
            train_markov_model(
                sequences.repartition(num_partitions),
                np.full(3, 1 / 3),
                2,
                0,
                2,
                seed=0,
            )
            for num_partitions in (1, 5)
        )
    for single_params, multi_params in zip(
        single_partition_model, multi_partition_model
    ):
        np.testing.assert_allclose(single_params, multi_params, rtol=1e-4)


def test_hidden_states_learn_two_languages_and_score_mixed_text_lower(spark):
    languages = [
        ("ba de ki".split(), ["the", "of"]),
        ("xu yo wi".split(), ["le", "de"]),
    ]
    rows = [(i, generate_text(i, 300, *languages[i % 2])) for i in range(80)]
    words_a, words_b = (
        generate_text(99, 150, *language).split() for language in languages
    )
    rows.append((-1, " ".join(itertools.chain(*zip(words_a, words_b)))))
    scores = (
        score_texts(documents(spark, rows), col("doc_id") < 10)
        .filter("held_out")
        .collect()
    )
    gains = {row.doc_id: (row.score - row.base_score) / row.n_tokens for row in scores}
    assert gains.pop(-1) < 0.05
    assert min(gains.values()) > 0.25


def test_short_text_probabilities_sum_to_at_most_one(spark):
    texts = [
        " ".join(words) for n in range(7) for words in itertools.product("ab", repeat=n)
    ]
    rows = [*enumerate(texts), *[(-1, text) for text in ("", "a", "b", "a b") * 5000]]
    scores = score_texts(documents(spark, rows), col("doc_id") >= 0).filter("held_out")
    assert 0.8 < scores.agg(F.sum(F.pow(lit(10), "score"))).first()[0] <= 1
