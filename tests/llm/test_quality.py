"""Tests for quality rule counts, label model accuracy estimates and quality filtering."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tapeline.llm import jobs
from tapeline.llm.quality import LabelModel, score_quality, filter_quality_documents
from tests.conftest import sample_dir
from tests.llm.corpus import documents, to_sorted_tuples, generate_text, split_words


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_python_reference(spark, rows, corpus_dir):
    result = jobs.quality_verdicts(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes[:8]] == [
        *["bigint"] * 6,
        "boolean",
        "boolean",
    ]
    actual = to_sorted_tuples(result)
    assert [row[:7] for row in actual] == to_sorted_tuples(
        (row[0], *compute_base_counts(row[1])) for row in rows
    )
    assert all(row[7] == (not row[6] and row[8] >= 0.5) for row in actual)


def test_base_check_fails_below_fifty_words_or_above_half_repeated(spark):
    def make_text(num_unique, num_repeated):
        return " ".join(
            [*(f"w{i}" for i in range(num_unique)), *["again"] * num_repeated]
        )

    rows = list(
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
        )
    )
    scored = score_quality(documents(spark, rows)).select("doc_id", "base_failed")
    assert to_sorted_tuples(scored) == list(enumerate([True, False, False, True]))


def test_label_model_learns_accuracies_from_agreement_alone(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.55}
    labels = rng.choice([1, -1], 40_000, p=[0.7, 0.3])
    votes = {
        name: labels
        * rng.choice(
            [1, -1, 0], len(labels), p=[0.7 * accuracy, 0.7 * (1 - accuracy), 0.3]
        )
        for name, accuracy in accuracies.items()
    }
    model = LabelModel.fit(
        spark.createDataFrame(pa.table(votes)), {n: col(n) for n in votes}
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)

    conflicting_votes = spark.createDataFrame([(1, 0, -1, -1)], list(votes))
    assert conflicting_votes.select(model.probability()).first()[0] > 0.9


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean = [generate_text(seed, 120) for seed in range(40)]
    repeated_lines_text = "\nOh.\n".join(
        generate_text(seed, 20) for seed in range(50, 58)
    )
    # Deliberately corrupted text.
    low_quality = [
        *(" | ".join(generate_text(seed, 120).split()) for seed in (60, 61)),
        *("$$$ ".join(generate_text(seed, 120).split()) for seed in (62, 63)),
        *("!! ".join(generate_text(seed, 120).upper().split()) for seed in (64, 65)),
    ]
    docs = documents(
        spark,
        [*enumerate([repeated_lines_text, *clean, *low_quality, None]), (1, clean[0])],
    )
    scored = score_quality(docs)
    assert scored.filter("doc_id = 0").first().objections == ["repeated_lines"]
    expected = to_sorted_tuples((doc_id,) for doc_id in [1, *range(41)])
    assert to_sorted_tuples(scored.filter("kept").select("doc_id")) == expected
    filtered = filter_quality_documents(docs)
    assert (filtered.dtypes, to_sorted_tuples(filtered.select("doc_id"))) == (
        docs.dtypes,
        expected,
    )


@pytest.mark.parametrize("count", [1, 200])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    docs = documents(
        spark, [(seed, generate_text(seed, 50 + seed)) for seed in range(count)]
    )
    assert filter_quality_documents(docs).count() == count


def test_predictions_match_held_out_labels(spark):
    labels = spark.read.parquet(f"{sample_dir('sf0.1')}/labels.parquet")
    scored = jobs.quality_verdicts(spark, sample_dir("sf0.1")).filter("NOT base_failed")
    joined = scored.drop("quality").join(labels, "doc_id")
    keep_rates = dict(
        joined.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] < 0.02 and keep_rates[1] > 0.99
