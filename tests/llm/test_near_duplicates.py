"""Tests for the similarity join against a brute-force all-pairs comparison."""

import hashlib
import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from tapeline.llm import jobs
from tapeline.llm.near_duplicates import (
    duplicate_groups,
    deduplicate_documents,
    link_counts,
    similar_pairs,
)
from tapeline.llm.prefix_join import PrefixJoin
from tapeline.llm.staging import Scratch
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    split_lowercase_words,
    generate_text,
)


def shingles(text, width=5):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_similar_pairs(sets, threshold):
    for left, right in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            union_size := len(sets[left] | sets[right])
        ):
            yield left, right, overlap / union_size


def brute_force_groups(rows, threshold=Fraction(4, 5), width=5):
    sets = [shingles(row[1], width) for row in rows]
    eligible_sets = [
        set() if row[0] is None else shingle_set for row, shingle_set in zip(rows, sets)
    ]
    groups = [{i} for i in range(len(rows))]
    for left, right, _ in brute_force_similar_pairs(eligible_sets, threshold):
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    component_ids = (min(rows[i][0] for i in group) for group in groups)
    return to_sorted_tuples(
        zip((row[0] for row in rows), map(len, sets), component_ids)
    )


def apply_random_edits(words, rng, num_edits, vocab_size):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = [f"w{rng.randrange(vocab_size)}"]
    return words


def generate_near_duplicates(seed, count, length, vocab_size):
    """Generate distinct texts by chaining small edits, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        [f"w{rng.randrange(vocab_size)}" for _ in range(size)]
        for size in (2, 9, length)
    ]
    while len(texts) < count:
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.randint(1, 3), vocab_size)
        )
    distinct = sorted({" ".join(words) for words in texts})
    return list(zip(rng.sample(range(10_000), len(distinct)), distinct))


def test_groups_match_brute_force(spark, rows, corpus_dir):
    groups = jobs.near_duplicate_groups(spark, corpus_dir)
    assert groups.dtypes[:3] == [
        (n, "bigint") for n in ("doc_id", "n_shingles", "component_id")
    ]
    assert to_sorted_tuples(groups.drop("copy_of")) == brute_force_groups(rows)


@pytest.mark.parametrize(
    "threshold, width, length, vocabulary", [("0.8", 5, 90, 1000), ("0.7", 1, 14, 40)]
)
def test_finds_all_similar_pairs_near_threshold(
    spark, threshold, width, length, vocabulary
):
    rows = generate_near_duplicates(width, 500, length, vocabulary)
    docs = documents(spark, rows)
    min_jaccard = Fraction(threshold)
    pairs = brute_force_similar_pairs(
        [shingles(text, width) for _, text in rows], min_jaccard
    )
    expected = [
        (*sorted([rows[left][0], rows[right][0]]), jaccard)
        for left, right, jaccard in pairs
    ]
    assert len(expected) > 50
    assert to_sorted_tuples(
        similar_pairs(docs, float(min_jaccard), width)
    ) == to_sorted_tuples(expected)
    groups = duplicate_groups(docs, float(min_jaccard), width).drop("copy_of", "digest")
    assert to_sorted_tuples(groups) == brute_force_groups(rows, min_jaccard, width)


def test_threshold_is_inclusive_and_exact_duplicates_reference_lowest_id(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        words[:84],
        ["Hi", "THERE"],
        ["hi\tthere"],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (7, "É"),
        (8, "é"),
        (9, ""),
        (10, ""),
        (11, None),
    ]
    groups = to_sorted_tuples(duplicate_groups(documents(spark, rows)))
    assert [group[2] for group in groups] == [0, 0, 2, 3, 0, 5, 5, 7, 8, 9, 10, 11]
    assert [group[3] for group in groups] == [0, 1, 2, 3, 1, 5, 6, 7, 8, 9, 10, 11]


def test_link_counts_match_brute_force(spark):
    distinct = generate_near_duplicates(3, 120, 90, 1000)
    duplicates = [(10_000 + i, text) for i, (_, text) in enumerate(distinct[::3] * 2)]
    rows = [
        *distinct,
        *duplicates,
        distinct[0],
        (None, distinct[0][1]),
        (-1, None),
        (-2, ""),
        (-3, ""),
    ]
    sets = [set() if doc_id is None else shingles(text) for doc_id, text in rows]
    degrees = Counter(
        node
        for pair in brute_force_similar_pairs(sets, Fraction(4, 5))
        for node in pair[:2]
    )
    expected = [(doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)]
    assert to_sorted_tuples(link_counts(documents(spark, rows))) == to_sorted_tuples(
        expected
    )
    assert link_counts(documents(spark, [])).isEmpty()


def test_md5_collision_is_not_treated_as_duplicate(spark):
    # A published MD5 collision: the two texts differ by one letter.
    suffix = "cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    texts = [f"TEXTCOLLBYfGiJUETHQ4h{letter}{suffix}" for letter in "AE"]
    assert len({hashlib.md5(text.encode()).digest() for text in texts}) == 1
    assert deduplicate_documents(documents(spark, list(enumerate(texts)))).count() == 2


def test_large_near_duplicate_cluster_avoids_quadratic_verification(spark, monkeypatch):
    rng = random.Random(1)
    original = generate_text(0, 200).split()
    near_duplicates = [
        " ".join(apply_random_edits(original, rng, 1, 10**9)) for _ in range(1500)
    ]
    pair_counts = []
    original_verify = PrefixJoin._verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(PrefixJoin, "_verify", verify_spy)
    groups = duplicate_groups(documents(spark, list(enumerate(near_duplicates))))
    assert to_sorted_tuples(groups.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(pair_counts) < 3 * len(near_duplicates)


def test_prefix_extends_over_rare_elements_but_not_common_ones(spark):
    common = list(range(1000, 1078))
    rare_pair = [(node, list(range(100))) for node in (0, 1)]
    mixed_pair = [(node, [*range(200, 222), *common]) for node in (2, 3)]
    common_rows = [(node, common) for node in range(4, 300)]
    sets = spark.createDataFrame(
        rare_pair + mixed_pair + common_rows, "node long, elements array<long>"
    )
    with Scratch(spark) as scratch:
        prefixes = PrefixJoin(sets, Fraction(4, 5), scratch).sets.filter(
            "node IN (0, 2)"
        )
        actual = to_sorted_tuples(
            prefixes.selectExpr("node", "matches", "size(prefix)")
        )
    assert actual == [(0, 8, 28), (2, 2, 22)]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [
        (1, text, "a"),
        (3, other_text, None),
        (4, None, "a"),
        (5, None, "a"),
        (None, text, "a"),
    ]
    docs = documents(
        spark,
        [*expected, (2, f"{text} more", "b"), (9, text, "b"), expected[0], expected[1]],
    )
    result = deduplicate_documents(docs)
    assert result.dtypes == docs.dtypes
    assert to_sorted_tuples(
        result.select("doc_id", "text", "source")
    ) == to_sorted_tuples(expected)


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        duplicate_groups(documents(spark, []), threshold=0)
