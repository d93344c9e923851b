"""Tests for the license scan against brute-force containment of every template in every text."""

import random
import re

import pytest

from tapeline.llm import jobs
from tapeline.llm.license_texts import TEMPLATES, LicenseTemplate
from tapeline.llm.licenses import scan_licenses
from tests.llm.corpus import documents, to_sorted_tuples, generate_text


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def compute_expected_findings(rows):
    template_ngrams = [(template, shingles(template.text)) for template in TEMPLATES]
    findings = {}
    for doc_id, text, *_ in rows:
        doc_ngrams = shingles(text)
        scores = [
            (len(ngrams & doc_ngrams) / len(ngrams), template)
            for template, ngrams in template_ngrams
        ]
        for containment, template in sorted(
            match for match in scores if match[0] >= 0.8
        ):
            if containment == max(
                score for score, other in scores if other.family == template.family
            ):
                findings[doc_id, template.license] = containment
    return to_sorted_tuples(
        (*key, containment) for key, containment in findings.items()
    )


def test_findings_match_brute_force(spark, rows, corpus_dir):
    findings = jobs.license_findings(spark, corpus_dir)
    assert to_sorted_tuples(findings.drop("first_word")) == compute_expected_findings(
        rows
    )


def test_every_template_matches_its_license_at_any_offset(spark):
    rows, expected = [], []
    for template in TEMPLATES:
        for before, after in [(0, 0), (0, 9), (1, 0), (2, 1), (30, 30), (400, 0)]:
            text = f"{generate_text(before, before)} {template.text.upper()}\n{generate_text(after, after)}"
            expected.append((len(rows), template.license, 1.0, before))
            rows.append((len(rows), text))
    assert to_sorted_tuples(scan_licenses(documents(spark, rows))) == expected


def test_miss_rate_for_shortest_templates_is_within_lsh_bound(spark):
    templates = [
        LicenseTemplate(str(i), str(i), f"first{i} second third") for i in range(500)
    ]
    texts = (
        f"{generate_text(i, 20 + i % 3)} {templates[i].text} {generate_text(i, 9)}"
        for i in range(500)
    )
    docs = documents(spark, list(enumerate(texts)))
    assert scan_licenses(docs, templates).count() >= 499
    assert 250 <= scan_licenses(docs, templates, miss_probability=0.5).count() < 499


def test_detects_edited_license_but_not_scattered_truncated_or_shuffled_text(spark):
    words = max(
        (template.text for template in TEMPLATES if template.license == "MIT"), key=len
    ).split()
    edited = " ".join([*words[:20], "programme", *words[21:]])
    chunks = [" ".join(words[i : i + 7]) for i in range(0, len(words), 5)]
    scattered = " ".join(
        f"{chunk} {generate_text(i, 200)}" for i, chunk in enumerate(chunks)
    )
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    rows = [
        (1, edited),
        (1, edited),
        (None, edited),
        (3, " ".join(words[:25])),
        (4, shuffled),
    ]
    findings = to_sorted_tuples(
        scan_licenses(documents(spark, [*rows, (2, scattered)]))
    )
    assert [row[:3] for row in findings] == compute_expected_findings(rows)
    assert [row[:2] for row in findings] == [(None, "MIT"), (1, "MIT")]


def test_scan_plan_has_no_python_udfs_or_expensive_joins(spark, capsys):
    scan_licenses(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop|SortMergeJoin", plan
    )


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="template characters"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("a", "a", "word " * 100_000)]
        )
