"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tapeline.llm.staging import stage
from tests.llm.corpus import documents, generate_text


def test_each_stage_processes_previous_stage_output(spark):
    clean = [(i, generate_text(i, 100), "abc"[i % 3]) for i in range(48)]
    duplicates = [(100, clean[0][1], "b"), (101, f"{clean[1][1]} More.", "c"), clean[2]]
    # Deliberately corrupted text, and texts below the minimum length.
    low_quality = [
        (-1, " | ".join(generate_text(99, 100).split()), "a"),
        (-2, None, "a"),
        (-3, "Short.", None),
    ]
    docs, stage_counts = documents(spark, clean + duplicates + low_quality), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        result = stage(transform(spark, docs, "unused"))
        assert result.dtypes == docs.dtypes
        docs = result
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))

    filtered, deduplicated, mixed = stage_counts
    assert filtered == Counter(row[0] for row in clean + duplicates)
    assert deduplicated == Counter(range(48))
    assert Counter("abc"[doc_id % 3] for doc_id in mixed.elements()) == {
        "a": 30,
        "b": 12,
        "c": 6,
    }
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert Counter(chunk.doc_id for chunk in packed) == mixed
    assert len({(chunk.sequence_id, chunk.offset) for chunk in packed}) == len(packed)


def test_pipeline_packs_only_documents_meeting_minimum_length(spark, rows, corpus_dir):
    packed = corpus_pipeline.run(spark, corpus_dir)
    assert packed.columns[-2:] == ["sequence_id", "offset"]
    doc_counts = Counter(chunk.doc_id for chunk in packed.filter("piece = 0").collect())
    assert bool(doc_counts) == bool(rows) and max(doc_counts.values(), default=0) <= 3
    assert set(doc_counts) <= {
        doc_id for doc_id, text, _ in rows if len((text or "").split()) >= 50
    }
