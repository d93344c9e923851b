"""Corpus fixtures shared by all operator tests, as in-memory rows and as Parquet tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tapeline.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from tapeline.llm.tokenizing import tokenizer_path
from tests.conftest import CLUSTER_LIKE_SETTINGS, sample_dir
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA, make_edge_case_rows


@pytest.fixture(params=["sample", "odd", "empty"])
def rows(request, spark):
    """Return `(doc_id, text, source)` rows. Edge cases exercise the large-corpus code paths."""
    if request.param == "sample":
        table = pq.read_table(
            f"{sample_dir('sf0.001')}/documents.parquet", columns=DOCUMENT_SCHEMA.names
        )
        return list(zip(*table.to_pydict().values()))
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    return make_edge_case_rows() if request.param == "odd" else []


@pytest.fixture
def corpus_dir(rows, tmp_path):
    """Write `rows` plus conflicting columns to two Parquet files and return the data directory."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["clash"] * len(rows), pa.string()))
    (tmp_path / "documents.parquet").mkdir()
    for i, part in enumerate([table[len(rows) // 2 :], table[: len(rows) // 2]]):
        pq.write_table(part, tmp_path / "documents.parquet" / f"{i}.parquet")
    return str(tmp_path)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token IDs for a whole text from `tokenizers`."""
    names = (BYTE_VOCABULARY, WORD_VOCABULARY)
    tokenizers = {name: Tokenizer.from_file(tokenizer_path(name)) for name in names}
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
