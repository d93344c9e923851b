"""Tests for token encoding, counting, packing and storage against the reference tokenizer."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tapeline.llm import jobs
from tapeline.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from tapeline.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_documents,
    pack_pieces,
)
from tapeline.llm.token_counts import count_tokens
from tapeline.llm.token_store import TokenStore
from tapeline.llm.tokenizing import Encoder, split_chunks, tokenizer_path
from tapeline.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZs1'.,!#<|> \n\r\t\x0b\x1c\x00éİßΣ中🙂́\u0085     　᠎",
    *["'s", "'ll", "  ", " the", "\n\n", "<|endoftext|>", "<|startoftext|>"],
]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def generate_fuzz_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def assert_encoding_matches_reference(spark, path, texts):
    encoder = Encoder(spark, path)
    reference = Tokenizer.from_file(path)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    for _ in ("fresh", "remembered"):
        ids, bounds = encoder.encode(pa.array(texts), 2)
        assert [part.tolist()[:-1] for part in np.split(ids, bounds[1:-1])] == expected
        terms = encoder.pre_tokens(pa.array(texts))
        counts = np.array(encoder.count_pieces(terms.spellings()))[terms.codes]
        assert list(map(sum, np.split(counts, terms.bounds[1:-1]))) == list(
            map(len, expected)
        )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_fuzzed_text_ids_and_counts_match_reference(spark, name):
    assert_encoding_matches_reference(
        spark, tokenizer_path(name), generate_fuzz_texts(20_000)
    )


def test_custom_pre_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert_encoding_matches_reference(
        spark, str(tmp_path / "prefixed.json"), generate_fuzz_texts(2000)
    )


def test_split_chunks_separates_words_punctuation_and_newlines():
    chunks = split_chunks(pa.array(["One two,  two.\nTwo", ""]))
    chunk_bytes = [chunks.spellings()[code] for code in chunks.codes]
    assert chunk_bytes == [b"One", b" two", b",", b"  two", b".", b"\n", b"Two"]
    assert chunks.bounds.tolist() == [0, 7, 7]


def test_token_counts_match_reference(spark, rows, corpus_dir, encode):
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    encoded = [
        (doc_id, len(text.encode()), encode(BYTE_VOCABULARY, text))
        for doc_id, text in texts
    ]
    counts = jobs.token_counts(spark, corpus_dir)
    assert [dtype for _, dtype in counts.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        (doc_id, n_bytes, len(ids), len(ids) > 512) for doc_id, n_bytes, ids in encoded
    )


@pytest.mark.parametrize(
    "name, common_terms", [(BYTE_VOCABULARY, 0), (WORD_VOCABULARY, 30)]
)
def test_token_counts_are_independent_of_broadcast_size(
    spark, encode, name, common_terms
):
    counts = count_tokens(
        documents(spark, make_edge_case_rows()), tokenizer_path(name), common_terms
    )
    expected = [
        (doc_id, len(encode(name, text))) for doc_id, text, _ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(counts.drop("n_bytes")) == to_sorted_tuples(expected)


def assert_gapless(packed, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    placements = to_sorted_tuples(packed.select("sequence_id", "offset", "length"))
    for _, pieces in itertools.groupby(placements, lambda piece: piece[0]):
        _, offsets, lengths = zip(*pieces)
        assert list(offsets) == [0, *itertools.accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity
    return len({sequence_id for sequence_id, _, _ in placements})


def test_packing_covers_each_token_once_with_low_padding(
    spark, rows, corpus_dir, encode
):
    expected = []
    for doc_id, text, _ in rows:
        ids = [*encode(BYTE_VOCABULARY, text), 2]
        bounds = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for piece, (start, end) in enumerate(itertools.pairwise(bounds)):
            expected.append(
                (doc_id, piece, start, end - start, checksum(ids[start:end]))
            )
    packed = jobs.packed_sequences(spark, corpus_dir)
    assert [dtype for _, dtype in packed.dtypes] == ["bigint", "int", *["bigint"] * 5]
    assert to_sorted_tuples(packed.drop("sequence_id", "offset")) == to_sorted_tuples(
        expected
    )
    assert (
        assert_gapless(packed, 1024)
        <= 1.03 * sum(piece[3] for piece in expected) / 1024 + 1
    )


def test_one_for_two_swap_uses_fewer_sequences_than_greedy_packing():
    lengths = [5, 4, 3, 3, 3, 2]
    packed = [[lengths[i] for i in indices] for indices in best_two_fit(lengths, 10)]
    assert packed == [[5, 3, 2], [4, 3, 3]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=40))
def test_best_two_fit_assigns_each_piece_once_and_fills_until_none_fit(lengths):
    sequences = list(best_two_fit(lengths, 24))
    assert sorted(itertools.chain(*sequences)) == list(range(len(lengths)))
    for sequence_id, indices in enumerate(sequences):
        remaining = 24 - sum(lengths[i] for i in indices)
        assert remaining >= 0
        assert all(
            lengths[i] > remaining
            for i in itertools.chain(*sequences[sequence_id + 1 :])
        )


def test_packing_spreads_duplicates_across_pools_and_leaves_invalid_lengths_unassigned(
    spark,
):
    lengths = [(4,)] * 300 + [(8,), (None,), (0,), (9,)]
    pieces = with_conflicting_columns(spark.createDataFrame(lengths, "length int"))
    packed = pack_pieces(pieces, capacity=8, pool_size=100)
    assert packed.columns == [*pieces.drop("offset").columns, "sequence_id", "offset"]
    unassigned = packed.filter("sequence_id IS NULL").select("length", "offset")
    assert to_sorted_tuples(unassigned) == [(None, None), (0, None), (9, None)]
    assert 151 <= assert_gapless(packed.filter("sequence_id IS NOT NULL"), 8) <= 152


def test_assembled_sequences_concatenate_document_token_ids(spark, encode):
    texts = {doc_id: generate_text(doc_id, doc_id) for doc_id in range(12)}
    docs = documents(spark, list(texts.items()))
    pieces = split_documents(
        docs, tokenizer_path(BYTE_VOCABULARY), capacity=64, end_id=2
    )
    sequences = assemble_sequences(pack_pieces(pieces, 64)).collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(texts)
    for sequence in sequences:
        parts = [
            [*encode(BYTE_VOCABULARY, texts[doc_id]), 2] for doc_id in sequence.doc_ids
        ]
        assert np.frombuffer(sequence.ids, "<u4").tolist() == list(
            itertools.chain(*parts)
        )


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 70_000])
@pytest.mark.parametrize("greatest", [0, 1, 255, 49_407, 2**32 - 1])
def test_wavelet_matrix_queries_match_plain_array(length, greatest):
    rng = np.random.default_rng(length)
    alphabet = [0, greatest, *rng.integers(greatest + 1, size=5).tolist()]
    ids = rng.choice(alphabet, length).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    bounds = np.array([0, length // 3, length])
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*alphabet, greatest + 1, 2**40, -1]:
        mask = ids.astype(np.int64) == token
        assert matrix.locate(token).tolist() == np.flatnonzero(mask).tolist()
        assert matrix.count(token, bounds).tolist() == list(
            map(sum, np.split(mask, bounds[1:2]))
        )


def test_token_store_round_trips_in_doc_id_order(spark, rows, corpus_dir, encode):
    encoded = [
        (doc_id, [*encode(WORD_VOCABULARY, text), 2]) for doc_id, text, _ in rows
    ]
    result = jobs.token_store_round_trip(spark, corpus_dir)
    assert result.dtypes == [
        (name, "bigint") for name in "doc_id start n_tokens ids_crc32".split()
    ]
    stored = sorted(result.collect(), key=lambda doc: doc.start)
    expected = to_sorted_tuples(
        (doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded
    )
    assert (
        to_sorted_tuples((doc.doc_id, doc.n_tokens, doc.ids_crc32) for doc in stored)
        == expected
    )
    assert [doc.doc_id for doc in stored] == [doc[0] for doc in expected]
    end_offsets = itertools.accumulate(doc.n_tokens for doc in stored)
    assert [doc.start + doc.n_tokens for doc in stored] == list(end_offsets)


@pytest.fixture
def small_store(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 5 * doc_id) for doc_id in range(30)}
    docs = documents(spark, list(texts.items()))
    path = str(tmp_path / "a store")
    return texts, TokenStore.write(
        docs, path, tokenizer_path(WORD_VOCABULARY), 2, shard_tokens=500
    )


def test_token_store_supports_queries_across_shards(small_store, encode):
    texts, store = small_store
    encoded = {
        doc_id: [*encode(WORD_VOCABULARY, text), 2] for doc_id, text in texts.items()
    }
    tokens = [
        (doc_id, *entry) for doc_id, ids in encoded.items() for entry in enumerate(ids)
    ]
    (target_id,) = encode(WORD_VOCABULARY, "the")
    matches = [
        (pos, *token[:2]) for pos, token in enumerate(tokens) if token[2] == target_id
    ]
    assert store.manifest.count() > 5
    assert to_sorted_tuples(store.locate(target_id)) == matches
    assert to_sorted_tuples(store.count(target_id)) == sorted(
        Counter(doc_id for _, doc_id, _ in matches).items()
    )
    expected_range = [(pos, tokens[pos][2]) for pos in range(450, 2000)]
    assert to_sorted_tuples(store.tokens_between(450, 2000)) == expected_range
    assert (
        to_sorted_tuples(store.locate(49_000))
        == to_sorted_tuples(store.tokens_between(10**6, 10**7))
        == []
    )


def test_token_store_rejects_overwrite_and_detects_corruption(
    spark, small_store, tmp_path
):
    _, store = small_store
    with pytest.raises(FileExistsError):
        TokenStore.write(
            documents(spark, []), store.path, tokenizer_path(WORD_VOCABULARY), 2
        )
    shard = next((tmp_path / "a store").glob("*.wave"))
    content = bytearray(shard.read_bytes())
    content[len(content) // 2] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="decompression error"):
        store.documents().agg(F.count("ids")).collect()
