"""Word shingle sets and counts of the shingles unique to each document.

Shingles are identified by a 64-bit hash. Most documents have no near-duplicates. Counting unique
shingles proves this while shuffling only a few bytes per shingle, so the similarity join can skip
those documents.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length

from tapeline.llm.staging import shuffle_partitions
from tapeline.llm.texts import (
    BLOCK_ROWS,
    iter_blocks,
    lengths_to_offsets,
    from_binary,
    split_lowercase_words,
    iter_block_slices,
    to_binary,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BUCKET = 4 << 20
_MULTIPLE_OWNERS = BLOCK_ROWS

_DOC_SCHEMA = "doc_id long, digest binary, n_shingles long"
_OWNERSHIP_SCHEMA = f"block long, owners binary, roster array<struct<{_DOC_SCHEMA}>>"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingle hashes, as flat values and offsets.

    If a text has fewer than `width` words, they form a single shingle.
    """
    words = split_lowercase_words(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.spellings()), np.uint64)[
        words.codes
    ]
    ngrams, sets = _hash_ngrams(hashes, width), []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start < width:
            sets.append(_hash_ngrams(hashes[start:end], end - start))
        else:
            sorted_ngrams = np.sort(ngrams[start : end - width + 1])
            sets.append(sorted_ngrams[_run_starts(sorted_ngrams)[:-1]])
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return the text's distinct shingles as an array of hashes."""

    @arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        sets = (shingle_sets(texts[span], width) for span in iter_block_slices(texts))
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
                for hashes, offsets in sets
            ]
        )

    return shingles(text)


def count_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Map each (`doc_id`, `digest`, `text`) row to (`doc_id`, `digest`, `n_shingles`, `n_unique`).

    `n_unique` counts shingles that appear in no other row. Shingles are compared by truncated
    hash, so it may undercount but never overcounts.

    Each block of documents deduplicates its shingles before hash-partitioning them into buckets,
    so even a shingle present in every document causes no skew. Each bucket then emits, per block,
    the document indices of the shingles that occurred only once.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * max(
        1, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET / n_partitions)
    )

    def bucket_partition(batches):
        # Send all of a task's document lists to one bucket, so that they come from the same
        # attempt even if the task is retried.
        metadata_bucket = TaskContext.get().partitionId() % n_buckets
        for block in iter_blocks(batches):
            yield _bucket_shingles(block, width, n_buckets, metadata_bucket)

    return (
        texts.mapInArrow(
            bucket_partition, f"bucket int, keys binary, {_OWNERSHIP_SCHEMA}"
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_resolve_shingle_owners, _OWNERSHIP_SCHEMA)
        .groupBy("block")
        .applyInArrow(_count_unique_shingles, f"{_DOC_SCHEMA}, n_unique long")
    )


def _bucket_shingles(
    block: pa.RecordBatch, width: int, n_buckets: int, metadata_bucket: int
) -> pa.RecordBatch:
    """Return one row per target bucket. The `metadata_bucket` row lists the block's documents."""
    shingles, offsets = shingle_sets(block["text"], width)
    sizes = np.diff(offsets)
    keys = (
        (((shingles >> 32) * n_buckets) >> 32 << 32) | (shingles & 0xFFFFFFFF)
    ).view(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    owners = np.repeat(np.arange(len(block), dtype=np.uint16), sizes)[order]
    run_starts = _run_starts(keys)
    owners[~run_starts[1:]] = _MULTIPLE_OWNERS
    keys = keys[run_starts[:-1]]
    owners = owners[run_starts[:-1]]

    bucket_ids = keys >> 32
    bucket_ids = np.union1d(bucket_ids[_run_starts(bucket_ids)[:-1]], [metadata_bucket])
    bucket_offsets = np.append(np.searchsorted(keys, bucket_ids << 32), len(keys))
    doc_columns = [block["doc_id"], block["digest"], pa.array(sizes)]
    docs = pa.StructArray.from_arrays(doc_columns, ["doc_id", "digest", "n_shingles"])
    # Derive the block id from its content so that results are never attributed to other texts.
    digests = from_binary(block["digest"], np.uint8)[0].tobytes()
    block_id = (
        xxhash.xxh3_64_intdigest(digests, seed=TaskContext.get().partitionId()) >> 1
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "keys": to_binary(keys.astype(np.uint32), bucket_offsets),
            "block": np.full(len(bucket_ids), block_id),
            "owners": to_binary(owners, bucket_offsets),
            "roster": pa.ListArray.from_arrays(
                lengths_to_offsets((bucket_ids == metadata_bucket) * len(block)), docs
            ),
        }
    )


def _resolve_shingle_owners(messages: pa.Table) -> pa.Table:
    keys, offsets = from_binary(messages["keys"], np.uint32)
    owners, _ = from_binary(messages["owners"], np.uint16)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    run_starts = _run_starts(indexed_keys >> 32)
    is_unique = np.zeros(len(keys), bool)
    is_unique[indexed_keys.astype(np.uint32)] = run_starts[:-1] & run_starts[1:]
    is_unique &= owners != _MULTIPLE_OWNERS
    packed = to_binary(owners[is_unique], lengths_to_offsets(is_unique)[offsets])
    return pa.table(
        {"block": messages["block"], "owners": packed, "roster": messages["roster"]}
    )


def _count_unique_shingles(answers: pa.Table) -> pa.Table:
    docs = pa.Table.from_struct_array(answers["roster"].combine_chunks().flatten())
    owners, _ = from_binary(answers["owners"], np.uint16)
    counts = np.bincount(owners, minlength=len(docs))[: len(docs)]
    return docs.append_column("n_unique", pa.array(counts))


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = word_hashes[: max(0, len(word_hashes) - width + 1)].copy()
    for offset in range(1, width):
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, plus a final True sentinel."""
    is_start = np.ones(len(sorted_values) + 1, bool)
    is_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_start
