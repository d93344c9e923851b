"""Executor-side text utilities: size-bounded blocks, word splitting and flattened list arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1 << 14


class Terms(NamedTuple):
    """Dictionary-encoded terms for a batch of texts.

    The terms of text `i` are `distinct[codes[bounds[i]:bounds[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, offsets: np.ndarray) -> "Terms":
        encoded = terms.dictionary_encode()
        # Arrow would otherwise retain the hash table's memory, which NumPy and Python cannot reuse.
        pa.default_memory_pool().release_unused()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def spellings(self) -> list[bytes]:
        return (
            self.distinct.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def frequencies(self) -> tuple["Terms", np.ndarray]:
        """Return each text's distinct terms and their frequencies within that text."""
        pairs, counts = np.unique(self.owners() << 32 | self.codes, return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(self.bounds)) << 32)
        return Terms(self.distinct, pairs & 0xFFFFFFFF, offsets), counts


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def iter_block_slices(
    values: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of at most `block_bytes` bytes. A longer string gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks small enough to process at once."""
    for batch in batches:
        yield from (
            batch[span] for span in iter_block_slices(batch[column], block_bytes)
        )


def split_words(texts: pa.Array) -> Terms:
    """Split each text into words, as defined by `WORD_PATTERN`."""
    parts = pc.ascii_split_whitespace(texts)
    return filter_parts(parts, pc.greater(pc.binary_length(parts.flatten()), 0))


def split_lowercase_words(texts: pa.Array) -> Terms:
    """Split each text into words, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def filter_parts(parts: pa.ListArray, mask: pa.BooleanArray) -> Terms:
    offsets = lengths_to_offsets(mask.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    return Terms.of(parts.flatten().filter(mask), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc=np.add
) -> np.ndarray:
    """Reduce each segment with `ufunc` (sum by default), returning 0 for empty segments."""
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result.dtype)
    return result


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment of `values` as a binary value holding its raw bytes."""
    offset_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary array into flat values and segment offsets. Inverse of `to_binary`."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
