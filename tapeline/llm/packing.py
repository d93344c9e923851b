"""Pack documents into fixed-length training sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991: fill a sequence with
the longest pieces that fit, then swap its shortest piece for two that leave less unused capacity.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapeline.llm.staging import stage
from tapeline.llm.texts import (
    iter_blocks,
    lengths_to_offsets,
    select_id_and_text,
    concat_ranges,
    to_binary,
)
from tapeline.llm.tokenizing import Encoder

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Returns one row per piece: `doc_id`, the `piece` index, its `start` token offset in the
    document, its `length`, and its token `ids` as little-endian uint32. Only a document's first
    piece can be shorter than `capacity`. A null or empty text yields one piece containing only
    `end_id`. Rows are split independently, so duplicate rows produce duplicate pieces.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batches):
        for block in iter_blocks(batches):
            token_ids, offsets = encoder.encode(block["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = 100_000
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` in it.

    Full-length pieces form their own sequences. The rest are hash-partitioned into pools of about
    `pool_size` rows, each packed by a task that receives only their lengths. Duplicate rows are all
    packed. Both output columns are null if the length is null or outside 1 to `capacity`. Existing
    `sequence_id` and `offset` columns are replaced, and all other columns are preserved.
    """
    with_row_ids = stage(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            col("length").cast("long"),
            monotonically_increasing_id().alias("row"),
        )
    )
    short_pieces = with_row_ids.select("row", "length").filter(
        col("length").between(1, capacity - 1)
    )
    num_pools = max(1, math.ceil(short_pieces.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("draw")
        row_ids = pool["row"].to_pylist()
        lengths = pool["length"].to_pylist()
        sequence_ids = [0] * len(row_ids)
        offsets = [0] * len(row_ids)
        for piece_indices in best_two_fit(lengths, capacity):
            offset = 0
            for index in piece_indices:
                sequence_ids[index], offsets[index] = row_ids[piece_indices[0]], offset
                offset += lengths[index]
        return pa.table(
            {"row": row_ids, "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        short_pieces.withColumn("draw", xxhash64("row"))
        .withColumn("pool", pmod("draw", lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, "row long, sequence_id long, offset long")
    )
    is_full = col("length") == capacity
    return with_row_ids.join(assignments, "row", "left").select(
        "piece.*",
        when(is_full, col("row")).otherwise(col("sequence_id")).alias("sequence_id"),
        when(is_full, 0).otherwise(col("offset")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with concatenated token `ids`, `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each packed sequence as a list of indices into `lengths`."""
    pending = _PendingPieces(lengths, capacity)
    while pending.longest(capacity):
        piece_indices, remaining = [], capacity
        while length := pending.longest(remaining):
            piece_indices.append(pending.take(length))
            remaining -= length
        # Never swap out a sequence's only piece: it is the longest left and harder to pack later.
        shortest = lengths[piece_indices[-1]]
        if len(piece_indices) > 1 and (
            pair := pending.tightest_pair(shortest, shortest + remaining)
        ):
            swapped_out = piece_indices.pop()
            piece_indices += map(pending.take, pair)
            pending.put(swapped_out, shortest)
        yield piece_indices


class _PendingPieces:
    """Unpacked pieces indexed by length. A bitset and its reverse track the available lengths."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._capacity = capacity
        self._pieces: dict[int, list[int]] = {}
        self._lengths = self._mirrored = 0
        for piece, length in enumerate(lengths):
            self.put(piece, length)

    def put(self, piece: int, length: int) -> None:
        if not self._pieces.setdefault(length, []):
            self._flip(length)
        self._pieces[length].append(piece)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            self._flip(length)
        return self._pieces[length].pop()

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to `max_length`, or 0 if there is none."""
        return (self._lengths & ((2 << max_length) - 1) | 1).bit_length() - 1

    def tightest_pair(self, lower: int, upper: int) -> tuple[int, int] | None:
        """Return the two piece lengths with the largest sum in (`lower`, `upper`], or None."""
        for total in range(upper, lower, -1):
            pair_mask = self._lengths & (self._mirrored >> (self._capacity - total))
            longer = pair_mask.bit_length() - 1
            if pair_mask and (2 * longer > total or len(self._pieces[longer]) > 1):
                return longer, total - longer
        return None

    def _flip(self, length: int) -> None:
        self._lengths ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)
