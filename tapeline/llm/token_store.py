"""Searchable storage for a tokenized corpus, backed by compressed wavelet matrices.

A store is a folder of shard files plus a Parquet `manifest` that records each `file`, its
`n_tokens` and its `start` offset in the corpus. A shard is a single checksummed Zstandard frame
with the following layout, where all numbers are little-endian 64-bit integers:

    header: magic bytes "TLWAVE01"; document count; bit plane count
    documents: ids; null flags (1 if the id is null, else 0); lengths
    bit planes: each padded to the next full 512-bit block

The rank and select indexes are rebuilt when a shard is loaded.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tapeline.llm.files import new_file, open_file, write_folder_atomically
from tapeline.llm.staging import Scratch, with_prefix_sum
from tapeline.llm.texts import (
    iter_blocks,
    lengths_to_offsets,
    select_id_and_text,
    to_binary,
)
from tapeline.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tapeline.llm.wavelet import WaveletMatrix
from tapeline.storage import Folder

_MAGIC = b"TLWAVE01"
_INT_DTYPE = np.dtype("<i8")
_SHARDS_PER_TASK = 16


class Shard(NamedTuple):
    """A group of tokenized documents. Document `i` starts at offset `bounds[i]` in `matrix`."""

    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        header = [len(self.doc_ids), len(self.matrix.packed)]
        columns = [
            self.doc_ids.fill_null(0),
            self.doc_ids.is_null(),
            np.diff(self.bounds),
        ]
        metadata = np.concatenate([header, *map(np.asarray, columns)], dtype=_INT_DTYPE)
        payload = b"".join([_MAGIC, metadata.tobytes(), self.matrix.packed.tobytes()])
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(payload)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> "Shard":
        payload = zstandard.decompress(compressed)
        if not payload.startswith(_MAGIC):
            raise ValueError("not a token shard")
        values = np.frombuffer(payload, _INT_DTYPE, offset=len(_MAGIC))
        (n_docs, n_planes), values = values[:2], values[2:]
        doc_ids, null_flags, lengths = values[: 3 * n_docs].reshape(3, n_docs)
        packed = values[3 * n_docs :].view(np.uint8).reshape(n_planes, -1)
        matrix = WaveletMatrix(packed, int(lengths.sum()))
        return cls(
            pa.array(doc_ids, mask=null_flags == 1), lengths_to_offsets(lengths), matrix
        )


class TokenStore:
    """A token store located at `path`. Positions are zero-based token offsets in the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = Folder(spark, path).path
        self.manifest = spark.read.parquet(f"{self.path}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        eos_id: int,
        shard_tokens: int = 1 << 20,
    ) -> "TokenStore":
        """Tokenize each text, append `eos_id`, and write a new store in ascending id order.

        A shard is flushed after the first block that brings it to `shard_tokens`, so documents are
        never split, regardless of length. A null or empty text is stored as just `eos_id`. Null ids
        sort first. Rows with duplicate ids are all stored, in an order determined by their texts.
        """
        spark = docs.sparkSession
        encoder = Encoder(docs.sparkSession, tokenizer_file)
        # The last key lets a heavily duplicated row spread across several range partitions.
        sort_keys = ["doc_id", "text_hash", "origin"]
        sorted_df = (
            select_id_and_text(docs, spark_partition_id().alias("origin"))
            .withColumn("text_hash", xxhash64("text"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )

        def write_files(folder: str) -> None:
            def write_shards(batches):
                partition_id = TaskContext.get().partitionId()
                encoded_blocks = (
                    (block["doc_id"], *encoder.encode(block["text"], eos_id))
                    for block in iter_blocks(batches, block_bytes=2 * shard_tokens)
                )
                for shard_index, shard in enumerate(
                    _build_shards(encoded_blocks, shard_tokens)
                ):
                    filename = f"shard-{partition_id:08d}-{shard_index:08d}.wave"
                    with new_file(folder, filename) as file:
                        file.write(shard.to_bytes())
                    yield pa.record_batch(
                        {"file": [filename], "n_tokens": [shard.matrix.length]}
                    )

            with Scratch(spark) as scratch:
                files = scratch.stage(
                    sorted_df.mapInArrow(write_shards, "file string, n_tokens long")
                )
                manifest = with_prefix_sum(files, "start", col("n_tokens"), ["file"])
                manifest.write.parquet(f"{folder}/manifest")

        write_folder_atomically(spark, path, write_files)
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit) per document."""

        def read_documents(shard, start):
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": to_binary(
                    shard.matrix.decode().astype(TOKEN_ID_DTYPE), shard.bounds
                ),
            }

        return self._ask(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, first: int, stop: int) -> DataFrame:
        """Return the `token` at each `position` in [first, stop), reading only matching shards."""

        def read_tokens(shard, start):
            positions = np.arange(
                max(first - start, 0), min(stop - start, shard.matrix.length)
            )
            return {
                "position": start + positions,
                "token": shard.matrix.access(positions),
            }

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > first)
        return self._ask(
            self.manifest.filter(overlaps), read_tokens, "position long, token long"
        )

    def count(self, token: int) -> DataFrame:
        """Return `doc_id` and the number of `occurrences` for each document containing `token`."""

        def count_in_shard(shard, start):
            counts = shard.matrix.count(token, shard.bounds)
            return {
                "doc_id": shard.doc_ids.filter(counts > 0),
                "occurrences": counts[counts > 0],
            }

        return self._ask(self.manifest, count_in_shard, "doc_id long, occurrences long")

    def locate(self, token: int) -> DataFrame:
        """Return `position`, `doc_id` and in-document `offset` for each occurrence of `token`."""

        def locate_in_shard(shard, start):
            positions = shard.matrix.locate(token)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            return {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return self._ask(
            self.manifest, locate_in_shard, "position long, doc_id long, offset long"
        )

    def _ask(
        self, files: DataFrame, query_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        path = self.path

        def scan_shards(batches):
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_file(f"{path}/{entry['file']}") as file:
                    shard = Shard.from_bytes(file.read())
                yield pa.record_batch(query_fn(shard, entry["start"]))

        n_shards = files.count()
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            1, min(n_shards, parallelism), math.ceil(n_shards / _SHARDS_PER_TASK)
        )
        return files.repartition(n_partitions).mapInArrow(scan_shards, schema)


def _build_shards(
    encoded_blocks: Iterable[tuple], shard_tokens: int
) -> Iterator[Shard]:
    def merge_blocks(blocks):
        doc_ids, token_ids, offsets = zip(*blocks)
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(part) for part in offsets])
        )
        return Shard(
            pa.concat_arrays(doc_ids),
            offsets,
            WaveletMatrix.of(np.concatenate(token_ids)),
        )

    buffer, n_tokens = [], 0
    for doc_ids, token_ids, offsets in encoded_blocks:
        buffer.append((doc_ids, token_ids, offsets))
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield merge_blocks(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield merge_blocks(buffer)
