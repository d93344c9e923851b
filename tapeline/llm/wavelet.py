"""A wavelet matrix of token ids that supports access, rank and select without unpacking.

Claude, Navarro and Ordóñez, "The Wavelet Matrix", 2015. Plane 0 holds the top bit of every id.
Each later plane holds the next bit, with ids stably partitioned by the previous bit, zeros first.
"""

import numpy as np

from tapeline.llm.texts import lengths_to_offsets

_WORD_DTYPE = np.dtype("<u8")
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# Rank and select copy one block per position, so queries are batched to bound memory use.
_POSITIONS_PER_BATCH = 1 << 16


class BitPlane:
    """A packed bit vector with the cumulative popcount before each 512-bit block."""

    def __init__(self, packed: np.ndarray, length: int):
        self._blocks = packed.view(_WORD_DTYPE).reshape(-1, _WORDS_PER_BLOCK)
        self._ones = lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))
        self._length = length
        self.zeros = length - int(self._ones[-1])

    def unpack(self) -> np.ndarray:
        packed = self._blocks.view(np.uint8)
        return np.unpackbits(packed, count=self._length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        ).astype(_WORD_DTYPE)
        masked_words = self._blocks[block] & ~(~_WORD_DTYPE.type(0) << bits)
        return self._ones[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = (
            self._ones if bit else np.arange(len(self._ones)) * _BLOCK_BITS - self._ones
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        ranks = ranks - block_ranks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        before_target = counts.cumsum(axis=1) <= ranks[:, None]
        word_index = before_target.sum(axis=1)
        ranks = ranks - (counts * before_target).sum(axis=1)
        word_bytes = (
            words[np.arange(len(word_index)), word_index].view(np.uint8).reshape(-1, 8)
        )
        prefix_sums = np.unpackbits(word_bytes, axis=1, bitorder="little").cumsum(
            axis=1, dtype=np.uint8
        )
        return (
            block * _BLOCK_BITS
            + 64 * word_index
            + (prefix_sums <= ranks[:, None]).sum(axis=1)
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of `length` ids stored in `packed`, one row of bytes per bit of the largest id."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        self._planes = [BitPlane(row, length) for row in packed]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        row_bytes = (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        packed = np.zeros((max_id.bit_length(), row_bytes), np.uint8)
        for level, row in enumerate(packed):
            bits = (ids & (1 << (len(packed) - 1 - level))) != 0
            row[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(packed, len(ids))

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each plane's stable partition, from last to first."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self._planes)) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits, partitioned_ids = plane.unpack(), ids
            ids = np.empty_like(partitioned_ids)
            ids[np.flatnonzero(~bits)] = partitioned_ids[: plane.zeros]
            ids[np.flatnonzero(bits)] = partitioned_ids[plane.zeros :] | (1 << shift)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        return np.concatenate(
            [self._ids_at(batch) for batch in _split_into_batches(positions)]
        )

    def count(self, token: int, offsets: np.ndarray) -> np.ndarray:
        """Count the token's occurrences between each pair of consecutive offsets."""
        return np.diff(self._follow(token, offsets))

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of the token in ascending order."""
        positions = np.arange(*self._follow(token, np.array([0, self.length])))
        return np.concatenate(
            [self._climb(token, batch) for batch in _split_into_batches(positions)]
        )

    def _ids_at(self, positions: np.ndarray) -> np.ndarray:
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            ids = ids << 1 | bits
            positions = plane.descend(positions, bits)
        return ids

    def _climb(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Invert `_follow` for positions that hold the token."""
        for shift, plane in enumerate(reversed(self._planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _follow(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Map positions down to the leaf level, where the token's occurrences are contiguous."""
        if token >> len(self._planes):
            return np.zeros_like(positions)
        for level, plane in enumerate(self._planes):
            positions = plane.descend(
                positions, token >> (len(self._planes) - 1 - level) & 1
            )
        return positions


def _split_into_batches(positions: np.ndarray) -> list[np.ndarray]:
    return np.split(
        positions, range(_POSITIONS_PER_BATCH, len(positions), _POSITIONS_PER_BATCH)
    )
