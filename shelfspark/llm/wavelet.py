"""A Huffman-shaped wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Plane ``d`` holds bit ``d`` of every symbol's code. Between planes the sequence is stably
partitioned, zeros before ones, and symbols with no code bits left are truncated from its end. The
planes together are as small as the Huffman-coded sequence, and support access, rank and select
queries without decoding it.
"""

import heapq
import struct
from functools import cached_property

import numpy as np

_SIZES = struct.Struct("<QQ")
_WORDS_PER_BLOCK = 8
_LOW_BIT_MASKS = np.array([(1 << n_bits) - 1 for n_bits in range(65)], np.uint64)


class BitPlane:
    """A bit vector packed into 64-bit words, with a cumulative popcount per 512-bit block."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a plane from a boolean array."""
        data = np.zeros(8 * cls.n_words(len(bits)), np.uint8)
        data[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(data.view("<u8"), len(bits))

    @staticmethod
    def n_words(size: int) -> int:
        """Return the word count, padded to whole blocks that cover the past-the-end position."""
        return (size // (64 * _WORDS_PER_BLOCK) + 1) * _WORDS_PER_BLOCK

    @cached_property
    def _blocks(self) -> np.ndarray:
        return self.words.reshape(-1, _WORDS_PER_BLOCK)

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumsum(ones) - ones

    @cached_property
    def n_zeros(self) -> int:
        """The number of zeros, which is also the offset of the ones after partitioning."""
        return self.size - int(np.bitwise_count(self.words).sum())

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        data = self.words.view(np.uint8)
        return np.unpackbits(data, count=self.size, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.words.view(np.uint8)[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, offset = np.divmod(positions, 64 * _WORDS_PER_BLOCK)
        masks = _LOW_BIT_MASKS[
            np.clip(offset[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64)
        ]
        ones = np.bitwise_count(self._blocks[block] & masks).sum(axis=1, dtype=np.int64)
        return self._ones_before_block[block] + ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_ranks = self._ones_before_block
        if not bit:
            block_ranks = (
                64 * _WORDS_PER_BLOCK * np.arange(len(block_ranks)) - block_ranks
            )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        counts = np.bitwise_count(words).astype(np.int16)
        remaining = ranks - block_ranks[block]
        skipped = np.cumsum(counts, axis=1) <= remaining[:, None]
        index = skipped.sum(axis=1)
        word = words[np.arange(len(words)), index]
        remaining = remaining - (counts * skipped).sum(axis=1)
        positions = 64 * (_WORDS_PER_BLOCK * block + index)
        for width in (32, 16, 8, 4, 2, 1):
            low_count = np.bitwise_count(word & _LOW_BIT_MASKS[width])
            is_high = remaining >= low_count
            word = np.where(is_high, word >> np.uint64(width), word)
            remaining = remaining - is_high * low_count
            positions = positions + is_high * width
        return positions

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to their positions after partitioning."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of unsigned 32-bit symbols. ``symbols`` are ordered by their code ``lengths``."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray, lengths: np.ndarray):
        self.symbols = symbols
        self.counts = counts
        self.lengths = lengths
        self.planes: list[BitPlane] = []

    @classmethod
    def of(cls, sequence: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of symbols."""
        all_counts = np.bincount(sequence)
        alphabet = np.flatnonzero(all_counts)
        lengths = _huffman_code_lengths(all_counts[alphabet])
        order = np.argsort(lengths, kind="stable")
        matrix = cls(
            alphabet[order].astype("<u4"), all_counts[alphabet[order]], lengths[order]
        )
        codebook = np.zeros(
            len(all_counts), np.min_scalar_type((1 << len(matrix._sizes)) - 1)
        )
        codebook[matrix.symbols] = matrix._codes
        codes = codebook[sequence]
        for depth, size in enumerate(matrix._sizes):
            codes = codes[:size]
            bits = (codes & (1 << depth)) != 0
            matrix.planes.append(BitPlane.of(bits))
            codes = np.concatenate(
                [np.compress(~bits, codes), np.compress(bits, codes)]
            )
        return matrix

    def to_bytes(self) -> bytes:
        """Serialize the word and symbol totals, the planes, then counts, symbols and lengths."""
        n_words = sum(len(plane.words) for plane in self.planes)
        symbol_table = [self.counts.astype("<i8"), self.symbols, self.lengths]
        arrays = [*(plane.words for plane in self.planes), *symbol_table]
        return _SIZES.pack(n_words, len(self.symbols)) + b"".join(
            a.tobytes() for a in arrays
        )

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> "WaveletMatrix":
        """Deserialize the output of ``to_bytes`` without copying the buffer."""
        n_words, n_symbols = _SIZES.unpack_from(content)
        words = np.frombuffer(content, "<u8", n_words, _SIZES.size)
        table_offset = _SIZES.size + words.nbytes
        matrix = cls(
            np.frombuffer(content, "<u4", n_symbols, table_offset + 8 * n_symbols),
            np.frombuffer(content, "<i8", n_symbols, table_offset),
            np.frombuffer(content, np.uint8, n_symbols, table_offset + 12 * n_symbols),
        )
        for size in matrix._sizes:
            plane_words, words = np.split(words, [BitPlane.n_words(size)])
            matrix.planes.append(BitPlane(plane_words, size))
        return matrix

    def __len__(self) -> int:
        return int(self.counts.sum())

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        result = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        nodes = np.zeros(len(positions), np.int64)
        n_nodes = 1
        for depth, plane in enumerate(self.planes):
            bits = plane.get(positions)
            positions = plane.follow(bits, positions)
            nodes = nodes + bits * n_nodes
            leaves = self.symbols[self.lengths == depth + 1]
            n_nodes = 2 * n_nodes - len(leaves)
            is_leaf = nodes >= n_nodes
            result[pending[is_leaf]] = leaves[nodes[is_leaf] - n_nodes]
            pending = pending[~is_leaf]
            positions = positions[~is_leaf]
            nodes = nodes[~is_leaf]
        return result

    def count(self, symbol: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the symbol's occurrences in each half-open range ``[start, end)``."""
        path = self._path(symbol)
        for plane, bit in path:
            starts = plane.follow(bit, starts)
            ends = plane.follow(bit, ends)
        return ends - starts if path else np.zeros_like(starts)

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return every position of the symbol in ascending order."""
        path = self._path(symbol)
        bounds = np.array([0, len(self) if path else 0])
        for plane, bit in path:
            bounds = plane.follow(bit, bounds)
        positions = np.arange(*bounds)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each partition, starting from the last plane."""
        sequence = np.zeros(0, np.uint32)
        for depth, plane in reversed(list(enumerate(self.planes))):
            is_leaf = self.lengths == depth + 1
            leaves = np.repeat(self.symbols[is_leaf], self.counts[is_leaf])
            partitioned = np.concatenate([sequence, leaves])
            bits = plane.bits()
            sequence = np.empty_like(partitioned)
            sequence[np.flatnonzero(~bits)] = partitioned[: plane.n_zeros]
            sequence[np.flatnonzero(bits)] = partitioned[plane.n_zeros :]
        return sequence

    def _path(self, symbol: int) -> list[tuple[BitPlane, int]]:
        """Return the (plane, bit) pairs of the symbol's code, or an empty list if it is absent."""
        return [
            (self.planes[depth], int(self._codes[index]) >> depth & 1)
            for index in np.flatnonzero(self.symbols == symbol)
            for depth in range(self.lengths[index])
        ]

    @cached_property
    def _sizes(self) -> list[int]:
        depths = range(self.lengths.max(initial=0))
        return [int(self.counts[self.lengths > depth].sum()) for depth in depths]

    @cached_property
    def _codes(self) -> np.ndarray:
        """The symbols' codes, assigned so that partitioning puts the leaves last at each depth."""
        nodes = np.zeros(1, np.int64)
        codes = np.zeros(len(self.symbols), np.int64)
        for depth in range(len(self._sizes)):
            is_leaf = self.lengths == depth + 1
            children = np.concatenate([nodes, nodes | 1 << depth])
            nodes, codes[is_leaf] = np.split(children, [len(children) - is_leaf.sum()])
        return codes


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. A single-symbol alphabet gets a one-bit code."""
    heap = [(count, node) for node, count in enumerate(counts.tolist())]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        heapq.heappush(heap, (left_count + right_count, len(counts) + len(merges)))
        merges.append((left, right))
    depths = [0] * (len(counts) + len(merges))
    for parent, (left, right) in reversed(list(enumerate(merges, len(counts)))):
        depths[left] = depths[right] = depths[parent] + 1
    return np.maximum(depths[: len(counts)], 1).astype(np.uint8)
