"""Compute word shingles and MinHash signatures for batches of texts.

Texts are split on ASCII whitespace, with A-Z lowercased. Each shingle is identified by a 64-bit
hash, and each shingle set by a 128-bit digest.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfspark.llm import batches

CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: shingle ``width`` in words and Jaccard threshold in ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def holds(self, intersection_size, union_size):
        """Check whether the Jaccard threshold is met. Sizes may be scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * union_size


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted shingle hashes, stored in one flat array with per-text offsets."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], width: int) -> "ShingleSets":
        """Shingle each text. A text under ``width`` words yields one shingle, or none if blank."""
        return cls.of_words([text.lower().split() for text in texts], width)

    @classmethod
    def of_words(cls, texts: list[list[bytes]], width: int) -> "ShingleSets":
        """Shingle texts that are already split into words. See ``of``."""
        n_words = np.array([len(words) for words in texts], np.int64)
        padding = [b""] * (width - 1)
        padded_words = chain.from_iterable(
            part for words in texts for part in (words, padding)
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, padded_words), np.uint64)
        window_hashes = np.zeros(max(len(word_hashes) - len(padding), 0), np.uint64)
        for offset in range(width):
            window_hashes = batches.mixed(
                window_hashes + word_hashes[offset : offset + len(window_hashes)]
            )

        counts = np.minimum(n_words, np.maximum(n_words - len(padding), 1))
        shingles = window_hashes[
            batches.concat_ranges(
                batches.lengths_to_bounds(n_words + len(padding))[:-1], counts
            )
        ]
        bounds = batches.lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = batches.flag_run_starts(shingles)
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        return cls(
            shingles[is_first_occurrence],
            batches.lengths_to_bounds(is_first_occurrence)[bounds],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes | None]:
        """Return each set's digest, or None if it is empty. Equal sets have the same digest."""
        return [
            xxh3_128_digest(self.shingles[start:end]) if end > start else None
            for start, end in pairwise(self.bounds.tolist())
        ]

    def min_hashes(self, n_hashes: int) -> np.ndarray:
        """Return a row of 64-bit MinHash values per set. More similar sets share more values."""
        values = (self.shingles >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        permuted = np.empty_like(values)
        signatures = np.zeros((n_hashes, len(self.sizes)), np.uint64)
        for seed, row in enumerate(signatures):
            multiplier = np.uint32(xxh3_64_intdigest(b"", seed) >> 32 | 1)
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return batches.mixed(batches.mixed(np.ascontiguousarray(signatures.T)))
