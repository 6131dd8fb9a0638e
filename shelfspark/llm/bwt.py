"""Build Burrows-Wheeler transforms of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014), with the longest common prefix (LCP) computation of
Egidi and Manzini (2017). It never compares suffixes. Each pass sorts the interleave of the shards'
rows by one more symbol, using only their last columns, and preserves the order within each shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfspark.llm.batches import lengths_to_bounds, flag_run_starts

# String terminator. This byte never occurs in UTF-8 and matches no symbol, including itself.
END_MARKER = 0xFF


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The preceding symbol and start position of each suffix, in sorted suffix order."""

    symbols: np.ndarray
    positions: np.ndarray


def transform(text: np.ndarray, positions: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of concatenated ``END_MARKER``-terminated strings at the given positions."""
    suffix_array = _build_suffix_array(text)
    return BurrowsWheelerTransform(text[suffix_array - 1], positions[suffix_array])


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling from 8 bytes, re-sorting only tied suffixes."""
    size, depth = len(text), 8
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    keys = np.ndarray(size, ">u8", padded, strides=1).astype(np.uint64)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = flag_run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return order


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Return the merged BWT, with rows sorted by their first ``depth`` symbols, and its LCP array.

    The LCP array holds each row's common prefix length with the previous row, capped at ``depth``.
    """
    symbols = np.concatenate([shard.symbols for shard in shards])
    lf_mapping = _compute_lf_mapping(shards)
    size = len(symbols)
    n_strings = np.count_nonzero(symbols == END_MARKER)
    end_rows = lf_mapping[symbols == END_MARKER]
    first_column = np.sort(symbols, kind="stable")
    is_bucket_start = flag_run_starts(first_column) | (first_column == END_MARKER)

    # After k passes, rows in the same block share their first k symbols.
    interleave = np.arange(size)
    blocks = np.zeros(size, np.int32)
    lcp = np.zeros(size, np.min_scalar_type(depth))
    for _ in range(depth):
        symbol_order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave).take(symbol_order)
        interleave[size - n_strings :] = end_rows
        is_block_start = flag_run_starts(blocks.take(symbol_order)) | is_bucket_start
        if is_block_start.all():
            break
        lcp += ~is_block_start
        blocks = np.cumsum(is_block_start, dtype=np.int32)
    positions = np.concatenate([shard.positions for shard in shards])
    return BurrowsWheelerTransform(symbols[interleave], positions[interleave]), lcp


def _compute_lf_mapping(shards: Sequence[BurrowsWheelerTransform]) -> np.ndarray:
    """Map each row to the row in the same shard whose suffix is one symbol longer."""
    bounds = lengths_to_bounds([len(shard.symbols) for shard in shards])
    lf_mapping = np.empty(bounds[-1], np.intp)
    for shard, start, end in zip(shards, bounds, bounds[1:]):
        lf_mapping[start + np.argsort(shard.symbols, kind="stable")] = np.arange(
            start, end
        )
    return lf_mapping
