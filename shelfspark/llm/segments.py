"""Segment-level caching, so that each distinct word is tokenized once.

Tokenizers operate on segments (roughly words), and no token crosses a segment boundary. A small set
of segments makes up most of a corpus, so each worker caches the result per segment and looks up
whole chunks of text at a time.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm import batches

CHUNK_BYTES = 6 << 20
_MEMORY_BYTES = 32 << 20


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


class SegmentCache:
    """Memory-bounded cache of per-segment results that calls ``compute`` on cache misses."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ):
        self._compute = compute
        self._known = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return the result for each segment of ``data`` delimited by ``bounds``."""
        encoded = batches.unpack_binary(data, bounds).dictionary_encode()
        # Probe this batch's segments with the cached ones, since that needs the smaller hash table.
        batch_indices = pc.index_in(self._known, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            new_segments = encoded.dictionary.take(misses)
            self._known, self._results = (
                pa.concat_arrays([self._known, new_segments]),
                pa.concat_arrays([self._results, self._compute(new_segments)]),
            )
        results = self._results.take(cache_indices)
        if self._known.nbytes + self._results.nbytes > _MEMORY_BYTES:
            self._known, self._results = encoded.dictionary, results
        pa.default_memory_pool().release_unused()
        return results.take(encoded.indices)
