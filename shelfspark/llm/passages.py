"""Detection of duplicate passages that occur inside a paragraph or span several short ones.

Two otherwise different paragraphs can share a passage and still be dissimilar, so paragraph-level
comparison misses it. Texts are therefore also split into overlapping *excerpts* at content-defined
boundaries (winnowing: Schleimer, Wilkerson and Aiken, 2003). A passage yields the same excerpts
wherever it appears.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from xxhash import xxh3_64_intdigest

from shelfspark.llm import batches
from shelfspark.llm.minhash import CHUNK_BYTES
from shelfspark.llm.rows import (
    ROW_KEY,
    Materializer,
    scratch_tables,
    split_by_key_bitmap,
)
from shelfspark.operators.joins import lookup
from shelfspark.sources.storage import limit_partitions

_EXCERPTS_SCHEMA = (
    "doc_id long, version long, start long, end long, hash long, second_hash long"
)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def find_shared_excerpts(
    texts: DataFrame, passage_words: int, materialize: Materializer
) -> DataFrame:
    """Return the ``start``, ``end`` and content-hash ``label`` of each repeated excerpt.

    ``texts`` must have the row key and a binary ``text`` column. Excerpts cover every run of at
    least ``passage_words`` words, ignoring whitespace and ASCII case, except for a margin of at
    most a fifth of ``passage_words`` at either end.
    """
    with scratch_tables() as materialize_temp:
        excerpts = materialize_temp(
            batches.map_batches(
                texts, partial(_extract_excerpts, passage_words), _EXCERPTS_SCHEMA
            )
        )
        n_excerpts = excerpts.count()
        duplicate_counts = excerpts.groupBy("hash").count().filter(col("count") > 1)
        duplicate_hashes = materialize_temp(
            limit_partitions(duplicate_counts.select("hash"), n_excerpts)
        )
        shared_excerpts = lookup(
            split_by_key_bitmap(excerpts, duplicate_hashes, "hash")[0],
            duplicate_hashes,
            ["hash"],
            "left_semi",
        )
        label = struct("hash", "second_hash").alias("label")
        return materialize(
            limit_partitions(
                shared_excerpts.select(*ROW_KEY, "start", "end", label), n_excerpts
            )
        )


def _extract_excerpts(
    passage_words: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    excerpt_words = passage_words - passage_words // 5
    for chunk in batches.iter_text_chunks(rows, CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        joined_text = b" ".join(texts).lower()
        text_offsets = batches.lengths_to_bounds([len(t) + 1 for t in texts])
        starts, ends = batches.find_true_runs(
            _IS_WORD_BYTE[np.frombuffer(joined_text, np.uint8)]
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, joined_text.split()), np.uint64
        )
        hashes, second_hashes = (
            _compute_window_hashes(seeds, excerpt_words)
            for seeds in (word_hashes, word_hashes.byteswap())
        )

        first_word_idx = np.searchsorted(starts, text_offsets)
        n_passages = np.maximum(np.diff(first_word_idx) - (passage_words - 1), 0)
        window_min_idx = batches.sliding_argmin(
            hashes, passage_words - excerpt_words + 1
        )
        selected_idx = window_min_idx[
            batches.concat_ranges(first_word_idx[:-1], n_passages)
        ]
        selected_idx = selected_idx[batches.flag_run_starts(selected_idx)]
        row_idx = np.searchsorted(first_word_idx, selected_idx, "right") - 1
        yield {
            "doc_id": chunk["doc_id"].take(row_idx),
            "version": chunk["version"].take(row_idx),
            "start": starts[selected_idx] - text_offsets[row_idx],
            "end": ends[selected_idx + (excerpt_words - 1)] - text_offsets[row_idx],
            "hash": hashes[selected_idx].view(np.int64),
            "second_hash": second_hashes[selected_idx].view(np.int64),
        }


def _compute_window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    for step in batches.doubling_steps(window_size):
        hashes = batches.mixed(hashes[:-step] * batches.HASH_MULTIPLIER + hashes[step:])
    return hashes
