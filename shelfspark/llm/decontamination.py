"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalized by lowercasing A-Z and treating non-alphanumeric ASCII characters as word
separators. The automaton holds every *window* (word n-gram) in the benchmark. A single pass over a
document finds all matches, and their offsets are mapped back to the original text.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    translate,
    xxhash64,
)

from shelfspark.functions.text import empty_if_null
from shelfspark.llm import batches
from shelfspark.llm.columns import (
    SPANS_TYPE,
    bind,
    covered_length,
    index_range,
    merge_spans,
    utf8_bytes,
)
from shelfspark.llm.rows import ROW_KEY, select_with_row_key, row_struct, exclude_rows
from shelfspark.sources.storage import checkpoint

WINDOW_WORDS = 10
AUTOMATON_BYTES = 3 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Prevents matches across documents: windows are lowercased, so none can contain this word.
_TEXT_SEPARATOR = b" X "
_CHUNK_BYTES = 1 << 20
_HITS_SCHEMA = f"""doc_id long, version long, n_words long, item_ids array<string>,
    word_spans {SPANS_TYPE}, spans {SPANS_TYPE}"""


class _BenchmarkWindows:
    """Mapping of windows to benchmark item IDs. The automaton is built lazily, once per worker."""

    def __init__(self, pairs: Sequence[tuple[bytes, str]]):
        self.items = defaultdict(list)
        for window, item_id in pairs:
            self.items[f" {window.decode('latin-1')} "].append(item_id)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for window in self.items:
            automaton.add_word(window, window)
        automaton.make_automaton()
        return automaton

    def scan(self, normalized: np.ndarray) -> Iterator[tuple[int, str]]:
        """Iterate over matches as (offset of the trailing space, window) pairs."""
        return (
            self._automaton.iter(str(normalized, "latin-1")) if self.items else iter(())
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (matched word count), ``item_ids`` and ``spans`` for each row.

    ``benchmark`` must have an ``item_id`` and the text columns in ``fields``, such as question and
    answer. A field shorter than ``window_words`` forms a single window. Item IDs are sorted as
    strings, with null mapped to ''. Spans are code point offsets into the original text.

    Null or empty text has no words in either table. Duplicate rows get the same result, null IDs
    pass through, and other columns are ignored. An empty benchmark produces no matches.

    Each automaton holds about ``automaton_bytes`` of windows and uses roughly 60 times that much
    memory. A larger benchmark is sharded, and the documents are scanned once per shard.
    """
    windows = _extract_windows(benchmark, fields, window_words)
    n_bytes = windows.agg(F.sum(length("window") + octet_length("item_id"))).first()[0]
    n_shards = math.ceil((n_bytes or 1) / automaton_bytes)
    texts = select_with_row_key(docs, utf8_bytes("text").alias("text"))

    def scan_shard(shard_id: int) -> DataFrame:
        shard = windows.filter(
            pmod(xxhash64("window", "item_id"), lit(n_shards)) == shard_id
        )
        broadcast_windows = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkWindows(shard.collect())
        )
        return batches.map_batches(
            texts, partial(_scan, broadcast_windows), _HITS_SCHEMA
        )

    hits = reduce(DataFrame.unionByName, map(scan_shard, range(n_shards)))
    return (_merge_hits(hits, n_shards) if n_shards > 1 else hits).select(
        *ROW_KEY,
        "n_words",
        covered_length(merge_spans("word_spans")).alias("n_hit"),
        sort_array(array_distinct("item_ids")).alias("item_ids"),
        merge_spans("spans").alias("spans"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    hits = find_contamination(docs, benchmark, **options)
    contaminated_keys = checkpoint(hits.filter(size("item_ids") > 0).select(*ROW_KEY))
    return exclude_rows(
        select_with_row_key(docs, row_struct()), contaminated_keys
    ).select("row.*")


def _extract_windows(
    benchmark: DataFrame, fields: Sequence[str], width: int
) -> DataFrame:
    def build_windows(words: Column) -> Column:
        n_windows = least(size(words), greatest(size(words) - (width - 1), lit(1)))
        ngrams = transform(
            index_range(n_windows), lambda start: F.slice(words, start + 1, width)
        )
        return transform(ngrams, lambda ngram: array_join(ngram, " "))

    item_id = empty_if_null(col("item_id").cast("string")).alias("item_id")
    texts = benchmark.select(item_id, explode(array(*fields)).alias("text"))
    lowercased = translate(
        empty_if_null("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    window_array = bind(
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), build_windows
    )
    window = explode(window_array.cast("array<binary>")).alias("window")
    return texts.select(window, "item_id").distinct()


def _merge_hits(hits: DataFrame, n_shards: int) -> DataFrame:
    """Merge the hits from all shards into one row per input row, preserving duplicates."""
    aggregated = hits.groupBy(*ROW_KEY, "n_words").agg(
        (count("*") / n_shards).cast("int").alias("n_rows"),
        *(
            flatten(collect_set(c)).alias(c)
            for c in ("item_ids", "word_spans", "spans")
        ),
    )
    return aggregated.withColumn("repeat", explode(index_range(col("n_rows"))))


def _scan(
    windows: Broadcast, rows: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    for chunk in batches.iter_text_chunks(rows, _CHUNK_BYTES):
        hits = _scan_texts(windows.value, chunk["text"].to_pylist())
        yield {"doc_id": chunk["doc_id"], "version": chunk["version"], **hits}


def _scan_texts(windows: _BenchmarkWindows, texts: list[bytes]) -> batches.Columns:
    joined_text = _TEXT_SEPARATOR.join(
        [b"", *(text.translate(_NORMALIZATION_TABLE) for text in texts), b""]
    )
    data = np.frombuffer(joined_text, np.uint8)
    text_starts = batches.lengths_to_bounds(
        [len(text) + len(_TEXT_SEPARATOR) for text in texts]
    ) + len(_TEXT_SEPARATOR)
    keep_mask = data != _SPACE
    word_starts, word_ends = batches.find_true_runs(keep_mask)
    keep_mask[word_ends] = True
    text_word_bounds = np.searchsorted(word_starts, text_starts)

    matches = list(windows.scan(np.compress(keep_mask, data)))
    trailing_spaces = np.cumsum(word_ends - word_starts + 1) - 1
    last_words = np.searchsorted(trailing_spaces, [end for end, _ in matches])
    first_words = last_words - np.array(
        [window.count(" ") - 2 for _, window in matches], np.int64
    )
    text_indices = np.searchsorted(text_word_bounds, last_words, "right") - 1
    match_bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    item_ids = [set() for _ in texts]
    for text_index, window in set(
        zip(text_indices.tolist(), (window for _, window in matches))
    ):
        item_ids[text_index].update(windows.items[window])

    continuation_offsets = np.flatnonzero(data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    word_base = text_word_bounds[text_indices]
    char_base = to_char_offsets(text_starts[text_indices])
    char_starts = to_char_offsets(word_starts[first_words])
    char_ends = to_char_offsets(word_ends[last_words])
    return {
        "n_words": np.diff(text_word_bounds) - 1,
        "item_ids": [list(ids) for ids in item_ids],
        "word_spans": batches.to_span_lists(
            first_words - word_base, last_words + 1 - word_base, match_bounds
        ),
        "spans": batches.to_span_lists(
            char_starts - char_base, char_ends - char_base, match_bounds
        ),
    }
