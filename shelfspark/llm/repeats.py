"""Exact substring deduplication across documents, using merged suffix arrays.

``anchors`` assigns text fragments to routes so that equal substrings are co-located. Each task
splits its fragments into shards, computes a Burrows-Wheeler transform (BWT) per shard, and merges
the transforms. Adjacent suffixes with a long enough common prefix form a repeated interval, and in
each interval the document with the smallest id keeps the substring.

A route too large for one task is split. Duplicates found within a split are final. The first
occurrences from all splits are then routed and merged in a second pass, with anchors almost as long
as the substrings. If a route is still too large, its remaining text is compared window by window.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfspark.llm import batches, bwt
from shelfspark.llm.anchors import AnchorConfig, build_routed_fragments
from shelfspark.llm.columns import (
    SPANS_TYPE,
    span_gaps,
    index_range,
    merge_spans,
    spans_or_empty,
    span,
    utf8_bytes,
    remove_byte_spans,
)
from shelfspark.llm.rows import (
    MAX_DOC_ID,
    ROW_KEY,
    Materializer,
    join_findings,
    select_with_row_key,
    deduplicate_by_row_key,
    scratch_tables,
    seniority,
    row_struct,
)
from shelfspark.operators.joins import lookup
from shelfspark.sources.storage import checkpoint

MIN_REPEAT_BYTES = 50
ROUTING_BYTES = 6 << 20
MERGE_BYTES = 1 << 20

# Small routes are combined into merge groups of about this size, so the arrays fit in the CPU cache.
_TARGET_MERGE_BYTES = 1 << 16
_SHARDS_PER_MERGE = 4
_FRAGMENT_REPEATS_SCHEMA = (
    f"doc_id long, version long, start long, repeats {SPANS_TYPE}, unsettled binary"
)


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    routing_bytes: int = ROUTING_BYTES,
    merge_bytes: int = MERGE_BYTES,
) -> DataFrame:
    """Return the maximal byte ``spans`` to remove for each distinct row that has duplicated text.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document
    with a smaller ``doc_id``. ``routing_bytes`` and ``merge_bytes`` limit how much data a task holds
    at a time and do not affect the result.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    texts = select_with_row_key(
        docs, utf8_bytes("text").alias("text"), lit(0).cast("long").alias("start")
    )
    routing_passes = [
        (AnchorConfig(length, blocks=max(1, length // 16)), routing_bytes),
        # Long anchors change at almost every byte, so give each task less text.
        (AnchorConfig(length, blocks=length // 8), routing_bytes // 4),
    ]
    with scratch_tables() as materialize:
        # Deduplicate first to avoid skew: all copies of a row would land in the same shard.
        texts, repeat_dfs = deduplicate_by_row_key(texts, materialize), []
        for anchor_config, shard_bytes in routing_passes:
            fragments = materialize(
                build_routed_fragments(texts, anchor_config, shard_bytes)
            )
            partitioned = _assign_merge_groups(fragments, merge_bytes, materialize)
            fragment_repeats = materialize(
                batches.map_groups(
                    partitioned,
                    "merge",
                    partial(_find_fragment_repeats, length),
                    _FRAGMENT_REPEATS_SCHEMA,
                )
            )
            repeat_dfs.append(
                fragment_repeats.select(
                    *ROW_KEY, "start", explode("repeats").alias("windows")
                )
            )
            texts = materialize(
                _get_first_occurrences_per_split(fragment_repeats, length)
            )
            if texts.isEmpty():
                break
        else:
            repeat_dfs.append(_find_repeats_across_splits(texts, length))
        repeats = reduce(DataFrame.unionByName, repeat_dfs)
        start, windows = col("start"), col("windows")
        byte_span = span(
            start + windows["start"], start + windows["end"] + (length - 1)
        )
        spans = merge_spans(collect_set(byte_span)).alias("spans")
        return checkpoint(repeats.groupBy(*ROW_KEY).agg(spans))


def compute_repeat_removals(docs: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, duplicate ``spans`` and remaining bytes (``kept``).

    Texts are compared as raw UTF-8 bytes, so ``kept`` is binary and may contain partial characters.
    Null or empty text has zero bytes. Repeats within a document, or between rows with the same id,
    are not removed; rows with a null id are ordered last. Other columns are ignored, and empty
    input produces empty output.
    """
    rows = join_findings(
        select_with_row_key(docs, utf8_bytes("text").alias("text")),
        find_repeats(docs, **options),
    )
    spans = spans_or_empty("spans")
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remove_byte_spans("text", spans).alias("kept"),
    )


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """Replace ``text`` with the bytes ``compute_repeat_removals`` keeps, preserving other columns.

    Partially removed characters become U+FFFD. Null text stays null.
    """
    rows = join_findings(
        select_with_row_key(docs, row_struct()), find_repeats(docs, **options)
    )
    deduplicated_text = make_valid_utf8(
        remove_byte_spans(utf8_bytes("row.text"), "spans").cast("string")
    )
    text = when(col("spans").isNull(), col("row.text")).otherwise(deduplicated_text)
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _assign_merge_groups(
    fragments: DataFrame, merge_bytes: int, materialize: Materializer
) -> DataFrame:
    route_sizes = materialize(
        fragments.groupBy("route").agg(F.sum(F.length("text")).alias("n_bytes"))
    )
    n_bytes = route_sizes.agg(F.sum("n_bytes")).first()[0] or 1
    n_merges = math.ceil(n_bytes / min(merge_bytes, _TARGET_MERGE_BYTES))
    split_counts = route_sizes.select(
        "route", ceil(col("n_bytes") / merge_bytes).alias("n_splits")
    )
    salt = pmod(xxhash64(*ROW_KEY, "start"), col("n_splits"))
    assigned = lookup(
        fragments, materialize(split_counts.filter(col("n_splits") > 1)), ["route"]
    ).select(
        pmod(xxhash64("route", salt), lit(n_merges)).alias("merge"),
        salt.isNotNull().alias("is_split"),
        seniority().alias("seniority"),
        *ROW_KEY,
        "start",
        "text",
    )
    return assigned.repartition(batches.get_shuffle_partitions(assigned), "merge")


def _find_fragment_repeats(length: int, fragments: pa.Table) -> batches.Columns:
    """Find the runs of duplicate windows in each fragment, as spans of window start offsets.

    Identical fragments are transformed only once, attributed to the earliest document containing them.
    """
    texts = fragments["text"].combine_chunks()
    encoded = texts.dictionary_encode()
    doc_ids = fragments["seniority"].to_numpy()
    string_ids = encoded.indices.to_numpy()
    first_doc_ids = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(first_doc_ids, string_ids, doc_ids)
    data, bounds = batches.pack_binary(encoded.dictionary)

    first_spans = _find_repeated_windows(data, bounds, first_doc_ids, length)
    n_windows = np.diff(bounds) - (length - 1)
    duplicate_spans = batches.to_span_lists(
        np.zeros_like(n_windows), n_windows, np.arange(len(bounds))
    )
    is_duplicate = doc_ids > first_doc_ids[string_ids]
    needs_recheck = fragments["is_split"].to_numpy() & ~is_duplicate
    return {
        **{name: fragments[name] for name in (*ROW_KEY, "start")},
        "repeats": pa.concat_arrays([first_spans, duplicate_spans]).take(
            string_ids + is_duplicate * len(first_spans)
        ),
        "unsettled": pc.if_else(needs_recheck, texts, None),
    }


def _find_repeated_windows(
    data: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray, length: int
) -> pa.ListArray:
    text = np.insert(data, bounds[1:], bwt.END_MARKER)
    bounds = bounds + np.arange(len(bounds))
    string_ids = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))
    # Assign documents to shards round-robin, which leaves few ties in each shard's sort.
    shard_ids = (np.unique(doc_ids, return_inverse=True)[1] % _SHARDS_PER_MERGE)[
        string_ids
    ]
    shard_positions = (
        np.flatnonzero(shard_ids == shard_id) for shard_id in range(shard_ids.max() + 1)
    )
    suffix_order, lcp = bwt.merge(
        [bwt.transform(text[positions], positions) for positions in shard_positions],
        length,
    )

    is_interval_start = lcp < length
    suffix_doc_ids = doc_ids[string_ids[suffix_order.positions]]
    first_doc_ids = np.minimum.reduceat(
        suffix_doc_ids, np.flatnonzero(is_interval_start)
    )
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffix_order.positions] = (
        suffix_doc_ids > first_doc_ids[np.cumsum(is_interval_start) - 1]
    )
    starts, ends = batches.find_true_runs(is_repeated)
    base_offsets = bounds[string_ids[starts]]
    return batches.to_span_lists(
        starts - base_offsets, ends - base_offsets, np.searchsorted(starts, bounds)
    )


def _get_first_occurrences_per_split(
    fragment_repeats: DataFrame, length: int
) -> DataFrame:
    """Return the substrings of split routes whose windows match no earlier document in their split."""

    def extract_substring(windows: Column) -> Column:
        size = (windows["end"] - windows["start"] + (length - 1)).cast("int")
        text = substring("unsettled", windows["start"].cast("int") + 1, size)
        return struct(
            (col("start") + windows["start"]).alias("start"), text.alias("text")
        )

    gaps = span_gaps("repeats", F.length("unsettled") - (length - 1))
    substrings = transform(
        F.filter(gaps, lambda gap: gap["end"] > gap["start"]), extract_substring
    )
    return fragment_repeats.dropna(subset="unsettled").select(
        *ROW_KEY, inline(substrings)
    )


def _find_repeats_across_splits(fragments: DataFrame, length: int) -> DataFrame:
    def extract_window(offset: Column) -> Column:
        content = substring("text", offset + 1, lit(length))
        return struct(
            span(offset, offset + 1).alias("windows"), content.alias("content")
        )

    all_windows = transform(
        index_range(F.length("text") - (length - 1)), extract_window
    )
    occurrences = fragments.select(*ROW_KEY, "start", inline(all_windows))
    doc_id_ranges = occurrences.groupBy("content").agg(
        F.min(seniority()).alias("earliest"), F.max(seniority()).alias("latest")
    )
    shared_windows = doc_id_ranges.filter(col("earliest") < col("latest"))
    duplicates = lookup(occurrences, shared_windows, ["content"], "inner").filter(
        seniority() > col("earliest")
    )
    return duplicates.select(*ROW_KEY, "start", "windows")
