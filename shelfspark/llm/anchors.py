"""Co-locate all occurrences of each fixed-length substring while shuffling little other text.

Every *window* of that length has an *anchor*: its minimizer, a shorter substring determined only by
the window's content. Identical windows have identical anchors, so a window whose anchor occurs in
no other piece of text has no duplicate there and is not shuffled. The remaining windows are routed
to one of the pieces containing their anchor. Consecutive windows with the same route are shuffled
as a single fragment.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    transform,
    xxhash64,
)

from shelfspark.llm import batches
from shelfspark.llm.columns import bind, index_range
from shelfspark.llm.rows import ROW_KEY

_WINDOWS_PER_PIECE = 1 << 15
_CHUNK_BYTES = 1 << 16
_OCCURRENCES_SCHEMA = """bucket int, shard int, anchors array<int>, routes array<int>,
    repeated array<boolean>"""
_SHARED_ANCHORS_SCHEMA = "shard int, anchors array<long>, routes array<int>"
_FRAGMENTS_SCHEMA = "route int, doc_id long, version long, start long, text binary"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, covering ``[start, end)`` in a piece."""

    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


class AnchorConfig(NamedTuple):
    """Window ``length`` in bytes and anchor length in 8-byte ``blocks``."""

    length: int
    blocks: int


def build_routed_fragments(
    texts: DataFrame, config: AnchorConfig, shard_bytes: int
) -> DataFrame:
    """Split keyed rows with binary ``text`` and a ``start`` offset into fragments with a ``route``.

    If two rows share a window, the fragments containing it have the same route. Hash collisions can
    add fragments but never drop them. Each task holds about ``shard_bytes`` of text at a time.
    """
    n_shards = math.ceil(
        (texts.agg(F.sum(F.length("text"))).first()[0] or 1) / shard_bytes
    )
    n_partitions = batches.get_shuffle_partitions(texts)
    piece_hash = xxhash64(*ROW_KEY, "start")
    key_cols = {
        "shard": pmod(piece_hash, lit(n_shards)),
        "route": shiftright(piece_hash, 32),
    }
    pieces = texts.select(
        *ROW_KEY, inline(bind("text", partial(_split_into_pieces, config.length)))
    )
    pieces = pieces.withColumns(
        {name: value.cast("int") for name, value in key_cols.items()}
    )
    pieces = pieces.repartition(n_partitions, "shard")

    collect_fn, extract_fn = (
        partial(step, config, n_shards)
        for step in (_collect_anchor_occurrences, _extract_fragments)
    )
    occurrences = batches.map_groups(pieces, "shard", collect_fn, _OCCURRENCES_SCHEMA)
    shared = batches.map_groups(
        occurrences, "bucket", _find_shared_anchors, _SHARED_ANCHORS_SCHEMA
    ).repartition(n_partitions, "shard")
    return batches.map_cogroups(pieces, shared, "shard", extract_fn, _FRAGMENTS_SCHEMA)


def _split_into_pieces(length: int, text: Column) -> Column:
    """Split text into bounded-size pieces that overlap just enough for each window to fit in one."""

    def build_piece(index: Column) -> Column:
        start = index.cast("int") * _WINDOWS_PER_PIECE
        content = substring(text, start + 1, lit(_WINDOWS_PER_PIECE + length - 1))
        return struct((col("start") + start).alias("start"), content.alias("text"))

    return transform(
        index_range(ceil((F.length(text) - (length - 1)) / _WINDOWS_PER_PIECE)),
        build_piece,
    )


def _collect_anchor_occurrences(
    config: AnchorConfig, n_buckets: int, pieces: pa.Table
) -> batches.Columns:
    """List a shard's distinct anchors with their minimum routes, flagging those in multiple pieces."""
    runs = _compute_anchor_runs(*batches.pack_binary(pieces["text"]), config, n_buckets)
    order = np.argsort(runs.anchor)
    piece = runs.piece[order]
    group_starts = np.flatnonzero(batches.flag_run_starts(runs.anchor[order]))
    anchors = runs.anchor[order[group_starts]]
    routes = np.minimum.reduceat(pieces["route"].to_numpy()[piece], group_starts)
    repeated = np.minimum.reduceat(piece, group_starts) < np.maximum.reduceat(
        piece, group_starts
    )
    buckets, list_cols = _collect_lists_by_key(
        anchors >> 32,
        anchors=anchors.astype(np.int32),
        routes=routes,
        repeated=repeated,
    )
    return {
        "bucket": buckets,
        "shard": pa.repeat(pieces["shard"][0], len(buckets)),
        **list_cols,
    }


def _find_shared_anchors(occurrences: pa.Table) -> batches.Columns:
    """Return this bucket's anchors that occur in multiple pieces, and their routes, per shard."""
    anchors, routes, repeated = (
        _flatten_to_numpy(occurrences[c]) for c in ("anchors", "routes", "repeated")
    )
    n_anchors = occurrences["anchors"].combine_chunks().value_lengths().to_numpy()
    order = np.argsort(anchors)
    group_starts = np.flatnonzero(batches.flag_run_starts(anchors[order]))
    n_shards = np.diff(group_starts, append=len(order))
    is_shared = np.repeat((n_shards > 1) | repeated[order[group_starts]], n_shards)
    routes = np.repeat(np.minimum.reduceat(routes[order], group_starts), n_shards)[
        is_shared
    ]
    shards = np.repeat(occurrences["shard"].to_numpy(), n_anchors)[order[is_shared]]
    low_bits = anchors[order[is_shared]].view(np.uint32).astype(np.int64)
    anchors = low_bits | occurrences["bucket"][0].as_py() << 32
    shard_order = np.argsort(shards)
    shards, list_cols = _collect_lists_by_key(
        shards[shard_order], anchors=anchors[shard_order], routes=routes[shard_order]
    )
    return {"shard": shards, **list_cols}


def _extract_fragments(
    config: AnchorConfig, n_buckets: int, pieces: pa.Table, shared: pa.Table
) -> batches.Columns:
    """Extract maximal runs of consecutive windows that have shared anchors and the same route."""
    data, bounds = batches.pack_binary(pieces["text"])
    runs = _compute_anchor_runs(data, bounds, config, n_buckets)
    matches = pc.index_in(runs.anchor, pa.array(_flatten_to_numpy(shared["anchors"])))
    runs = _AnchorRuns(
        *(column[matches.is_valid().to_numpy(zero_copy_only=False)] for column in runs)
    )
    routes = _flatten_to_numpy(shared["routes"])[matches.drop_null().to_numpy()]
    is_start = batches.flag_run_starts(runs.piece, routes) | (
        runs.start != np.roll(runs.end, 1)
    )
    piece = runs.piece[is_start]
    start = runs.start[is_start]
    sizes = runs.end[np.roll(is_start, -1)] - start + (config.length - 1)
    content = data[batches.concat_ranges(bounds[piece] + start, sizes)]
    return {
        "route": routes[is_start],
        "doc_id": pieces["doc_id"].take(piece),
        "version": pieces["version"].take(piece),
        "start": pieces["start"].to_numpy()[piece] + start,
        "text": batches.unpack_binary(content, batches.lengths_to_bounds(sizes)),
    }


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _collect_lists_by_key(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, batches.Columns]:
    """Collect values into one row of lists per key to shuffle fewer rows. Keys must be sorted."""
    group_starts = np.flatnonzero(batches.flag_run_starts(keys))
    bounds = np.append(group_starts, len(keys))
    return keys[group_starts], {
        name: batches.to_list_array(values, bounds) for name, values in columns.items()
    }


def _compute_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, config: AnchorConfig, n_buckets: int
) -> _AnchorRuns:
    """Compute anchor runs in chunks. Each anchor ID is ``bucket << 32`` plus 32 bits of its hash."""

    def iter_chunk_runs() -> Iterator[_AnchorRuns]:
        for chunk in batches.iter_chunk_slices(bounds, _CHUNK_BYTES):
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            runs = _compute_minimizers(
                data[chunk_bounds[0] : chunk_bounds[-1]],
                chunk_bounds - chunk_bounds[0],
                config,
            )
            anchor = (runs.anchor % np.uint64(n_buckets << 32)).astype(np.int64)
            yield runs._replace(piece=runs.piece + chunk.start, anchor=anchor)

    return _AnchorRuns(*map(np.concatenate, zip(*iter_chunk_runs())))


def _compute_minimizers(
    data: np.ndarray, bounds: np.ndarray, config: AnchorConfig
) -> _AnchorRuns:
    length = config.length
    anchor_bytes = 8 * config.blocks
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    min_positions = batches.sliding_argmin(
        blocks * batches.HASH_MULTIPLIER, length - anchor_bytes + 1
    )

    is_start = batches.flag_run_starts(min_positions)
    is_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_start)
    piece = np.searchsorted(bounds, starts, "right") - 1
    limits = bounds[1:] - (length - 1)
    in_bounds = starts < limits[piece]
    starts = starts[in_bounds]
    piece = piece[in_bounds]
    anchor_starts = min_positions[starts]
    anchor = np.zeros(len(starts), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        anchor = batches.mixed(anchor + blocks[anchor_starts + offset])

    is_new_run = batches.flag_run_starts(piece, anchor)
    starts = starts[is_new_run]
    piece = piece[is_new_run]
    anchor = anchor[is_new_run]
    ends = np.minimum(np.append(starts[1:], len(data)), limits[piece])
    location_cols = (piece, starts - bounds[piece], ends - bounds[piece])
    return _AnchorRuns(*(column.astype(np.int32) for column in location_cols), anchor)
