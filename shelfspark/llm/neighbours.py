"""Candidate edge generation between rows that are close together in sort order.

Rows are range-partitioned and sorted, so a skewed key is spread across many tasks, and each task
holds one batch at a time. Edges are returned as star graphs: at most one edge per row, however many
rows are similar.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfspark.llm import batches
from shelfspark.llm.rows import Materializer

# Maps a batch of sorted rows to the row indices of each edge's two endpoints.
PairingFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the lowest node in its connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def link_neighbours(
    entries: DataFrame,
    find_pairs: PairingFunction,
    max_offset: int,
    materialize: Materializer,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the nodes paired within ``max_offset`` sorted rows.

    ``entries`` must have the sort columns ``key`` and ``node``, plus any that ``find_pairs`` needs.
    The first and last rows of all partitions are rescanned together, so that edges crossing a
    partition boundary are not lost.
    """
    schema = f"a long, b long, seam {entries.schema.simpleString()}"

    def scan_partitions(rows: DataFrame) -> DataFrame:
        sorted_rows = rows.sortWithinPartitions("key", "node")
        return batches.map_batches(
            sorted_rows, partial(_scan, find_pairs, max_offset), schema
        )

    within_partitions = materialize(
        scan_partitions(entries.repartitionByRange("key", "node"))
    )
    across_partitions = scan_partitions(
        within_partitions.filter(col("a").isNull()).select("seam.*").repartition(1)
    )
    return (
        within_partitions.unionByName(across_partitions)
        .dropna(subset="a")
        .select("a", "b")
    )


def _scan(
    find_pairs: PairingFunction, max_offset: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    def wrap_boundary_rows(boundary: pa.RecordBatch) -> batches.Columns:
        null_nodes = pa.nulls(len(boundary), pa.int64())
        return {"a": null_nodes, "b": null_nodes, "seam": boundary.to_struct_array()}

    overlap, n_seen = [], 0
    for batch in rows:
        yield wrap_boundary_rows(batch[: max(max_offset - n_seen, 0)])
        buffer = pa.concat_batches([*overlap, batch])
        labels = label_components(len(buffer), *find_pairs(buffer))
        linked_idx = np.flatnonzero(labels != np.arange(len(buffer)))
        nodes = buffer["node"].to_numpy()
        null_boundaries = pa.nulls(len(linked_idx), pa.struct(buffer.schema))
        yield {
            "a": nodes[linked_idx],
            "b": nodes[labels[linked_idx]],
            "seam": null_boundaries,
        }
        overlap = [buffer[-max_offset:]]
        n_seen = n_seen + len(batch)
    if n_seen > max_offset:
        yield wrap_boundary_rows(overlap[0][-min(max_offset, n_seen - max_offset) :])
