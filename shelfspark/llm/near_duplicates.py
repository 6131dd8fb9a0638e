"""Near-duplicate document detection with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree keys a document by a few MinHash values and is stored as the sorted order of those keys,
so similar documents share long prefixes. A document's *region* is the shortest prefix shared by
only a few documents, so the depth adapts: shallow where documents are sparse, and deep where many
share a template. Its candidates are the documents in its region and its two neighbours in sort
order. ``similar_sets`` then verifies the candidates against their full shingle sets.

Longer prefixes separate increasingly similar pairs, and a bucket may still be oversized at maximum
depth. An oversized bucket with a long prefix therefore becomes a single candidate cluster, which
``similar_sets`` resolves exactly.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from shelfspark.llm import batches
from shelfspark.llm.columns import utf8_bytes
from shelfspark.llm.minhash import CHUNK_BYTES, ShingleSets, SimilarityConfig
from shelfspark.llm.neighbours import link_neighbours
from shelfspark.llm.rows import (
    ROW_KEY,
    select_with_row_key,
    scratch_tables,
    seniority,
    split_by_key_bitmap,
    row_struct,
)
from shelfspark.llm.similar_sets import BLOCK_BYTES, cluster_similar_sets
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import lookup
from shelfspark.sources.storage import checkpoint

N_TREES = 20
REGION_SIZE = 16

# A key holds one byte for the tree index and one MinHash byte per level.
_TREE_DEPTH = 7
# Similar rows that share a prefix this long are linked regardless of bucket size. Buckets with
# shorter prefixes can be oversized purely by chance.
_ALWAYS_LINK_DEPTH = 4
_SKETCH_SIGMAS = 5
_SKETCHES_SCHEMA = """doc_id long, version long, n_shingles long, digest binary, keys array<long>,
    sketch binary"""


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_trees: int = N_TREES,
    region_size: int = REGION_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``is_first`` and ``n_members`` for each row.

    Similar pairs form connected components, each identified by its smallest ``doc_id``. There are
    no false positive edges. With the defaults, a pair exactly at the threshold is missed with
    probability below 1 in 10,000 regardless of the other rows, and more similar pairs far less
    often. A lower threshold needs more trees.

    Null, empty and blank texts never match. Duplicate rows match each other and have the same
    ``is_first``. Rows that share only an id are each compared by their own text, and null ids sort
    last. Other columns are ignored, and empty input yields empty output.
    """
    if not 1 <= n_trees <= 127:
        raise ValueError("n_trees must be from 1 to 127")
    texts = select_with_row_key(docs, utf8_bytes("text").alias("text"))
    with scratch_tables() as materialize:
        raw_sketches = batches.map_batches(
            texts, partial(_compute_sketches, similarity, n_trees), _SKETCHES_SCHEMA
        )
        sketches = materialize(
            raw_sketches.withColumn("node", monotonically_increasing_id())
        )

        def generate_candidates(distinct_sketches: DataFrame) -> DataFrame:
            entries = distinct_sketches.select(
                explode("keys").alias("key"), "node", "sketch"
            )
            find_pairs = partial(
                _find_candidate_pairs,
                region_size,
                _max_sketch_distance(similarity, n_trees * _TREE_DEPTH),
            )
            return link_neighbours(entries, find_pairs, region_size, materialize)

        def attach_text(nodes: DataFrame) -> DataFrame:
            keyed_nodes = materialize(
                nodes.join(sketches.select("node", *ROW_KEY), "node")
            )
            return lookup(
                split_by_key_bitmap(texts, keyed_nodes)[0],
                keyed_nodes,
                ROW_KEY,
                "inner",
                match_nulls=True,
            )

        cluster_labels = cluster_similar_sets(
            sketches,
            generate_candidates,
            attach_text,
            similarity,
            block_bytes,
            materialize,
        )
        rows = materialize(
            lookup(
                sketches.select(*ROW_KEY, "n_shingles", "digest"),
                cluster_labels,
                ["digest"],
            )
        )
        sort_key = struct(seniority().alias("seniority"), *ROW_KEY)
        components = rows.groupBy("label").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
        first_key = coalesce("first", sort_key)
        return checkpoint(
            lookup(rows, components, ["label"]).select(
                *ROW_KEY,
                "n_shingles",
                first_key["doc_id"].alias("component_id"),
                (first_key == sort_key).alias("is_first"),
                coalesce("n", lit(1)).alias("n_members"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig(), **options
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all columns."""
    duplicates = find_near_duplicates(docs, similarity, **options).filter(
        col("n_members") > 1
    )
    candidates, unaffected = split_by_key_bitmap(
        select_with_row_key(docs, row_struct()), duplicates
    )
    duplicate_flags = duplicates.groupBy(*ROW_KEY, "is_first").agg(
        count("*").alias("n_rows")
    )
    flagged = lookup(candidates, duplicate_flags, ROW_KEY, match_nulls=True)
    retained = flagged.filter(coalesce("is_first", lit(True)))
    has_duplicate_key = coalesce("n_rows", lit(1)) > 1
    deduplicated = first_per_group(
        retained.filter(has_duplicate_key), ROW_KEY, [to_json("row")]
    )
    parts = (unaffected, retained.filter(~has_duplicate_key), deduplicated)
    return reduce(DataFrame.union, (part.select("row.*") for part in parts))


def _compute_sketches(
    similarity: SimilarityConfig, n_trees: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    """Compute each document's key in every tree and a sketch of two bits per MinHash value."""
    for chunk in batches.iter_text_chunks(rows, CHUNK_BYTES):
        shingle_sets = ShingleSets.of(chunk["text"].to_pylist(), similarity.width)
        signatures, row_offsets = shingle_sets.min_hashes(
            n_trees * _TREE_DEPTH
        ), np.arange(len(chunk) + 1)
        keys = np.empty((len(chunk), n_trees, 1 + _TREE_DEPTH), np.uint8)
        keys[:, :, 0] = np.arange(n_trees)
        keys[:, :, 1:] = (signatures >> 56).reshape(len(chunk), n_trees, _TREE_DEPTH)
        sketch = np.hstack(
            [np.packbits(signatures & bit != 0, axis=1) for bit in (1, 2)]
        )
        yield {
            "doc_id": chunk["doc_id"],
            "version": chunk["version"],
            "n_shingles": shingle_sets.sizes,
            "digest": shingle_sets.digests(),
            "keys": batches.to_list_array(
                keys.view(">i8").astype(np.int64).ravel(), row_offsets * n_trees
            ),
            "sketch": batches.unpack_binary(
                sketch.ravel(), row_offsets * sketch.shape[1]
            ),
        }


def _max_sketch_distance(similarity: SimilarityConfig, n_hashes: int) -> float:
    """Return a conservative upper bound on the sketch distance between similar sets.

    Unequal MinHash values differ in their two sketch bits with probability 3/4.
    """
    p_mismatch = 0.75 * (1 - similarity.percent / 100)
    return n_hashes * p_mismatch + _SKETCH_SIGMAS * math.sqrt(
        n_hashes * p_mismatch * (1 - p_mismatch)
    )


def _find_candidate_pairs(
    region_size: int, max_distance: float, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs in sorted rows, pruning those whose sketch distance is too large.

    Rows in an oversized bucket at ``_ALWAYS_LINK_DEPTH`` are chained regardless of sketch distance,
    because any number of dissimilar rows may sort between two similar ones.
    """
    keys = rows["key"].to_numpy()
    sketches = batches.pack_binary(rows["sketch"])[0].reshape(len(keys), 2, -1)

    # Common prefix length with the row at offset 1, offset 2, and so on; -1 across trees.
    key_xor = keys[1:] ^ keys[:-1]
    prefix_lengths = [
        sum(
            (key_xor >> 8 * byte == 0).astype(np.int8)
            for byte in range(1 + _TREE_DEPTH)
        )
        - 1
    ]
    while len(prefix_lengths) < region_size:
        prefix_lengths.append(
            np.minimum(prefix_lengths[-1][:-1], prefix_lengths[-1][1:])
        )

    # A row's prefix bucket is oversized if it contains two rows that are ``region_size`` apart.
    depth = np.ones(len(keys), np.int8)
    oversized_depth = prefix_lengths[-1]
    for shift in range(region_size + 1):
        depth_view = depth[shift : shift + len(oversized_depth)]
        np.maximum(depth_view, oversized_depth + 1, out=depth_view)

    chained_idx = np.flatnonzero(
        (prefix_lengths[0] >= _ALWAYS_LINK_DEPTH) & (depth[:-1] > _ALWAYS_LINK_DEPTH)
    )
    pairs = [(chained_idx, chained_idx + 1)]
    for offset, lengths in enumerate(prefix_lengths, 1):
        left_idx = np.flatnonzero(
            lengths >= (1 if offset == 1 else depth[: len(lengths)])
        )
        sketch_xor = sketches[left_idx] ^ sketches[left_idx + offset]
        similar_idx = left_idx[
            np.bitwise_count(sketch_xor[:, 0] | sketch_xor[:, 1]).sum(axis=1)
            <= max_distance
        ]
        pairs.append((similar_idx, similar_idx + offset))
    return tuple(map(np.concatenate, zip(*pairs)))
