"""Verify candidate pairs and group texts by exact similarity.

Texts with identical shingle sets are deduplicated into one *node*. Candidate edges connect nodes
into *clusters*. Within a cluster the resulting groups are exact: they are the connected components
of the similar pairs, compared on their full sets. Text is shuffled to its cluster rather than once
per pair.

A cluster too large for one task is split into blocks. Its *hubs*, the most representative texts,
are replicated to every block so that a large group of near-duplicates is connected in one pass.
Only the texts outside that group are then compared against all blocks. If there are many of them,
the cluster is first subdivided by its rarest shingles, which never separates two similar texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from shelfspark.llm import batches
from shelfspark.llm.minhash import CHUNK_BYTES, ShingleSets, SimilarityConfig
from shelfspark.llm.neighbours import label_components
from shelfspark.llm.rows import Materializer
from shelfspark.operators.graphs import connected_components
from shelfspark.operators.groups import first_per_group, top_per_group
from shelfspark.operators.joins import lookup
from shelfspark.sources.storage import limit_partitions

BLOCK_BYTES = 2 << 20

_TEXTS_PER_BLOCK = 512
_N_HUBS = 8
_FEW_BLOCKS = 8
_MATRIX_CELLS = 1 << 22


def cluster_similar_sets(
    sketches: DataFrame,
    generate_candidates: Callable[[DataFrame], DataFrame],
    with_text: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    block_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return a group ``label`` for each ``digest`` in ``sketches``, omitting single-row groups.

    Each row of ``sketches`` has a unique ``node`` and the ``digest`` of its shingle set.
    ``generate_candidates`` turns sketches into candidate edges (``a``, ``b``) between nodes, and
    ``with_text`` adds the binary ``text`` column to a DataFrame of nodes.
    """
    non_empty = sketches.dropna(subset="digest")
    candidate_edges = generate_candidates(
        first_per_group(non_empty, ["digest"], ["node"])
    )
    clusters = connected_components(candidate_edges).toDF("node", "cluster")
    members = materialize(
        with_text(clusters).select("cluster", "node", "text").dropDuplicates(["node"])
    )
    labels = _CandidateVerifier(
        similarity, block_bytes, materialize, clusters.count()
    ).labels(members)

    sets = non_empty.groupBy("digest").agg(
        F.min("node").alias("node"), count("*").alias("n_rows")
    )
    labelled = lookup(sets, materialize(labels), ["node"])
    duplicates = labelled.filter((col("n_rows") > 1) | col("label").isNotNull())
    return duplicates.select("digest", coalesce("label", "node").alias("label"))


@dataclass(frozen=True)
class _CandidateVerifier:
    similarity: SimilarityConfig
    block_bytes: int
    keep: Materializer
    n_members: int

    def labels(self, members: DataFrame, may_divide: bool = True) -> DataFrame:
        """Return each ``node`` with a match in its cluster, and its group's representative as ``label``."""
        block_counts = _count_blocks(members, self.block_bytes, "n_blocks")
        oversized = self._keep_narrow(block_counts.filter(col("n_blocks") > 1))
        labels = self._links(
            _assign_tiles(lookup(members, oversized, ["cluster"], "left_anti"), lit(0))
        )
        if oversized.isEmpty():
            return labels
        edge_dfs = self._crowd_links(
            lookup(members, oversized, ["cluster"], "inner"), may_divide
        )
        return labels.union(
            connected_components(reduce(DataFrame.union, edge_dfs).toDF("a", "b"))
        )

    def _crowd_links(self, members: DataFrame, may_divide: bool) -> Iterator[DataFrame]:
        set_stats = self._keep_narrow(
            _compute_set_stats(_build_shingle_sets(members, self.similarity.width))
        )
        candidate_nodes = self._keep_narrow(
            _filter_candidate_nodes(set_stats, self.similarity)
        )
        candidates = self.keep(lookup(members, candidate_nodes, ["node"], "inner"))
        block_labels = self.keep(
            _compare_within_tiles(_build_hub_tiles(candidates), self.similarity)
        )
        yield block_labels.select("node", "label")

        largest_group_nodes = self._keep_narrow(_get_largest_group_nodes(block_labels))
        remaining = lookup(candidates, largest_group_nodes, ["node"], "left_anti")
        grid = self._keep_narrow(_count_blocks(remaining, self.block_bytes, "n_rows"))
        should_split = (col("n_rows") > _FEW_BLOCKS) & lit(may_divide)
        to_split = grid.filter(should_split)
        to_compare = grid.filter(~should_split)
        if not to_compare.isEmpty():
            yield self._links(_meetings(remaining, candidates, to_compare))
        if not to_split.isEmpty():
            subclusters = self._divided(
                lookup(candidates, to_split, ["cluster"], "left_semi")
            )
            yield self.labels(subclusters, may_divide=False)

    def _divided(self, members: DataFrame) -> DataFrame:
        rare_shingles = self.keep(
            _select_rarest_shingles(
                _build_shingle_sets(members, self.similarity.width), self.similarity
            )
        )
        first_nodes = rare_shingles.groupBy("cluster", "shingle").agg(
            F.min("node").alias("first")
        )
        edges = lookup(rare_shingles, first_nodes, ["cluster", "shingle"]).select(
            "node", "first"
        )
        subclusters = connected_components(edges.toDF("a", "b")).toDF("node", "cluster")
        return self.keep(members.select("node", "text").join(subclusters, "node"))

    def _links(self, tiles: DataFrame) -> DataFrame:
        return _compare_within_tiles(tiles, self.similarity).select("node", "label")

    def _keep_narrow(self, df: DataFrame) -> DataFrame:
        return self.keep(limit_partitions(df, self.n_members))


def _count_blocks(members: DataFrame, block_bytes: int, name: str) -> DataFrame:
    block_fraction = greatest(length("text") / block_bytes, lit(1 / _TEXTS_PER_BLOCK))
    return members.groupBy("cluster").agg(
        ceil(F.sum(least(block_fraction, lit(1)))).alias(name)
    )


def _assign_tiles(members: DataFrame, tile: Column, is_hub: bool = False) -> DataFrame:
    tiles = members.select("cluster", "node", "text", tile.alias("tile"))
    return tiles.withColumn("is_hub", lit(is_hub))


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _build_shingle_sets(members: DataFrame, width: int) -> DataFrame:
    def compute_shingles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for chunk in batches.iter_text_chunks(record_batches, CHUNK_BYTES):
            sets = ShingleSets.of(chunk["text"].to_pylist(), width)
            shingles = batches.to_list_array(sets.shingles.view(np.int64), sets.bounds)
            yield {"cluster": chunk["cluster"], "node": chunk["node"], "set": shingles}

    return batches.map_batches(
        members, compute_shingles, "cluster long, node long, set array<long>"
    )


def _select_rarest_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select each set's rarest shingles for prefix filtering, then drop those unique to one node.

    The prefix is one shingle longer than the number a similar set can be missing. All sets use the
    same ordering, so any two similar sets share at least one of the selected shingles.
    """
    node_shingles = sets.select(
        "cluster", "node", F.size("set").alias("size"), explode("set").alias("shingle")
    )
    shared_shingles = (
        node_shingles.groupBy("cluster", "shingle").count().filter(col("count") > 1)
    )
    n_rarer = (
        row_number().over(Window.partitionBy("node").orderBy("count", "shingle")) - 1
    )
    size = col("size").cast("long")
    return (
        lookup(node_shingles, shared_shingles, ["cluster", "shingle"])
        .withColumn("is_rare", similarity.holds(size - n_rarer, size))
        .filter(col("is_rare") & col("count").isNotNull())
        .select("cluster", "node", "shingle")
    )


def _compute_set_stats(sets: DataFrame) -> DataFrame:
    """Count each node's shingles (``size``) and those unique to it within its cluster (``private``)."""
    unique_shingles = (
        sets.withColumn("shingle", explode("set"))
        .groupBy("cluster", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("n_holders"))
        .filter(col("n_holders") == 1)
    )
    return (
        sets.select("cluster", "node", F.size("set").alias("size"))
        .unionByName(unique_shingles, allowMissingColumns=True)
        .groupBy("cluster", "node")
        .agg(F.sum("size").alias("size"), count("shingle").alias("private"))
    )


def _filter_candidate_nodes(
    set_stats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` that could reach the similarity threshold, with its ``private_share``.

    ``private_share`` is the fraction of a node's shingles that are unique to it. Such shingles count
    toward a pair's union but never its intersection, which gives an upper bound on Jaccard
    similarity. This prunes texts that share only boilerplate with their cluster.
    """
    size, n_unique = col("size"), col("private")
    cluster_minimums = set_stats.groupBy("cluster").agg(
        F.min(size).alias("smallest"), F.min(n_unique).alias("fewest")
    )
    min_union_size = greatest(size + col("fewest"), n_unique + col("smallest"))
    return (
        lookup(set_stats, cluster_minimums, ["cluster"])
        .filter(similarity.holds(size - n_unique, min_union_size))
        .select("node", (n_unique / size).alias("private_share"))
    )


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    hubs = top_per_group(
        members, ["cluster"], ["private_share", "node"], _N_HUBS, "place"
    )
    replicated_hubs = _assign_tiles(
        hubs, explode(_all_block_ids("n_blocks")), is_hub=True
    )
    return _assign_tiles(members, _block_id("n_blocks")).unionByName(replicated_hubs)


def _get_largest_group_nodes(labels: DataFrame) -> DataFrame:
    group_sizes = labels.groupBy("cluster", "label").count()
    largest = first_per_group(group_sizes, ["cluster"], [desc("count"), "label"])
    return lookup(labels, largest, ["cluster", "label"], "left_semi").select("node")


def _meetings(remaining: DataFrame, members: DataFrame, grid: DataFrame) -> DataFrame:
    """Build tiles pairing each of the ``n_rows`` blocks of ``remaining`` with every block of its cluster."""
    row = _block_id("n_rows")
    column = _block_id("n_blocks")
    width = col("n_blocks")
    row_tiles = transform(
        _all_block_ids("n_blocks"), lambda block_id: row * width + block_id
    )
    column_tiles = transform(
        _all_block_ids("n_rows"), lambda block_id: block_id * width + column
    )
    return _assign_tiles(
        lookup(remaining, grid, ["cluster"], "inner"), explode(row_tiles)
    ).unionByName(
        _assign_tiles(
            lookup(members, grid, ["cluster"], "inner"), explode(column_tiles)
        )
    )


def _compare_within_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Label the connected nodes within each tile, using a hub as the label if the component has one."""

    def compare_tiles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        matches = []
        for (cluster, _), tile in groupby(
            batches.iter_rows(record_batches), itemgetter(0, 1)
        ):
            texts = {node: text for _, _, node, text in tile}
            nodes = list(texts)
            sets = ShingleSets.of(list(texts.values()), similarity.width)
            labels = _label_similar_sets(sets, similarity)
            matched_indices = np.flatnonzero(np.bincount(labels)[labels] > 1)
            matches.extend(
                (cluster, nodes[i], nodes[labels[i]]) for i in matched_indices
            )
            if len(matches) >= _TEXTS_PER_BLOCK:
                yield dict(zip(("cluster", "node", "label"), zip(*matches)))
                matches = []
        if matches:
            yield dict(zip(("cluster", "node", "label"), zip(*matches)))

    partitioned = tiles.repartition(
        batches.get_shuffle_partitions(tiles), "cluster", "tile"
    )
    sorted_tiles = partitioned.sortWithinPartitions(
        "cluster", "tile", desc("is_hub"), "node"
    )
    texts = sorted_tiles.select("cluster", "tile", "node", "text")
    return batches.map_batches(
        texts, compare_tiles, "cluster long, node long, label long"
    )


def _label_similar_sets(sets: ShingleSets, similarity: SimilarityConfig) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    All pairwise intersection sizes come from a single matrix product, computed in chunks.
    """
    sizes = sets.sizes
    _, shingle_ids, frequencies = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = np.count_nonzero(is_shared)
    chunk_size = _MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    is_similar = similarity.holds(intersections, sizes[:, None] + sizes - intersections)
    return label_components(len(sizes), *np.nonzero(is_similar))
