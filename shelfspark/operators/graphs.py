"""Connected components and graph traversal in a logarithmic number of iterations.

Adjacency lists are never collected. Each iteration is staged as a table in the shared directory.
Checkpointing is not enough: it preserves Spark's size estimate, which every join multiplies, so
after about fifteen iterations the planner stalls on estimates with millions of digits.
"""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfspark.operators.joins import lookup, with_keys_in, without_keys_in
from shelfspark.sources.storage import checkpoint, limit_partitions, staged

_FEW_SOURCES = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by an edge (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node's representative is the first of itself and its neighbours in a
    random order. Nodes with the same representative are merged until no edges remain.
    """
    with ExitStack() as stack:
        label_mappings: list[DataFrame] = []
        edges = _stage_iteration(stack, _normalize_edges(edges))
        n_edges = n_initial_edges = edges.count()
        while n_edges:
            labels = _stage_iteration(
                stack,
                limit_partitions(
                    _choose_representatives(edges, seed=len(label_mappings)),
                    2 * n_edges,
                ),
            )
            label_mappings.append(labels)
            contracted = _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
            )
            edges = _stage_iteration(stack, limit_partitions(contracted, n_edges))
            n_edges = edges.count()
        reversed_mappings = reversed(label_mappings or [edges])
        components = reduce(
            lambda acc, mapping: _relabel_nodes(mapping, "name", acc), reversed_mappings
        )
        return checkpoint(
            limit_partitions(components, 2 * n_initial_edges).toDF("node", "component")
        )


def _stage_iteration(stack: ExitStack, df: DataFrame) -> DataFrame:
    return stack.enter_context(staged(df.sparkSession, df))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def random_sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("rank"), col(node).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(random_sort_key("a"), random_sort_key("b")).alias("first"),
    )
    representatives = endpoints.groupBy("node").agg(
        F.min("first")["node"].alias("name")
    )
    # Follow the mapping one more hop so that a hub and all its neighbours contract to one node.
    return _relabel_nodes(representatives, "name", representatives)


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup(df, labels.toDF(column, "_name"), [column])
    return joined.withColumn(column, coalesce("_name", column)).drop("_name")


def follow_links(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` link until reaching a terminal node.

    Returns ``node``, its terminal node ``end`` and the number of ``hops``. The last two are null
    if the path enters a cycle. Pointer jumping doubles the distance covered in each iteration.
    Once an iteration resolves no nodes, all remaining nodes are in a cycle or lead into one.
    """
    with ExitStack() as stack:
        one_hop = lit(1).cast("long").alias("hops")
        unresolved = _stage_iteration(
            stack, links.select("node", "target", one_hop, _ended_flag(False))
        )
        resolved = unresolved.limit(0)
        while True:
            updated = _stage_iteration(
                stack, _jump_pointers(unresolved, resolved.unionByName(unresolved))
            )
            newly_resolved, unresolved = updated.filter("ended"), updated.filter(
                ~col("ended")
            )
            if newly_resolved.isEmpty():
                break
            resolved = resolved.unionByName(newly_resolved)
        terminals = resolved.select("node", col("target").alias("end"), "hops")
        return checkpoint(
            terminals.unionByName(unresolved.select("node"), allowMissingColumns=True)
        )


def _ended_flag(value: Column | bool) -> Column:
    return lit(value).alias("ended")


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    state = struct("target", "hops", "ended").alias("ahead")
    target_states = all_nodes.select(col("node").alias("target"), state)
    return lookup(unresolved, target_states, ["target"]).select(
        "node",
        coalesce("ahead.target", "target").alias("target"),
        (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
        _ended_flag(coalesce("ahead.ended", lit(True))),
    )


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` in or reachable from ``start_nodes`` via edges (``source``, ``node``).

    Each iteration advances the frontier by one hop. It also shortcuts edges past unvisited nodes
    with a low in-degree, which halves the length of every chain.
    """
    with ExitStack() as stack:
        frontiers = [_stage_iteration(stack, start_nodes.select("node").distinct())]
        edges = _stage_iteration(
            stack, without_keys_in(edges, frontiers[0], ["node"]).distinct()
        )
        while True:
            next_nodes = with_keys_in(
                edges, frontiers[-1].toDF("source"), ["source"]
            ).select("node")
            frontiers.append(_stage_iteration(stack, next_nodes.distinct()))
            if frontiers[-1].isEmpty():
                return checkpoint(reduce(DataFrame.union, frontiers))
            edges = _stage_iteration(
                stack, _shortcut_edges(without_keys_in(edges, frontiers[-1], ["node"]))
            )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    low_in_degree_nodes = (
        edges.groupBy("node").count().filter(col("count") <= _FEW_SOURCES)
    )
    skippable = with_keys_in(edges, low_in_degree_nodes, ["node"])
    predecessors = skippable.select("node", "source").toDF("source", "earlier")
    source = coalesce("earlier", "source").alias("source")
    shortcuts = lookup(edges, predecessors, ["source"]).select(source, "node")
    return shortcuts.filter(col("source") != col("node")).distinct()
