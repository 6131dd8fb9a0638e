import random

from shelfspark.operators.graphs import (
    connected_components,
    follow_links,
    find_reachable_nodes,
)
from tests.support.rows import make_df, values


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *((n, n + 1) for n in range(200)),
        *((1000, n) for n in range(1001, 1300)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)),
        *((5, 4), (5, 4), (9000, 9000)),
    ]
    expected: list[set[int]] = []
    for a, b in edges:
        overlapping = [component for component in expected if component & {a, b}]
        expected = [c for c in expected if c not in overlapping] + [
            {a, b}.union(*overlapping)
        ]

    actual: dict[int, list[int]] = {}
    for node, component in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(c) for c in expected if len(c) > 1
    )


def test_long_path_converges_to_single_component(spark):
    edges_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    sizes = connected_components(edges_df).groupBy("component").count().collect()
    assert [row["count"] for row in sizes] == [20_001]


def test_follow_links_resolves_any_depth_and_returns_null_for_cycles(spark):
    rng = random.Random(2)
    links = {n: n + 1 for n in range(130)}
    links |= {500: 500, 600: 601, 601: 602, 602: 600, 603: 600}
    links |= {n: rng.randrange(1000, 1110) for n in range(1000, 1100)}

    def find_terminal_node(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    actual = follow_links(
        make_df(spark, "node int, target int", links.items())
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (node, *find_terminal_node(node)) for node in sorted(links)
    ]


def test_reachable_nodes_match_bfs_on_random_graph_and_long_paths(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(420)]
    edges += [(node, node + 1) for node in range(1000, 1200)]
    edges += [(node + 1, node) for node in range(1100, 1300)]
    edges += [(source, 2000) for source in range(1190, 1210)]
    expected, frontier = set(), {0, 1, 1000, 5000}
    start_nodes_df = make_df(spark, "node int", zip(frontier))
    while frontier:
        expected |= frontier
        frontier = {node for source, node in edges if source in frontier} - expected
    actual_df = find_reachable_nodes(
        start_nodes_df, make_df(spark, "source int, node int", edges)
    )
    assert values(actual_df) == list(zip(sorted(expected)))
