"""Tests for PageRank and clustering against pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

from pyspark.sql.types import LongType

from tests.support import datasets, plain
from tests.support.compare import assert_same_rows, parametrize_jobs, collect_rows
from viewmill.model import build_schema
from viewmill.operators import graph
from viewmill.plans.behaviour import product_clusters, product_pagerank
from viewmill.sources.inputs import read_user_views


def load_product_graph(data_dir: str) -> tuple[set[int], list[tuple[int, int, int]]]:
    bronze_rows = datasets.read(data_dir, "bronze_views")
    transitions = [
        (user, a, b)
        for user, a, b in plain.get_product_transitions(bronze_rows, reach=1)
        if a != b
    ]
    return {row["product_id"] for row in plain.user_views(bronze_rows)}, transitions


def components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pagerank(data_dir: str, iterations: int) -> list[tuple]:
    products, transitions = load_product_graph(data_dir)
    out_degree = Counter(a for _, a, _ in transitions)
    in_degree = Counter(b for _, _, b in transitions)
    scores = {product: 1 / len(products) for product in products}
    for _ in range(iterations):
        dangling_mass = sum(
            score for product, score in scores.items() if not out_degree[product]
        )
        contributions = {product: dangling_mass / len(products) for product in products}
        for _, a, b in transitions:
            contributions[b] += scores[a] / out_degree[a]
        scores = {
            product: 0.15 / len(products) + 0.85 * contributions[product]
            for product in products
        }
    return [
        (product, in_degree[product], out_degree[product], scores[product])
        for product in products
    ]


@parametrize_jobs(product_pagerank)
def test_pagerank_matches_reference_after_twenty_iterations(result, data_dir):
    assert_same_rows(result, pagerank(data_dir, iterations=20))


def test_pagerank_is_unchanged_when_hubs_are_split(spark, awkward_dir):
    ranks_df = graph.product_pagerank(
        read_user_views(spark, awkward_dir), iterations=3, hub_links=4
    )

    assert_same_rows(ranks_df, pagerank(awkward_dir, iterations=3))


def test_pagerank_is_uniform_without_transitions(spark, tmp_path):
    views = [datasets.view(user_id=i, product_id=i) for i in range(4)]

    ranks_df = product_pagerank(spark, datasets.write(tmp_path, bronze_views=views))

    assert_same_rows(ranks_df, [(i, 0, 0, 0.25) for i in range(4)])


@parametrize_jobs(product_clusters)
def test_clusters_are_connected_components_of_mutual_top_neighbours(result, data_dir):
    products, transitions = load_product_graph(data_dir)
    edge_users = defaultdict(lambda: defaultdict(set))
    for user, a, b in transitions:
        edge_users[a][b].add(user)
        edge_users[b][a].add(user)
    top_neighbours = {
        a: [
            b
            for _, b in sorted(
                (-len(users), b) for b, users in neighbours.items() if len(users) >= 2
            )[:5]
        ]
        for a, neighbours in edge_users.items()
    }
    edges = [
        (a, b)
        for a, neighbours in top_neighbours.items()
        for b in neighbours
        if a in top_neighbours[b]
    ]

    assert_same_rows(
        result,
        [
            (node, min(component), len(component))
            for node, component in components(products, edges).items()
        ],
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = Random(4).sample(range(-(10**6), 10**6), 1_700)
    chain, (hub, *spokes), ring = nodes[:1_500], nodes[1_500:1_650], nodes[1_650:]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes),
        *pairwise([*ring, ring[0]]),
    ]
    edge_rows = [{"low": min(edge), "high": max(edge)} for edge in edges]
    schema = build_schema(low=LongType(), high=LongType())

    nodes_by_root = defaultdict(list)
    for node, root in collect_rows(
        graph.connected_components(datasets.create_df(spark, edge_rows, schema))
    ):
        nodes_by_root[root].append(node)

    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, [chain, [hub, *spokes], ring])
    )
