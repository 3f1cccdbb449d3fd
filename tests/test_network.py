"""Tests comparing graph operators and zone network reports with NumPy reference results."""

from itertools import permutations

import numpy as np
import pytest

from farelake.operators.communities import detect_communities
from farelake.operators.graphs import Graph, page_rank, shortest_paths
from farelake.reports.duckdb_sql import ROUTE_DURATION_PERCENTILES
from farelake.reports.network import zone_communities, zone_flow_rank, zone_travel_times
from farelake.sources.duckdb_sql import HAS_ROUTE, TRIPS
from tests.builders import collect_rows
from tests.comparison import sql_rows

ROUTE_TRIPS = f"""
SELECT pulocationid, dolocationid, count(*) FROM {TRIPS} WHERE {HAS_ROUTE} GROUP BY ALL"""


def to_adjacency_matrix(edges, fill_value=0.0):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    return nodes, matrix


def reference_pagerank(edges, damping=0.85) -> dict:
    nodes, weights = to_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


def all_pairs_shortest_paths(edges) -> dict:
    nodes, dist = to_adjacency_matrix(edges, np.inf)
    for via in range(len(nodes)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    return {
        (nodes[i], nodes[j]): dist[i, j]
        for i, j in np.argwhere(dist < np.inf)
        if i != j
    }


def modularity(weights, labels) -> float:
    expected = np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum()
    labels = np.array(labels)
    return (weights - expected)[labels[:, None] == labels].sum() / weights.sum()


@pytest.fixture
def graph_of(spark):
    schema = "source bigint, target bigint, weight bigint"
    return lambda edges: Graph(spark.createDataFrame(edges, schema))


def test_page_rank_handles_self_loops_and_dangling_and_unreachable_nodes(graph_of):
    edges = [(1, 1, 5), (1, 2, 1), (2, 1, 2), (2, 3, 2), (4, 1, 1)]
    scores = dict(collect_rows(page_rank(graph_of(edges), damping=0.5, tolerance=1e-6)))
    assert scores == pytest.approx(reference_pagerank(edges, damping=0.5), abs=1e-6)


def test_shortest_paths_prefer_cheaper_multi_hop_path_and_omit_unreachable_pairs(
    graph_of,
):
    edges = [
        (1, 2, 1),
        (2, 3, 1),
        (3, 4, 1),
        (1, 4, 9),
        (4, 1, 2),
        (5, 1, 7),
        (8, 9, 3),
    ]
    lengths = {
        (a, b): length for a, b, length in shortest_paths(graph_of(edges)).collect()
    }
    assert lengths == all_pairs_shortest_paths(edges)


def test_detect_communities_separates_cliques_despite_poor_initial_labels(
    spark, graph_of
):
    clique_edges = [
        (a, b, 10)
        for nodes in ([1, 2, 3], [7, 8, 9])
        for a, b in permutations(nodes, 2)
    ]
    initial_labels_df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (7, "a"), (8, "b"), (9, "b")], ["node", "label"]
    )
    communities_df = detect_communities(
        graph_of([*clique_edges, (3, 7, 1), (7, 3, 1)]), initial_labels_df
    )
    assert collect_rows(communities_df) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (7, 7),
        (8, 7),
        (9, 7),
    ]


def test_detect_communities_merges_triangles_in_ring_of_cliques(spark, graph_of):
    clique_edges = [
        (3 * n + a, 3 * n + b, 1)
        for n in range(30)
        for a, b in permutations(range(3), 2)
    ]
    ring_edges = [
        (*pair, 1)
        for n in range(30)
        for pair in permutations((3 * n, (3 * n + 4) % 90))
    ]
    initial_labels_df = spark.range(90).selectExpr(
        "id AS node", "string(id div 3) AS label"
    )
    labels = [
        label
        for _, label in collect_rows(
            detect_communities(graph_of(clique_edges + ring_edges), initial_labels_df)
        )
    ]
    weights = to_adjacency_matrix(clique_edges + ring_edges)[1]
    assert len(set(labels)) <= 15
    assert modularity(weights, labels) > modularity(
        weights, [n // 3 for n in range(90)]
    )


def test_empty_graph_returns_no_rows(spark, graph_of):
    graph = graph_of([])
    empty_labels_df = spark.createDataFrame([], "node bigint, label string")
    results = (
        page_rank(graph),
        shortest_paths(graph),
        detect_communities(graph, empty_labels_df),
    )
    assert [result_df.count() for result_df in results] == [0, 0, 0]


def test_zone_ranks(spark, data_dir):
    routes = sql_rows(ROUTE_TRIPS, data_dir)
    (zones, trip_counts), scores = to_adjacency_matrix(routes), reference_pagerank(
        routes
    )
    assert collect_rows(zone_flow_rank(spark, data_dir)) == [
        (
            zone,
            trip_counts[n].sum(),
            trip_counts[:, n].sum(),
            pytest.approx(scores[zone], abs=1e-10),
        )
        for n, zone in enumerate(zones)
    ]


def test_zone_travel_times(spark, any_data):
    direct_times = {
        (origin, destination): median
        for origin, destination, trip_count, median, _ in sql_rows(
            ROUTE_DURATION_PERCENTILES, any_data
        )
        if origin != destination and trip_count >= 3
    }
    shortest_times = all_pairs_shortest_paths(
        [(*pair, median) for pair, median in direct_times.items()]
    )
    assert collect_rows(zone_travel_times(spark, any_data)) == [
        (*pair, pytest.approx(seconds), pytest.approx(direct_times.get(pair)))
        for pair, seconds in shortest_times.items()
    ]


def test_zone_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, samples
):
    data_dir = str(samples / "sf0.01")
    zones, trip_counts = to_adjacency_matrix(
        [edge for edge in sql_rows(ROUTE_TRIPS, data_dir) if edge[0] != edge[1]]
    )
    weights = trip_counts + trip_counts.T
    actual_zones, weighted_degrees, labels = zip(
        *collect_rows(zone_communities(spark, data_dir))
    )
    assert list(actual_zones) == zones and list(weighted_degrees) == list(
        weights.sum(axis=0)
    )
    assert all(zones[labels.index(label)] == label for label in labels)

    boroughs = dict(
        sql_rows(
            "SELECT locationid, 'in ' || min(borough) FROM zone_lookup GROUP BY 1",
            data_dir,
        )
    )
    actual_modularity = modularity(weights, labels)
    assert actual_modularity >= modularity(
        weights, [boroughs.get(zone) or str(zone) for zone in zones]
    )
    for n in range(len(zones)):
        for new_label in {*labels, -1}:
            assert (
                modularity(weights, [*labels[:n], new_label, *labels[n + 1 :]])
                <= actual_modularity + 1e-9
            )
