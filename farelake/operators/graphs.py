"""Weighted graphs, with PageRank and shortest paths implemented as iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from farelake.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_STEPS_PER_JOB = 8


class Graph:
    """A directed graph of bigint nodes, at most one (`source`, `target`, `weight`) edge per pair."""

    def __init__(self, edges: DataFrame):
        self.edges, metrics = materialize_with_metrics(
            edges.select("source", "target", "weight"), weight=F.sum("weight")
        )
        self.total_weight = metrics["weight"] or 0
        self.nodes = self.edges.selectExpr(
            "explode(array(source, target)) AS node"
        ).distinct()


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each `node`'s PageRank `score`, its stationary probability under a random walk.

    With probability `damping` the walk follows an edge, chosen by weight. Otherwise, and always
    from a dangling node, it teleports to a random node. Iteration stops when the L1 change over a
    batch of steps is at most `tolerance`.
    """
    nodes, node_metrics = materialize_with_metrics(
        _node_exit_probabilities(graph, damping), nodes=count("*")
    )
    if not node_metrics["nodes"]:
        return nodes.selectExpr("source AS node", "0D AS score")
    transitions_df = materialize(
        _transition_probabilities(graph, nodes, node_metrics["nodes"], damping)
    )
    ranks_df = transitions_df.filter("place.is_hub").selectExpr(
        "next AS place", "chance AS share"
    )
    delta = 1.0
    while delta > tolerance:
        next_ranks_df = ranks_df
        for _ in range(_STEPS_PER_JOB):
            contributions = next_ranks_df.join(transitions_df, "place").groupBy(
                col("next").alias("place")
            )
            next_ranks_df = contributions.agg(expr("sum(share * chance) AS share"))
        comparison_df, metrics = materialize_with_metrics(
            next_ranks_df.join(ranks_df.toDF("place", "before"), "place"),
            change=expr("sum(abs(share - before))"),
        )
        ranks_df = comparison_df.drop("before")
        delta = metrics["change"]

    node_ranks_df = ranks_df.filter("NOT place.is_hub").selectExpr(
        "place.node AS source", "share"
    )
    raw_scores_df, metrics = materialize_with_metrics(
        node_ranks_df.join(nodes, "source").selectExpr(
            "source AS node", "share / leaving AS time"
        ),
        time=F.sum("time"),
    )
    return raw_scores_df.select("node", (col("time") / metrics["time"]).alias("score"))


def _node_exit_probabilities(graph: Graph, damping: float) -> DataFrame:
    """Return each node (`source`) with its `outgoing` weight and exit probability (`leaving`)."""
    endpoints_df = graph.edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (source, weight)",
        "source = target AS is_loop",
    )
    self_loop_fraction = "nvl(sum(weight) FILTER (WHERE is_loop) / sum(weight), 0)"
    return endpoints_df.groupBy("source").agg(
        F.sum("weight").alias("outgoing"),
        expr(f"1 - {damping}D * {self_loop_fraction} AS leaving"),
    )


def _transition_probabilities(
    graph: Graph, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Return the probability (`chance`) of each `next` state on leaving a state (`place`).

    Self-loops are excluded: they only lengthen a visit, and convergence is much faster without
    them. Teleports go through a virtual hub state, so each step is one join with no global
    aggregate. The hub has its own self-loop to prevent endless oscillation between hub and nodes.
    """

    def build_state_sql(node_col: str) -> str:
        return f"named_struct('is_hub', {node_col} IS NULL, 'node', nvl({node_col}, 0))"

    edge_transitions_df = (
        graph.edges.filter("source <> target")
        .join(nodes, "source")
        .selectExpr(
            "source", "target", f"{damping}D * weight / outgoing / leaving AS chance"
        )
    )
    to_hub = f"source, NULL, if(outgoing IS NULL, 1, 1 - {damping}D) / leaving"
    from_hub = f"NULL, source, 0.5D / {num_nodes}"
    hub_self_loop_df = graph.edges.sparkSession.sql("SELECT NULL, NULL, 0.5D")
    return (
        edge_transitions_df.union(nodes.selectExpr(f"stack(2, {to_hub}, {from_hub})"))
        .union(hub_self_loop_df)
        .selectExpr(
            f"{build_state_sql('source')} AS place",
            f"{build_state_sql('target')} AS next",
            "chance",
        )
    )


def shortest_paths(graph: Graph) -> DataFrame:
    """Compute the shortest weighted path `length` from each `source` to each other reachable `target`."""
    num_partitions = get_shuffle_partitions(graph.edges.sparkSession)
    next_hops_df = graph.edges.selectExpr(
        "source AS target", "target AS next", "weight"
    )
    paths_df = frontier_df = graph.edges.selectExpr(
        "source", "target", "double(weight) AS length"
    )
    is_shorter = expr("before IS NULL OR length < before")
    while True:
        # Only paths improved in the last iteration can shorten others. Each fans out along many
        # edges, so repartition even a small frontier to use all cores.
        extended_df = frontier_df.repartition(num_partitions, "source").join(
            next_hops_df, "target"
        )
        candidates_df = extended_df.selectExpr(
            "source", "next AS target", "length + weight AS offer"
        )
        merged_df, metrics = materialize_with_metrics(
            paths_df.unionByName(
                candidates_df.filter("source <> target"), allowMissingColumns=True
            )
            .groupBy("source", "target")
            .agg(
                expr("min(length) AS before"), expr("min(nvl(length, offer)) AS length")
            ),
            improved=count_if(is_shorter),
        )
        paths_df = merged_df.drop("before")
        frontier_df = merged_df.filter(is_shorter).drop("before")
        if not metrics["improved"]:
            return paths_df
