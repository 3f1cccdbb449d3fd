"""Join-based Louvain community detection (Blondel et al.), optimizing weighted modularity."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when, xxhash64

from farelake.operators.graphs import Graph
from farelake.runtime import materialize, materialize_with_metrics


def detect_communities(
    graph: Graph, initial_labels_df: DataFrame, min_gain: float = 1e-9
) -> DataFrame:
    """Assign each `node` to a `community`, identified by its smallest node id.

    The graph must have every edge in both directions and no self-loops. `initial_labels_df` gives
    nodes a string `label`; unlabelled nodes start as singletons. Modularity never falls below that
    of the initial assignment, and no single-node move or merge of two communities improves the
    result by more than `min_gain`.
    """
    edges = graph.edges.withColumn("weight", col("weight") / (graph.total_weight or 1))
    label_sql = "nvl(concat('given ', label), concat('alone ', node)) AS label"
    initial_df = _compute_degrees(edges).join(initial_labels_df, "node", "left")
    nodes = materialize(initial_df.selectExpr("node", "degree", label_sql))
    sweep_ids = count()
    while graph.total_weight:
        nodes = _run_local_moves(edges, nodes, min_gain, sweep_ids)
        coarse_edges = materialize(_coarsen_graph(edges, nodes))
        coarse_nodes = _compute_degrees(coarse_edges).withColumn("label", col("node"))
        merged_nodes = _run_local_moves(coarse_edges, coarse_nodes, min_gain, sweep_ids)
        if merged_nodes is coarse_nodes:
            break
        membership_df = nodes.withColumnRenamed("label", "group")
        nodes = membership_df.join(
            merged_nodes.selectExpr("node AS group", "label"), "group"
        ).drop("group")
    community_ids_df = nodes.groupBy("label").agg(F.min("node").alias("community"))
    return nodes.join(materialize(community_ids_df), "label").select(
        "node", "community"
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )


def _coarsen_graph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collapse each community into one node; intra-community edges become self-loops."""
    for endpoint in ("source", "target"):
        labelled_edges = edges.join(
            nodes.selectExpr(f"node AS {endpoint}", "label"), endpoint
        )
        edges = labelled_edges.withColumn(endpoint, col("label")).drop("label")
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _run_local_moves(
    edges: DataFrame, nodes: DataFrame, min_gain: float, sweep_ids: Iterator[int]
) -> DataFrame:
    """Move nodes until no gain exceeds `min_gain`. Return the same `nodes` object if none moved.

    Improving moves are applied in parallel and can conflict, so a sweep that does not raise
    modularity is retried with a smaller sample. The best move is always included, and is
    guaranteed to raise modularity when applied alone.
    """

    def evaluate_assignment(assignment_df: DataFrame) -> tuple[DataFrame, dict]:
        return materialize_with_metrics(
            _find_best_moves(edges, assignment_df, next(sweep_ids)),
            modularity=expr("sum(staying) / 2"),
            gain=F.max("gain"),
            mover=max_by("node", struct("gain", "node")),
        )

    (moves_df, metrics), sample_modulus = evaluate_assignment(nodes), 1
    while metrics["gain"] > min_gain:
        is_sampled = xxhash64("node", lit(next(sweep_ids))) % sample_modulus == 0
        should_move = (col("gain") > min_gain) & (
            is_sampled | (col("node") == metrics["mover"])
        )
        new_label = when(should_move, col("destination")).otherwise(col("label"))
        candidate_nodes = moves_df.select("node", "degree", new_label.alias("label"))
        next_moves_df, next_metrics = evaluate_assignment(candidate_nodes)
        if next_metrics["modularity"] > metrics["modularity"] + min_gain / 2:
            nodes = candidate_nodes
            moves_df = next_moves_df
            metrics = next_metrics
            sample_modulus = max(sample_modulus // 2, 1)
        else:
            sample_modulus *= 4
    return nodes


def _find_best_moves(edges: DataFrame, nodes: DataFrame, sweep_id: int) -> DataFrame:
    """Find each node's best `destination` community (current, neighbouring or new) and its `gain`.

    `staying` is the benefit of its current community; half its sum is modularity up to a constant.
    """
    volumes_df = nodes.groupBy("label").sum("degree").toDF("destination", "volume")
    neighbours_df = edges.filter("source <> target").join(
        nodes.selectExpr("node AS target", "label AS destination"), "target"
    )
    current_and_new_sql = (
        f"explode(array(label, concat('new {sweep_id} ', node))) AS destination"
    )
    candidates_df = (
        neighbours_df.selectExpr("source AS node", "destination", "weight")
        .unionByName(nodes.selectExpr("node", current_and_new_sql, "0D AS weight"))
        .groupBy("node", "destination")
        .agg(F.sum("weight").alias("links"))
        .join(nodes, "node")
        .join(materialize(volumes_df), "destination", "left")
    )
    volume_without_node = "nvl(volume, 0) - if(destination = label, degree, 0)"
    return (
        candidates_df.withColumn(
            "benefit", expr(f"2 * (links - degree * ({volume_without_node}))")
        )
        .groupBy("node", "label", "degree")
        .agg(
            expr("max(struct(benefit, destination)) AS best"),
            expr("max(benefit) FILTER (WHERE destination = label) AS staying"),
        )
        .selectExpr(
            "* EXCEPT (best)", "best.destination", "best.benefit - staying AS gain"
        )
    )
