"""Distributed connected components using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from farelake.runtime import materialize, materialize_with_metrics, size_partitions


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`node`, `other`) to its component's smallest node, `root`.

    In each iteration a node takes its smallest lower neighbour as parent and shortcuts to its
    grandparent, while its other edges are rewired to the parents of their endpoints. Path lengths
    halve and the edge count never grows (Liu and Tarjan, Simple Concurrent Connected Components).
    Parents are materialized so that Spark can split a join that is skewed by a high-degree root.

    Partitions are sized by the remaining edge count in each iteration. `input_edges` is counted
    first, so it should be materialized.
    """
    endpoints = input_edges.selectExpr(
        "node AS one", "other AS another", "true AS moved"
    )
    edges, metrics = _materialize_edges(endpoints, input_edges.count())
    while metrics["moved"]:
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("parent"))
        parents = materialize(size_partitions(min_neighbours, metrics["edges"]))
        endpoints = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "next"), "low", "left")
            .selectExpr(
                "if(low = parent, high, parent) AS one",
                "nvl(next, low) AS another",
                "low != parent OR next IS NOT NULL AS moved",
            )
        )
        edges, metrics = _materialize_edges(endpoints, metrics["edges"])
    roots = edges.selectExpr("low AS node", "low AS root").distinct()
    return edges.selectExpr("high AS node", "low AS root").unionByName(roots)


def _materialize_edges(endpoints: DataFrame, row_count: int) -> tuple[DataFrame, dict]:
    """Materialize the distinct edges, excluding self-loops, with `edges` and `moved` counts."""
    edges = (
        endpoints.filter("one != another")
        .selectExpr(
            "greatest(one, another) AS high", "least(one, another) AS low", "moved"
        )
        .distinct()
    )
    return materialize_with_metrics(
        size_partitions(edges, row_count), edges=count("*"), moved=count_if("moved")
    )
