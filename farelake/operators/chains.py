"""List ranking by pointer jumping, for linked lists of any length."""

from pyspark.sql import DataFrame

from farelake.operators.conform import union_by_name
from farelake.runtime import materialize


def compute_chain_depths(links_df: DataFrame) -> DataFrame:
    """Return each linked `node` with the `head` of its chain and its `distance` from it in hops.

    `links_df` holds `node` and its `previous` node. Both columns must be unique, so the joins are
    one-to-one, and there must be no cycles. Each iteration doubles how far back unresolved nodes
    point, so a chain of n nodes takes about log2(n) iterations, each writing fewer rows.
    """
    current_df = materialize(links_df).selectExpr(
        "node", "previous AS head", "1L AS distance", "false AS finished"
    )
    resolved_dfs = []
    while not (unresolved_df := current_df.filter("NOT finished")).isEmpty():
        pointers_df = union_by_name([*resolved_dfs, current_df]).toDF(
            "head", "further", "remaining", "arrived"
        )
        resolved_dfs.append(current_df.filter("finished"))
        # A node with no match in `pointers_df` has no predecessor, so it is the head.
        current_df = materialize(
            unresolved_df.join(pointers_df, "head", "left").selectExpr(
                "node",
                "nvl(further, head) AS head",
                "distance + nvl(remaining, 0) AS distance",
                "nvl(arrived, true) AS finished",
            )
        )
    return union_by_name([*resolved_dfs, current_df]).drop("finished")
