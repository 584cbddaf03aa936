"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.skew import lookup_join, stage_if_large
from txnrisk.sources.scratch import stage_and_check_any


def smallest_reachable(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to ``root``, the minimum node in its connected component.

    Root nodes get no row of their own. Edges are redirected to smaller nodes until every component is a star.
    The iteration count is logarithmic in component size, even for chains. High-degree nodes are salted at either
    endpoint to handle skew.
    """
    edges_df, needs_iteration = stage_and_check_any(
        input_edges_df.filter("a != b").selectExpr(
            "greatest(a, b) as node", "least(a, b) as root"
        )
    )
    while needs_iteration:
        edges_df, needs_iteration = stage_and_check_any(
            _small_star(_large_star(edges_df)), "moved"
        )
    return edges_df.drop("moved")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "next")
    joined_df = lookup_join(edges_df.drop("moved"), min_neighbour_df, ["root"])
    return stage_if_large(
        joined_df.selectExpr(
            "node", "coalesce(next, root) as root", "next is not null as moved"
        )
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    redirected_df = lookup_join(edges_df, min_neighbour_df, ["node"]).selectExpr(
        "if(root = least, node, root) as node",
        "least as root",
        "moved or root != least as moved",
    )
    return redirected_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
