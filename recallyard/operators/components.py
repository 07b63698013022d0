"""Connected components, computed by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never exceeds the initial edge count and converges in few iterations, even on long paths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from recallyard.operators.joins import join_dimension
from recallyard.sources.scratch import materialize, materialize_measuring


def find_connected_components(node_tokens: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected by shared `token` values.

    Returns one row per `node`, with the minimum node id in its group as `component`. Null tokens
    create no edges. Nodes sharing a token are linked to the minimum node rather than pairwise, so
    a token shared by n nodes produces O(n) edges.
    """
    node_tokens = materialize(node_tokens.distinct())
    non_null_tokens = node_tokens.filter("token IS NOT NULL")
    token_stats = non_null_tokens.groupBy("token").agg(
        F.min("node").alias("low"), count("*").alias("holders")
    )
    edges = (
        join_dimension(non_null_tokens, token_stats.filter("holders > 1"), ["token"])
        .filter("node != low")
        .selectExpr("node AS high", "low")
    )
    star_edges = contract_to_stars(materialize(edges)).withColumnRenamed("high", "node")
    nodes = node_tokens.select("node").distinct()
    return nodes.join(star_edges, "node", "left").selectExpr(
        "node", "coalesce(low, node) AS component"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire `high` -> `low` edges until each points to the minimum node in its component."""
    while True:
        min_neighbour_by_low = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("least")
        )
        large_star = join_dimension(
            edges, min_neighbour_by_low, ["low"], "left"
        ).selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        min_neighbour_by_high = large_star.groupBy("high").agg(
            F.min("low").alias("least")
        )
        small_star = join_dimension(
            large_star, min_neighbour_by_high, ["high"]
        ).selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        distinct_edges = small_star.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        edges, metrics = materialize_measuring(distinct_edges, moved=count_if("moved"))
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges
