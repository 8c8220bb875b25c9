"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least

from tripmill.plans.joins import join_salted
from tripmill.plans.lineage import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each `node` with a `component_id`, the minimum node ID in its connected component.

    `edges` has the columns `node` and `other`. Each iteration rewires edges to the minimum neighbor
    of one endpoint, until every component is a star. The iteration count is polylogarithmic even
    for a path graph. Partial aggregation and a salted join handle skew from high-degree nodes.
    """
    node = col("node")
    neighbor = col("other")
    component_id = col("component_id")
    for is_large_star in cycle([True, False]):
        endpoints = greatest(node, neighbor).alias("node"), least(node, neighbor).alias(
            "other"
        )
        edges_to_smaller = workspace.materialize(
            edges.filter(node != neighbor).select(*endpoints).distinct()
        )
        edges_to_larger = edges_to_smaller.select(
            neighbor.alias("node"), node.alias("other")
        )
        edges_by_node = edges_to_smaller.union(edges_to_larger).groupBy("node")
        node_stats = workspace.store(
            edges_by_node.agg(
                least(node, F.min(neighbor)).alias("component_id"),
                count_if(neighbor < node).alias("below"),
                count_if(neighbor > node).alias("above"),
            ),
            unsettled=count_if((col("below") > 0) & (col("below") + col("above") > 1)),
        )
        components = node_stats.rows.select(node, component_id)
        if not node_stats.measures["unsettled"]:
            return components
        edges_to_rewire, degree_col = (
            (edges_to_larger, "above") if is_large_star else (edges_to_smaller, "below")
        )
        degrees = node_stats.rows.select(node, col(degree_col).alias("count"))
        rewired = join_salted(
            edges_to_rewire, components, ["node"], counts=degrees
        ).select(neighbor, component_id)
        edges = (rewired if is_large_star else rewired.union(components)).toDF(
            "node", "other"
        )
