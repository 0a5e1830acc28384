"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.functions.frames import join_null_safe
from gatelag.sources.scratch import Scratch


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add `least`, the minimum of the node in `node_col` and its neighbours, without collecting adjacency lists."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return join_null_safe(edges, min_neighbours, [node_col], "left").withColumn(
        "least", F.coalesce("least", node_col)
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. `moved` flags the edges that either step changed."""
    is_rewired = F.col("least") != F.col("low")
    large_star = _with_min_neighbour(edges, "low").select(
        "high", F.col("least").alias("low"), is_rewired.alias("moved")
    )
    small_star = _with_min_neighbour(large_star, "high").select(
        F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | is_rewired).alias("moved"),
    )
    return small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reduce edges (`high` > `low`) to star graphs, linking each component's minimum node to all its other nodes.

    The number of iterations is logarithmic in the longest path. Each iteration is checkpointed to `scratch`.
    """
    while True:
        edges = scratch.keep(_contract_edges(edges.select("high", "low")))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def with_component(df: DataFrame, star_edges: DataFrame, node_col: str) -> DataFrame:
    """Add `component_id`: the minimum node connected to the node in `node_col`, including itself."""
    components = star_edges.select(
        F.col("high").alias(node_col), F.col("low").alias("component_id")
    )
    return df.join(components, node_col, "left").withColumn(
        "component_id", F.coalesce("component_id", node_col)
    )
