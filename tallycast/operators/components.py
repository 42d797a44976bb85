"""Connected components by alternating star operations (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.workspace import materialize, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `member` to the smallest node in its connected component, returned as `anchor`.

    Each input edge connects a `member` to a smaller `anchor`. A component's smallest node never appears as a member.
    The iteration count is logarithmic in the longest path length, and no step collects a node's adjacency list.
    """
    edges = checkpoint(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: every member has exactly one anchor and is not itself an anchor."""
    endpoints = edges.select(
        F.posexplode(F.array("anchor", "member")).alias("is_member", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_member").alias("is_member"), F.count("*").alias("n_links")
    )
    return nodes.filter((F.col("is_member") == 1) & (F.col("n_links") > 1)).isEmpty()


def _get_min_anchors(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("member").agg(F.min("anchor").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: reconnect each member to its anchor's smallest anchor, if there is one."""
    parent_anchors = _get_min_anchors(edges).withColumnRenamed("member", "anchor")
    new_edges = edges.join(parent_anchors, "anchor", "left").select(
        "member", F.coalesce("lowest", "anchor").alias("anchor")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each member and its other anchors to its smallest anchor."""
    new_member = F.when(F.col("anchor") == F.col("lowest"), F.col("member")).otherwise(
        F.col("anchor")
    )
    new_edges = edges.join(_get_min_anchors(edges), "member").select(
        new_member.alias("member"), F.col("lowest").alias("anchor")
    )
    return new_edges.distinct()
