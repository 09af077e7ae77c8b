"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tallyfold.checkpoints import checkpoint
from tallyfold.operators.joins import join_lookup


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Label each ``node`` of an undirected graph with ``component``, its minimum reachable node.

    Each iteration relinks nodes to their minimum neighbour, shortening all paths at once, so a
    chain of length n converges in about log(n) iterations. Adjacency lists are never materialized.
    """
    links = checkpoint(
        edges.filter(col(source) != col(target))
        .select(
            greatest(source, target).alias("node"),
            least(source, target).alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(links):
        links = checkpoint(_merge_parents(_link_to_grandparents(links)))
    nodes = edges.select(explode(array(source, target)).alias("node")).distinct()
    return nodes.join(links, "node", "left").select(
        "node", coalesce("parent", "node").alias("component")
    )


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _link_to_grandparents(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    # The join key is skewed: nearly all links in a large component end up with the same parent.
    return join_lookup(links, grandparents, ["parent"], "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _merge_parents(links: DataFrame) -> DataFrame:
    """Link each node and all of its parents to the node's minimum parent."""
    return (
        links.join(_get_min_parents(links), "node")
        .select(
            explode(array("node", "parent")).alias("node"), col("least").alias("parent")
        )
        .filter(col("node") != col("parent"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints = links.select(posexplode(array("node", "parent")).alias("side", "name"))
    return (
        endpoints.groupBy("name")
        .agg(F.min("side").alias("side"), count("*").alias("n_links"))
        .filter((col("side") == 0) & (col("n_links") > 1))
        .isEmpty()
    )
