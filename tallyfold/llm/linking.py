"""Link similar items within each bucket without materializing all of the bucket's pairs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyfold.operators.joins import join_lookup

SimilarityFn = Callable[[pa.Array], np.ndarray]


def link_similar_nodes(
    entries: DataFrame, similarity_fn: SimilarityFn, tile_rows: int
) -> DataFrame:
    """Return (``node``, ``parent``) edges connecting each probe to its bucket's similar members.

    ``entries`` has the columns ``bucket``, ``node``, ``item`` and ``is_probe``, which is false for
    members. ``similarity_fn`` maps an array of items to their adjacency matrix.

    Each bucket is partitioned into tiles of about ``tile_rows`` probes and as many members, so
    group size stays bounded for large buckets. Each tile emits a spanning forest, which has fewer
    edges than the tile has rows but the same connected components as all its similar pairs.
    """
    is_probe = col("is_probe")
    tile_grids = (
        entries.groupBy("bucket")
        .agg(
            ceil(count_if(is_probe) / tile_rows).alias("probe_parts"),
            ceil(count_if(~is_probe) / tile_rows).alias("member_parts"),
            (F.min(xxhash64("node")) < F.max(xxhash64("node"))).alias("is_shared"),
        )
        .filter("probe_parts > 0 AND member_parts > 0 AND is_shared")
        .drop("is_shared")
    )
    n_own_parts = when(is_probe, col("probe_parts")).otherwise(col("member_parts"))
    n_other_parts = when(is_probe, col("member_parts")).otherwise(col("probe_parts"))
    own_part = pmod(xxhash64("node"), n_own_parts)
    other_part = col("other")
    width = col("member_parts")
    tile = when(is_probe, own_part * width + other_part).otherwise(
        other_part * width + own_part
    )
    node_type = entries.schema["node"].dataType.simpleString()

    def build_forest(rows: pa.Table) -> pa.Table:
        return _spanning_forest(similarity_fn, rows)

    return (
        join_lookup(entries, tile_grids, ["bucket"])
        .withColumn("other", explode(sequence(lit(0), n_other_parts - 1)))
        .select("bucket", tile.alias("tile"), "node", "item")
        .groupBy("bucket", "tile")
        .applyInArrow(build_forest, f"node {node_type}, parent {node_type}")
    )


def _spanning_forest(similarity_fn: SimilarityFn, tile: pa.Table) -> pa.Table:
    nodes = pc.unique(tile["node"]).sort()
    items = tile["item"].take(pc.index_in(nodes, tile["node"])).combine_chunks()
    roots = _connected_components(similarity_fn(items))
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(children), "parent": nodes.take(roots[children])}
    )


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the root of each node's connected component.

    Attaches each root to its smallest neighbour and compresses paths until no edge spans two trees.
    """
    roots = np.arange(len(adjacency))
    left, right = np.nonzero(adjacency)
    while (is_cross_edge := left != right).any():
        left = left[is_cross_edge]
        right = right[is_cross_edge]
        np.minimum.at(roots, left, right)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
