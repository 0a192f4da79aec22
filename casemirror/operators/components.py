"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import lookup
from casemirror.scratch import materialize, scratch_folder


def node_hash(node_col: str, seed: int) -> Column:
    """Return the hash that sets a node's merge priority in the contraction step with this seed."""
    return xxhash64(lit(seed), node_col)


def least_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    hash_a = node_hash("a", seed)
    hash_b = node_hash("b", seed)
    candidates = edges.select(
        explode(array("a", "b")).alias("id"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("id").agg(min_by("candidate", "hash").alias("component"))


def connected_components(
    edges: DataFrame,
    merge_step: Callable[[DataFrame, int], DataFrame] = least_neighbours,
    output_dir: str | None = None,
) -> DataFrame:
    """Label the nodes of the undirected edges (`a`, `b`). Returns `id` and `component`, a representative node id.

    Each step merges every node into its minimum-hash neighbour. This removes a constant fraction of the nodes
    regardless of topology, so even a path graph converges in O(log n) steps, and fully contracted components drop
    out. Each step is materialized to shared storage, so it survives executor loss. A `merge_step` that looks beyond
    direct neighbours needs fewer steps. The final labels are stored in `output_dir`.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        edges = materialize(_normalize_edges(edges), scratch)
        labels = edges.select(col("a").alias("id"), col("b").alias("component")).limit(
            0
        )
        node_mappings = []
        while not edges.isEmpty():
            node_mapping = materialize(merge_step(edges, len(node_mappings)), scratch)
            node_mappings.append(node_mapping)
            hot_keys = HotKeys(edges, "a", "b")
            remapped_edges = lookup(
                edges, node_mapping, "a", hot=hot_keys, new_a="component"
            )
            remapped_edges = lookup(
                remapped_edges, node_mapping, "b", hot=hot_keys, new_b="component"
            )
            edges = materialize(
                _normalize_edges(
                    remapped_edges.select("new_a", "new_b").toDF("a", "b")
                ),
                scratch,
            )

        for node_mapping in reversed(node_mappings):
            resolved_mapping = lookup(
                node_mapping, labels, "component", later="component"
            )
            labels = resolved_mapping.select(
                "id", coalesce("later", "component").alias("component")
            )
        return materialize(labels, output_dir)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()
