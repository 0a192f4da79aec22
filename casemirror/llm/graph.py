"""Connected components of linked rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemirror.operators.components import (
    connected_components,
    least_neighbours,
    node_hash,
)
from casemirror.operators.joins import skew_join
from casemirror.scratch import materialize

# Approximate maximum number of edges a task holds in memory.
LINKS_PER_TASK = 1_000_000


def find_connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Label each `id` in the edge list (`a`, `b`) with the minimum id in its component, as `class_id`.

    The result is materialized in `folder`.
    """
    labels = connected_components(links, _contract_within_partitions, folder)
    min_ids = labels.groupBy("component").agg(F.min("id").alias("class_id"))
    return materialize(
        skew_join(labels, min_ids, ["component"], by="id").select("id", "class_id"),
        folder,
    )


def find_local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `size` - 1 with the minimum node in their component, given the edges (`left`, `right`)."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents


def _contract_within_partitions(links: DataFrame, seed: int) -> DataFrame:
    """Run one contraction step, treating all nodes connected within a partition as direct neighbours."""
    hashed = links.select(
        "a",
        "b",
        node_hash("a", seed).alias("hash_a"),
        node_hash("b", seed).alias("hash_b"),
    )
    star_edges = hashed.coalesce(links.count() // LINKS_PER_TASK + 1).mapInArrow(
        _contract_partition, "a long, b long"
    )
    return least_neighbours(star_edges, seed)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(links: pa.Table) -> pa.RecordBatch:
    """Connect each node directly to the node with the minimum hash in its component."""
    a, b, hash_a, hash_b = (column.to_numpy() for column in links.columns)
    nodes, first_indices, indices = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
    nodes = nodes[hash_order]
    indices = np.argsort(hash_order)[indices]
    return pa.record_batch(
        {
            "a": nodes,
            "b": nodes[
                find_local_components(len(nodes), indices[: len(a)], indices[len(a) :])
            ],
        }
    )
