"""Clustering of near-duplicate rows from their similarity links.

Exact duplicates form an equivalence class, and only one representative per class is searched. Search
tasks do not emit every matching pair. For each representative they emit its link count and one other
member of its cluster, so a cluster of any size needs only a few rows per member.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.tables import skew_join
from ludex.operators.components import connected_components
from ludex.scratch import materialize, materialize_and_count
from ludex.session import MAX_GROUP_ROWS, get_size_threshold


def group_by_digest(members: DataFrame) -> DataFrame:
    """Return ``digest, id, copies``: the minimum ``id`` and row count of ``members`` for each ``digest``."""
    return members.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )


def assign_components(
    members: DataFrame, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``id, n_links, component_id`` for all ``members``, given class-level links ``id, other, n_links``."""
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = _min_id_components(
        links.select(F.col("id").alias("a"), F.col("other").alias("b"))
    )
    class_components = classes.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    n_links = F.zeroifnull("n_links") + F.col("copies") - 1
    component_id = F.coalesce("component_id", "id")
    class_components = class_components.select(
        "digest", "copies", n_links.alias("n_links"), component_id.alias("component_id")
    )
    return skew_join(members, materialize(class_components), "digest", "copies").drop(
        "digest", "copies"
    )


def _min_id_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component_id`` for the endpoints of the edges ``a, b``. Small graphs are merged in a single task."""
    edges, n_edges = materialize_and_count(edges.filter("a != b").distinct())
    if n_edges <= get_size_threshold(edges.sparkSession, MAX_GROUP_ROWS):
        return edges.repartition(1).mapInArrow(
            _merge_edges, "id long, component_id long"
        )
    nodes = materialize(connected_components(edges))
    component_stats = nodes.groupBy("component").agg(
        F.min("node").alias("component_id"), F.count("*").alias("size")
    )
    return skew_join(nodes, component_stats, "component", "size").select(
        F.col("node").alias("id"), "component_id"
    )


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        ids, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = union_sets(np.arange(len(ids)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component_id": ids[roots]})


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left[i]`` and ``right[i]`` and return the new ``roots`` (the smallest node of each set)."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
