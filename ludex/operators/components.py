"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.skew import find_skewed_keys, salted_join
from ludex.scratch import materialize, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in the undirected edges ``a, b``; a component's ID is a member node.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash. This
    removes a constant fraction of the nodes, so even a long chain needs only O(log n) iterations,
    each on a smaller graph. High-degree nodes are aggregated before shuffles and salted in joins.
    """
    edges, n_edges = materialize_and_count(_canonicalize_edges(edges))
    mappings = []
    while n_edges:
        mapping = materialize(_min_neighbours(edges, seed=len(mappings)))
        mappings.append((mapping, 2 * n_edges))
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = _relabel_nodes(
                relabelled,
                endpoint,
                mapping,
                find_skewed_keys(edges, [endpoint], at_most=n_edges),
            )
        edges, n_edges = materialize_and_count(_canonicalize_edges(relabelled))
    if not mappings:
        return edges.toDF("node", "component")

    # Compose the node mappings from the smallest graph back to the original one.
    components, _ = mappings.pop()
    for mapping, max_nodes in reversed(mappings):
        components = _relabel_nodes(
            mapping,
            "component",
            components,
            find_skewed_keys(mapping, ["component"], max_nodes),
        )
    return components.select("node", "component")


def summarize_components(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per component and join them back to ``nodes``, which has one row per ``node``.

    An isolated node forms its own component.
    """
    joined = nodes.join(connected_components(edges), "node", "left")
    members, n_members = materialize_and_count(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    summaries = members.groupBy("component").agg(*aggregates)
    skewed_keys = find_skewed_keys(members, ["component"], at_most=n_members)
    return salted_join(members, summaries, ["component"], "inner", skewed_keys).drop(
        "component"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("id"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, skewed_keys: list[int]
) -> DataFrame:
    """Replace each node in ``column`` with its component in ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_into")
    )
    joined = salted_join(df, lookup, [column], "left", skewed_keys)
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_into")
