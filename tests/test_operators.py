"""Test that skew-aware operators match naive implementations and distribute hot keys across partitions."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.operators.components import connected_components
from ludex.operators.links import first_distinct_occurrences, deduplicate_links
from ludex.operators.ordering import (
    OrderedGroups,
    exact_quantiles,
    highest,
    lowest,
    total,
    with_row_number,
)
from ludex.operators.routing import seed_urls
from ludex.operators.skew import find_skewed_keys, fits_broadcast, key_slot, salted_join
from ludex.schemas import INPUT_SCHEMAS
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    rng = Random(1)
    rows = [
        (rng.choice(("hot", f"k{n % 90}")), n, rng.choice((None, *range(40))))
        for n in range(300)
    ]
    return rows, spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, n int, value int"
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates_cover_exactly_the_preceding_rows(
    skewed, as_if_huge, sliced
):
    rows, df = skewed
    value_col = F.col("value")
    groups = OrderedGroups.of(df, ["key"], ["n"], sliced)
    actual_df = groups.looking_back(
        sum=total(value_col), high=highest(value_col), low=lowest(value_col)
    ).rows
    preceding, expected = defaultdict(list), []
    for key, n, value in rows:
        aggregates = {
            "sum": sum(preceding[key]),
            "high": max(preceding[key], default=None),
            "low": min(preceding[key], default=None),
        }
        expected.append({"key": key, "n": n, "value": value} | aggregates)
        preceding[key] += [] if value is None else [value]
    assert_same_rows(actual_df, expected)


def test_exact_quantiles_interpolate(skewed, as_if_huge):
    rows, df = skewed
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        values_by_key[key] += [] if value is None else [value]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    expected = [
        {"key": key}
        | {name: float(np.quantile(values, q)) for name, q in quantiles.items()}
        for key, values in values_by_key.items()
        if values
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "value", **quantiles), expected)


def test_row_numbers_are_consecutive_across_partitions(skewed, as_if_huge):
    numbered_rows = with_row_number(skewed[1], ["n"], "row_no").collect()
    assert sorted((row.n, row.row_no) for row in numbered_rows) == [
        (n, n) for n in range(300)
    ]


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, skewed, as_if_huge
):
    _, df = skewed
    lookup_df = spark.createDataFrame(
        [("hot", "a"), ("k1", "b"), ("unused", "c")], "key string, name string"
    )
    joined_df = salted_join(
        df, lookup_df.hint("merge"), ["key"], "left", find_skewed_keys(df, ["key"])
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    rows_with_partition = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition if row.key == "hot"}) > 1


def test_salted_join_distributes_identical_rows_of_hot_key(spark, as_if_huge):
    df = spark.range(400, numPartitions=20).select(F.col("id") * 0).toDF("id")
    lookup_df = spark.range(1).hint("merge")
    partition_ids_df = salted_join(
        df, lookup_df, ["id"], "left", find_skewed_keys(df, ["id"])
    ).select(F.spark_partition_id())
    partition_ids = partition_ids_df.collect()
    assert len(partition_ids) == 400 and len(set(partition_ids)) > 3


def test_skew_detection_does_not_limit_key_count(spark, as_if_huge):
    df = spark.range(12_000).select((F.col("id") % 3000).alias("key"))
    assert set(find_skewed_keys(df, ["key"])) == {
        row[0] for row in df.select(key_slot(["key"])).collect()
    }


def test_broadcast_check_counts_exploded_rows(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10), copies=10**9)


def test_large_page_range_is_expanded_across_partitions(spark):
    templates_df = spark.createDataFrame(
        [(1, "/{page}", 1, 250_001)], INPUT_SCHEMAS["listing_templates"]
    )
    seeds_df = seed_urls(templates_df).withColumn("task", F.spark_partition_id())
    n_urls, last_page, n_partitions = seeds_df.agg(
        F.count_distinct("url"), F.max("page_no"), F.count_distinct("task")
    ).first()
    assert n_urls == last_page == 250_001 and n_partitions > 1


def test_connected_components_of_path_star_and_pair_graphs(spark):
    expected_components = [range(300), range(1000, 1200), range(2000, 2002)]
    edges = [
        *zip(expected_components[0], expected_components[0][1:]),
        *((1100, node) for node in expected_components[1]),
        (2001, 2000),
        (2000, 2001),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(nodes) for nodes in expected_components
    ]


@pytest.mark.parametrize("n_hot", [0, 40])
def test_duplicate_link_rows_count_once_with_or_without_skew(spark, as_if_huge, n_hot):
    rows = [
        *[(1, "moss", 5, 1, None)] * 2,
        (1, "moss", 5, 2, "Tied"),
        (2, "moss", 7, 3, "Same id"),
        (2, "moss", 6, 3, "Same id, other values"),
        *[(1, None, 1, 4, "")] * 2,
        (None, "", 3, 5, "No crawl"),
        *[(None, "", None, None, None)] * 2,
        *[
            (1, key, 9 - n % 4, 100 + n, f"Hot {n}")
            for key in ("hot", None)
            for n in range(n_hot)
        ]
        * 2,
    ]
    links_df = spark.createDataFrame(
        rows, "crawl_id long, source_key string, seen_at int, row_id long, name string"
    )
    order_by = ["seen_at", "row_id"]
    assert_same_rows(
        first_distinct_occurrences(links_df, order_by),
        deduplicate_links(links_df.distinct(), order_by),
    )
    assert first_distinct_occurrences(links_df.limit(0), order_by).isEmpty()
