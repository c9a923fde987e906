"""Tag co-occurrence analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.routing import PagesOfKind
from ludex.operators.skew import find_skewed_keys, last_per_key, salted_join
from ludex.operators.storefront import extract_detail_values
from ludex.scratch import materialize_and_count


def tag_pairs(detail_pages: PagesOfKind, min_titles: int = 2) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_titles`` titles, with their lift.

    Uses the latest page of each title. Pairs are generated within each page's tag list, after
    pruning tags below the minimum support and grouping identical lists. Repartitioning spreads
    pair generation for a long list across many tasks.
    """
    page_tags = extract_detail_values(detail_pages, ["source_key", "page_id"], ["tags"])
    titles, n_titles = materialize_and_count(
        last_per_key(page_tags, ["source_key"], ["page_id"])
        .filter(F.array_size("tags") > 0)
        .select("page_id", "tags")
    )
    title_tags = titles.select(
        "page_id", F.explode(F.array_distinct("tags")).alias("tag")
    )
    frequent_tags = (
        title_tags.groupBy("tag")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_titles)
    )
    tag_lists = (
        salted_join(
            title_tags,
            frequent_tags,
            ["tag"],
            "inner",
            find_skewed_keys(title_tags, ["tag"], at_most=n_titles),
        )
        .groupBy("page_id")
        .agg(F.sort_array(F.collect_list(F.struct("tag", "n"))).alias("tags"))
        .groupBy("tags")
        .count()
    )
    pairs = (
        tag_lists.select("*", F.posexplode("tags").alias("index", "a"))
        .repartition("a", "tags")
        .withColumn(
            "b", F.explode(F.slice("tags", F.col("index") + 2, F.array_size("tags")))
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("n_titles"))
        .filter(F.col("n_titles") >= min_titles)
    )
    lift = (
        F.col("n_titles")
        * float(n_titles)
        / (F.col("a.n").cast("double") * F.col("b.n"))
    )
    return pairs.select(
        F.col("a.tag").alias("tag_a"),
        F.col("b.tag").alias("tag_b"),
        "n_titles",
        lift.alias("lift"),
    )
