"""Title history reports: version history, crawl-to-crawl diffs and entity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.keys import digest
from ludex.functions.text import fingerprint, is_filled
from ludex.operators.components import summarize_components
from ludex.operators.ordering import OrderedGroups, runs
from ludex.operators.skew import (
    find_skewed_keys,
    fits_broadcast,
    last_per_key,
    lookup_join,
    salted_join,
)
from ludex.operators.titles import RECENCY
from ludex.schemas import PRICE_FIELDS, RECORD_FIELDS
from ludex.scratch import materialize_and_count

VERSIONED_FIELDS = ("name", *PRICE_FIELDS, "review_summary")


def title_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged title name, prices and review label."""
    keyed_records = records.dropna(subset="source_key").select(
        "source_key", *RECENCY, *VERSIONED_FIELDS
    )
    observations = last_per_key(
        keyed_records, ["source_key", "scraped_at"], ["record_id"]
    ).drop("record_id")
    is_skewed = bool(find_skewed_keys(keyed_records, ["source_key"]))
    timeline = OrderedGroups.of(
        observations, ["source_key"], ["scraped_at"], sliced=is_skewed
    )
    return runs(timeline, F.struct(*VERSIONED_FIELDS), "scraped_at").select(
        "source_key",
        F.col("run_no").alias("version_no"),
        "state.*",
        F.col("first_at").alias("valid_from"),
        F.col("ended_at").alias("valid_to"),
        F.col("n_rows").alias("n_sightings"),
    )


def crawl_diff(records: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Return the titles added, removed or changed between consecutive finished record crawls."""
    crawl_window = Window.partitionBy("kept").orderBy("started_at", "crawl_id")
    crawls = crawl_runs.filter(
        (F.col("kept") == "records") & F.col("finished_at").isNotNull()
    ).select(
        "crawl_id",
        F.lag("crawl_id").over(crawl_window).alias("before"),
        F.lead("crawl_id").over(crawl_window).alias("after"),
    )
    fingerprinted = records.dropna(subset="source_key").withColumn(
        "description", fingerprint(F.col("description"))
    )
    snapshots = last_per_key(
        lookup_join(
            fingerprinted, crawls, ["crawl_id"], "inner", fits_broadcast(crawl_runs)
        ),
        ["crawl_id", "source_key"],
        RECENCY,
    )

    # Each title snapshot is used in two comparisons: as the new side of one and the old side of the next.
    def build_diff_side(
        current_id_col: str, previous_id_col: str, is_new: bool
    ) -> Column:
        crawl_ids = [
            F.col(current_id_col).alias("crawl_id"),
            F.col(previous_id_col).alias("previous_crawl_id"),
        ]
        return F.struct(*crawl_ids, F.lit(is_new).alias("is_new"))

    diff_sides = F.inline(
        F.array(
            build_diff_side("crawl_id", "before", True),
            build_diff_side("after", "crawl_id", False),
        )
    )
    compared = (
        snapshots.select(
            "source_key", F.struct(*RECORD_FIELDS).alias("state"), diff_sides
        )
        .dropna(subset=["crawl_id", "previous_crawl_id"])
        .groupBy("crawl_id", "source_key", "previous_crawl_id")
        .agg(
            F.max(F.when(F.col("is_new"), F.col("state"))).alias("new"),
            F.max(F.when(~F.col("is_new"), F.col("state"))).alias("old"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    in_both = old.isNotNull() & new.isNotNull()
    changed_fields = [
        F.when(in_both & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(RECORD_FIELDS)
    ]
    change_columns = {
        "change": change_type,
        "changed_fields": F.array_compact(F.array(*changed_fields)),
    }
    return (
        compared.filter(~old.eqNullSafe(new))
        .withColumns(change_columns)
        .drop("old", "new")
    )


def title_identity(records: DataFrame) -> DataFrame:
    """Assign one ``title_id`` to all records connected by a shared URL or a shared name and developer.

    Finds the connected components of a graph with URLs and name-developer pairs as nodes and records
    as edges, so any number of records with the same URL collapse into a single node.
    """

    def build_node_id(*columns: str) -> Column:
        return digest(F.to_json(F.struct(*columns)))

    url_node = F.when(F.col("source_key").isNotNull(), build_node_id("source_key"))
    name_developer_node = F.when(
        is_filled(F.col("name")) & is_filled(F.col("developer")),
        build_node_id("name", "developer"),
    )
    edges, n_records = materialize_and_count(
        records.select("record_id", url_node.alias("a"), name_developer_node.alias("b"))
    )
    record_nodes = edges.withColumn(
        "node", F.coalesce("a", "b", build_node_id("record_id"))
    )
    nodes = record_nodes.groupBy("node").agg(
        F.min("record_id").alias("first_record"),
        F.count("*").alias("n"),
        (F.count("a") > 0).alias("is_address"),
    )
    titles = summarize_components(
        nodes,
        edges,
        F.min("first_record").alias("title_id"),
        F.sum("n").alias("n_records"),
        F.count_if("is_address").alias("n_addresses"),
    )
    resolved = salted_join(
        record_nodes,
        titles,
        ["node"],
        "inner",
        find_skewed_keys(record_nodes, ["node"], at_most=n_records),
    )
    return resolved.select("record_id", "title_id", "n_records", "n_addresses")
