"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from ludex.operators.cleaning import build_catalog_rows
from ludex.queries import links, reports
from ludex.reports.quality import crawl_funnel
from ludex.sources.dumps import parse_dump_records
from ludex.sources.lookups import AppendOnlyTable, WantedKeys, should_use_lookup
from ludex.sources.tables import read_table, repartition_if_small


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def shuffled_columns(formatted_plan):
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)


def test_cleaning_uses_one_scan_without_shuffle_or_python_udfs(
    spark, store_dir, plan_of
):
    plan = plan_of(build_catalog_rows(read_table(spark, store_dir, "game_records")))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_append_only_table_lookup_pushes_down_crawl_and_key_slot_filters(
    spark, tmp_path, plan_of
):
    df = spark.range(1000).selectExpr("id % 4 as crawl_id", "id")
    table = AppendOnlyTable(spark, str(tmp_path), df.schema, df.columns)
    table.append(df)
    matched_df = table.find(WantedKeys(df.filter("id in (5, 9)"), df.columns))
    plan = plan_of(matched_df, "formatted")
    assert (
        re.search(r"PartitionFilters: .*crawl_id", plan)
        and "In(key_slot" in plan
        and not shuffled_columns(plan)
    )
    assert sorted(matched_df.collect()) == [(1, 5), (1, 9)]


def test_batch_of_unknown_size_uses_key_lookup(spark):
    batch_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), "id long, name string"
    )
    assert should_use_lookup(batch_df.select("id"), stored_bytes=1)


def test_links_are_deduplicated_in_one_shuffle_and_one_sort(
    spark, awkward_dir, plan_of
):
    plan = plan_of(links.dedup_links(spark, awkward_dir))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_skewed_source_key_is_repartitioned_before_grouping(
    spark, awkward_dir, as_if_huge, plan_of
):
    plan = plan_of(links.dedup_links(spark, awkward_dir))
    assert re.search(r"Exchange hashpartitioning\((?=.*source_key)(?=.*row_id)", plan)


def test_dumps_are_read_in_one_scan_without_shuffle(spark, store_dir, plan_of):
    plan = plan_of(parse_dump_records(read_table(spark, store_dir, "dump_files")))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_reports_prune_unused_description_column(spark, store_dir, plan_of):
    for report in (
        reports.titles_by_cpu_and_review,
        reports.top_discounts_per_tag,
        reports.listed_price_as_of,
    ):
        assert "description" not in plan_of(report(spark, store_dir), "formatted")


def test_top_n_limit_is_applied_before_shuffle(spark, store_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        plan_of(reports.top_discounts_per_tag(spark, store_dir)),
    )


def test_repartition_is_skipped_when_input_has_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_small(df, "id") is df
