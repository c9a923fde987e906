"""Test that sketch estimates stay within their documented error bounds."""

import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from ludex.queries import reports
from ludex.reports import sketches
from ludex.schemas import PRICE_PAID
from tests.support import to_rows, table_rows


def test_distinct_titles(spark, data_dir):
    titles_by_group = defaultdict(set)
    for row in table_rows(data_dir, "listing_rows"):
        if match := re.search("/app/([0-9]+)", row["href"] or ""):
            month = row["seen_at"].date().replace(day=1)
            for group in (
                ("crawl", row["crawl_id"], None),
                ("month", None, month),
                ("all", None, None),
            ):
                titles_by_group[group].add(match[1])
    estimates = reports.approx_distinct_titles(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(titles_by_group.keys())
    assert all(
        row.n_titles == pytest.approx(len(titles_by_group[row[:3]]), rel=0.05, abs=2)
        for row in estimates
    )


def test_new_crawl_is_merged_with_stored_sketches(spark, tmp_path):
    for crawl_id, start_id in ((1, 0), (2, 100_000), (2, 100_000)):
        df = spark.range(start_id, start_id + 200_000).selectExpr(
            f"{crawl_id}L AS crawl_id",
            "timestamp_ntz'2024-01-31 23:59' AS seen_at",
            "'/app/' || id AS href",
        )
        sketches.add_title_sketches(df, str(tmp_path))
    estimates = sorted(
        row.n_titles
        for row in sketches.estimate_distinct_titles(spark, str(tmp_path)).collect()
    )
    assert estimates == pytest.approx([200_000, 200_000, 300_000, 300_000], rel=0.05)


def test_price_quantiles(spark, data_dir):
    prices_by_tag = defaultdict(list)
    for row in table_rows(data_dir, "game_records"):
        if row[PRICE_PAID] is not None:
            prices_by_tag[row["game_tag"]].append(row[PRICE_PAID])
    estimates = reports.approx_price_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(
        product(prices_by_tag, (10, 25, 50, 75, 90, 99))
    )
    for tag, percentile, n_prices, estimate in estimates:
        assert n_prices == len(prices_by_tag[tag]) and estimate in prices_by_tag[tag]
        assert (
            sum(price < estimate for price in prices_by_tag[tag])
            <= n_prices * (percentile + 1) / 100 + 1
        )
        assert (
            sum(price <= estimate for price in prices_by_tag[tag])
            >= n_prices * (percentile - 1) / 100 - 1
        )


def check_frequent_links(estimates, rows):
    link_counts = Counter((row["crawl_id"], row["href"]) for row in rows if row["href"])
    crawl_sizes = Counter(crawl_id for crawl_id, _ in link_counts.elements())
    assert {
        link for link, n in link_counts.items() if n >= 0.01 * crawl_sizes[link[0]]
    } <= {row[:2] for row in estimates}
    for crawl_id, href, n_rows, n_crawl_rows in estimates:
        assert n_crawl_rows == crawl_sizes[crawl_id]
        assert link_counts[crawl_id, href] >= 0.005 * n_crawl_rows
        assert abs(n_rows - link_counts[crawl_id, href]) <= 0.0025 * n_crawl_rows


def test_frequent_links(spark, data_dir):
    check_frequent_links(
        reports.approx_frequent_links(spark, data_dir).collect(),
        table_rows(data_dir, "listing_rows"),
    )


def test_frequent_links_when_cardinality_exceeds_sketch_capacity(spark):
    href = F.expr(
        "CASE WHEN id % 100 = 1 THEN 'edge' WHEN id % 3 = 0 THEN 'hot' WHEN id % 140 = 2 THEN 'rare' END"
    )
    df = spark.range(200_000).select(
        F.lit(1).alias("crawl_id"), F.coalesce(href, F.hex("id")).alias("href")
    )
    check_frequent_links(sketches.frequent_links(df).collect(), to_rows(df))


@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
@pytest.mark.parametrize(
    "query",
    [
        reports.approx_distinct_titles,
        reports.approx_price_quantiles,
        reports.approx_frequent_links,
    ],
)
def test_empty_input_returns_no_estimates(result, data_dir, query):
    assert result.num_rows == 0
