"""Data quality reports: pipeline drop-off, completeness and consistency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ludex.functions.expressions import with_pushdown_barrier
from ludex.functions.json_values import as_text, json_type, parse_tagged_object
from ludex.functions.text import (
    empty_to_null,
    fingerprint,
    is_filled,
    null_to_empty,
    strip,
)
from ludex.operators.cleaning import DEFAULT_RULES, CleaningRules
from ludex.operators.gates import REQUIRED_FIELDS, validate_records, with_prices
from ludex.operators.links import REQUEST_KEY
from ludex.operators.routing import LISTING, PageRouter, PagesOfKind
from ludex.operators.skew import first_per_key, fits_broadcast, lookup_join
from ludex.operators.storefront import DETAIL_COLUMNS, extract_detail_values
from ludex.plans.crawl import CrawlScope, sightings
from ludex.schemas import PRICE_FIELDS, RECORD_FIELDS, TEXT
from ludex.sources import dumps


def cleaning_funnel(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per crawl, the records dropped by each cleaning rule, kept, and kept without a release date."""
    evaluated = records.select(
        "crawl_id",
        with_pushdown_barrier(reason=rules.drop_reason(), day=rules.released_on()),
    )
    is_kept = F.col("reason").isNull()
    return evaluated.groupBy("crawl_id").agg(
        F.count("*").alias("n_records"),
        *[
            F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
            for reason in rules.drop_conditions()
        ],
        F.count_if(is_kept).alias("n_kept"),
        F.count_if(is_kept & F.col("day").isNull()).alias("n_kept_undated"),
    )


def crawl_funnel(pages: DataFrame, scope: CrawlScope) -> DataFrame:
    """Count, per crawl, the stored pages and the links remaining at each stage from listing to record."""
    price_text_columns = ["original_price_text", "final_price_text"]
    observations = sightings(
        pages, scope.router, price_text_columns, list(REQUIRED_FIELDS), responses=True
    )
    per_url = observations.groupBy(*REQUEST_KEY).agg(
        F.min("link").alias("link"),
        F.min("page").alias("page"),
        F.count("link").alias("n_links"),
        F.count("response").alias("n_pages"),
        F.count_if(F.col("response.kind") == LISTING).alias("n_listing_pages"),
    )
    validated = validate_records(
        with_prices(scope.policy.mark(per_url).select("*", "link.*", "page.*"))
    )
    is_requested = F.col("followed") & (F.col("n_links") > 0)
    has_page = is_requested & F.col("page_id").isNotNull()
    return validated.groupBy("crawl_id").agg(
        *[
            F.sum(column).alias(column)
            for column in ("n_pages", "n_listing_pages", "n_links")
        ],
        F.sum(F.when(F.col("on_domain"), F.col("n_links")).otherwise(0)).alias(
            "n_on_domain"
        ),
        F.sum(F.when(F.col("followed"), F.col("n_links")).otherwise(0)).alias(
            "n_allowed"
        ),
        F.count_if(is_requested).alias("n_requests"),
        F.count_if(has_page).alias("n_with_page"),
        F.count_if(has_page & F.col("reason").isNull()).alias("n_records"),
    )


def extraction_coverage(pages: DataFrame, router: PageRouter) -> DataFrame:
    """Compute the fill rate of each detail field per crawl, alongside the previous crawl's rate.

    A sudden drop indicates that the store has changed its markup.
    """
    page_columns = [*REQUEST_KEY, "page_id", "fetched_at"]
    fill_flags = extract_detail_values(router.detail_pages(pages), page_columns).select(
        *page_columns, *[is_filled(F.col(name)).alias(name) for name in DETAIL_COLUMNS]
    )
    per_crawl = (
        first_per_key(fill_flags, REQUEST_KEY, ["page_id"])
        .groupBy("crawl_id")
        .agg(
            F.min("fetched_at").alias("began_at"),
            F.count("*").alias("n_pages"),
            *[F.count_if(name).alias(name) for name in DETAIL_COLUMNS],
        )
    )
    return (
        per_crawl.unpivot(
            ["crawl_id", "began_at", "n_pages"],
            list(DETAIL_COLUMNS),
            "field",
            "n_filled",
        )
        .withColumn("share", F.col("n_filled") / F.col("n_pages"))
        .withColumn(
            "previous_share",
            F.lag("share").over(
                Window.partitionBy("field").orderBy("began_at", "crawl_id")
            ),
        )
        .select("crawl_id", "field", "n_pages", "n_filled", "share", "previous_share")
    )


def publisher_mixups(detail_pages: PagesOfKind) -> DataFrame:
    """Return pages whose recorded publisher differs from the first one listed outside the developer block."""
    compared = extract_detail_values(
        detail_pages, ["page_id", "crawl_id"], ["publisher", "publishers"]
    ).select(
        "page_id",
        "crawl_id",
        empty_to_null(strip(F.col("publisher"))).alias("recorded_publisher"),
        F.get("publishers", 0).alias("listed_publisher"),
    )
    return compared.filter(
        ~F.col("recorded_publisher").eqNullSafe(F.col("listed_publisher"))
    )


def profile_record_fields(records: DataFrame) -> DataFrame:
    """Profile each record field per crawl: null, empty-string and exact distinct counts, and maximum length."""
    string_columns = [F.col(name).cast("string").alias(name) for name in RECORD_FIELDS]
    unpivoted = records.unpivot("crawl_id", string_columns, "field", "value")
    length = F.when(~F.col("field").isin(*PRICE_FIELDS), F.length("value"))
    value_counts = unpivoted.groupBy(
        "crawl_id", "field", fingerprint(F.col("value")).alias("value")
    ).agg(F.count("*").alias("n"), F.max(length).alias("length"))
    return value_counts.groupBy("crawl_id", "field").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("n_empty"),
        F.count("value").alias("n_distinct"),
        F.max("length").alias("max_length"),
    )


def reconcile_outputs(dump_files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the names whose record counts differ across a crawl's four dump layouts and the collection."""
    name = null_to_empty(F.col("name")).alias("name")
    dump_records = dumps.parse_dump_records(dump_files).filter(
        F.col("status") == dumps.OK
    )
    collection_records = records.select(
        "crawl_id", name, F.lit("collection").alias("layout")
    )
    dumped_crawls = dump_files.select("crawl_id").distinct()
    counts = {
        f"n_{output}": F.count_if(F.col("layout") == output)
        for output in (*dumps.LAYOUTS, "collection")
    }
    return (
        dump_records.select("crawl_id", name, "layout")
        .union(
            lookup_join(
                collection_records,
                dumped_crawls,
                ["crawl_id"],
                "inner",
                fits_broadcast(dumped_crawls),
            )
        )
        .groupBy("crawl_id", "name")
        .agg(*[count.alias(column) for column, count in counts.items()])
        .filter(F.least(*counts) < F.greatest(*counts))
    )


def damaged_dumps(dump_files: DataFrame) -> DataFrame:
    """Return corrupt dump files with their record counts by status and the position of the first error."""
    status = F.col("status")
    per_file = (
        dumps.parse_dump_records(dump_files)
        .groupBy("file_id", "crawl_id", "layout")
        .agg(
            *[
                F.count_if(status == name).alias(f"n_{name}")
                for name in dumps.RECORD_STATUSES
            ],
            F.bool_or(status == dumps.UNFINISHED).alias("unfinished"),
            F.min(F.when(status != dumps.OK, F.col("position"))).alias("first_damage"),
        )
    )
    return per_file.dropna(subset="first_damage")


def schema_drift(dump_files: DataFrame) -> DataFrame:
    """Count, per crawl, the lines and files containing each key and value type in the JSON Lines dumps."""
    entries = F.map_entries(parse_tagged_object(F.col("text"), MapType(TEXT, TEXT)))
    objects = dumps.explode_jsonl_lines(dump_files).select(
        "crawl_id", "file_id", with_pushdown_barrier(members=F.reverse(entries))
    )
    is_last_occurrence = (
        F.array_position("keys", F.col("member.key")) == F.col("index") + 1
    )
    field_types = (
        objects.select("*", with_pushdown_barrier(keys=F.col("members.key")))
        .select(
            "crawl_id",
            "file_id",
            "keys",
            F.posexplode("members").alias("index", "member"),
        )
        .filter(is_last_occurrence)
        .withColumns(
            {
                "field": as_text(F.col("member.key")),
                "json_type": json_type(F.col("member.value")),
            }
        )
    )
    return (
        field_types.groupBy("crawl_id", "field", "json_type")
        .agg(
            F.count("*").alias("n_lines"), F.count_distinct("file_id").alias("n_files")
        )
        .withColumn("declared", F.col("field").isin(*RECORD_FIELDS))
    )
