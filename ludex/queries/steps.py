"""Individual steps of the crawl and cleaning jobs, each run over a full table.

Use these to inspect a single step's output when debugging an incorrect catalog value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import dates, hardware, prices, reviews, text
from ludex.operators import gates
from ludex.operators.cleaning import (
    DEFAULT_RULES,
    TEXT_FIELDS,
    build_catalog_rows,
    clean_values,
)
from ludex.operators.extraction import Layout
from ludex.operators.storefront import (
    DETAIL_FIELD_SPECS,
    extract_detail_values,
    extract_listing_values,
)
from ludex.operators.tables import split_tables, union_tables
from ludex.plans.crawl import CrawlScope, candidate_documents, scrape
from ludex.queries import inputs
from ludex.queries.inputs import records
from ludex.schemas import CATALOG_VALUE_COLUMNS, PRICE_FIELDS
from ludex.scratch import new_scratch_path
from ludex.sources import record_files
from ludex.sources.collection import Collection
from ludex.sources.outputs import RecordOutputs
from ludex.sources.tables import read_table


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extraction input: stored pages with their content and ``kind``."""
    pages = read_table(spark, data_dir, "store_pages")
    page_columns = ["page_id", "url", "html"]
    return (
        inputs.build_page_router(spark, data_dir)
        .route(pages, page_columns)
        .select(*page_columns, "kind")
    )


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaning job's input: the full record collection."""
    return inputs.get_record_collection(data_dir).read(spark)


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the untrimmed title from each listing row."""
    return _extract_from_listings(spark, data_dir, "name")


def extract_release_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trimmed release date text from each listing row, or an empty string if missing."""
    return _extract_from_listings(spark, data_dir, "release_date")


def extract_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the original and final price text from each listing row."""
    return _extract_from_listings(
        spark, data_dir, "original_price_text", "final_price_text"
    )


def extract_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw ``href`` from each listing row."""
    return _extract_from_listings(spark, data_dir, "href")


def extract_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description from each detail page."""
    return _extract_from_details(spark, data_dir, "description")


def extract_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the review label from each detail page without applying the default."""
    return _extract_from_details(spark, data_dir, "review_summary")


def extract_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first developer from each detail page."""
    return _extract_from_details(spark, data_dir, "developer")


def extract_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company used as the record's publisher from each detail page."""
    return _extract_from_details(spark, data_dir, "publisher")


def extract_first_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first tag from each detail page."""
    return _extract_from_details(spark, data_dir, "game_tag")


def extract_requirement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the minimum system requirement lines from each detail page."""
    return _extract_from_details(spark, data_dir, "lines")


def pick_ram_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line selected as the RAM requirement."""
    return _extract_from_details(spark, data_dir, "minimum_ram")


def pick_storage_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line selected as the storage requirement."""
    return _extract_from_details(spark, data_dir, "minimum_rom")


def pick_cpu_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line selected as the CPU requirement."""
    return _extract_from_details(spark, data_dir, "minimum_cpu")


def join_text_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's text nodes and their concatenated text."""
    nodes = inputs.detail_pages(spark, data_dir).extract(
        ["page_id"], Layout({"nodes": DETAIL_FIELD_SPECS["description"]})
    )
    return nodes.select(
        "page_id", "nodes", text.join_text_nodes(F.col("nodes")).alias("text")
    )


def resolve_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing row's raw ``href``, page URL and resolved absolute URL."""
    return (
        inputs.read_listing_links(spark, data_dir)
        .select("row_id", "page_url", "href", "link")
        .distinct()
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each final price text and its parsed numeric value."""
    listings = inputs.listing_rows(spark, data_dir, "final_price_text")
    return listings.withColumn("price", prices.parse_price(F.col("final_price_text")))


def free_price_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``parse_price`` and set the price of free titles to zero instead of the default null."""
    price = prices.free_as_zero(F.col("final_price_text"), F.col("price"))
    return parse_price(spark, data_dir).withColumn("price", price)


def assemble_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candidate record for each request with a response, before defaults and validation."""
    documents = candidate_documents(
        inputs.read_stored_pages(spark, data_dir), CrawlScope.read(spark, data_dir)
    )
    return documents.drop("record_id", "scraped_at")


def pages_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl job's output documents without writing them."""
    return scrape(
        inputs.read_stored_pages(spark, data_dir), CrawlScope.read(spark, data_dir)
    )


def fill_original_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's prices, filling a missing list price with the final price."""
    return gates.with_defaults(records(spark, data_dir)).select(
        "record_id", *PRICE_FIELDS
    )


def default_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's review label, filling missing labels with the default."""
    return gates.with_defaults(records(spark, data_dir)).select(
        "record_id", "review_summary"
    )


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records that have a review label and all three system requirements after applying defaults."""
    complete = gates.with_defaults(records(spark, data_dir)).filter(
        gates.missing_field_reason().isNull()
    )
    return complete.select("record_id", *gates.REQUIRED_FIELDS)


def filter_has_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records that have a list price or a final price."""
    return (
        records(spark, data_dir)
        .filter(gates.has_price())
        .select("record_id", *PRICE_FIELDS)
    )


def sink_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all records into a new JSON document collection and read them back."""
    collection = Collection(new_scratch_path(spark, "collection"), "json")
    collection.insert(records(spark, data_dir))
    return collection.read(spark)


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every record to all five outputs and return the record count per output."""
    outputs = RecordOutputs.under(new_scratch_path(spark, "outputs"))
    outputs.store(records(spark, data_dir))
    output_dfs = {
        "jsonl": record_files.read_jsonl(spark, outputs.jsonl),
        "csv": record_files.read_csv(spark, outputs.csv),
        "collection": outputs.collection.read(spark),
        "csv_feed": record_files.read_csv_feed(spark, outputs.csv_feed),
        "json_feed": record_files.read_json_feed(spark, outputs.json_feed),
    }
    n_records = F.count("*").alias("n_records")
    return union_tables(
        df.agg(F.lit(name).alias("output"), n_records)
        for name, df in output_dfs.items()
    )


def strip_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's four text fields, keeping only ASCII letters, digits and whitespace."""
    return clean_values(records(spark, data_dir)).select("record_id", *TEXT_FIELDS)


def clean_cpu_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPU requirement before and after removing annotations and separators."""
    return _select_record_columns(
        spark,
        data_dir,
        "minimum_cpu",
        cpu_text=hardware.clean_cpu_text(F.col("minimum_cpu")),
    )


def review_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review label and the catalog bucket it maps to."""
    return _select_record_columns(
        spark,
        data_dir,
        "review_summary",
        bucket=reviews.review_bucket(F.col("review_summary")),
    )


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw release date string and its parsed date."""
    return _select_record_columns(
        spark, data_dir, "release_date", released_on=DEFAULT_RULES.released_on()
    )


def format_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release date in both raw and catalog format."""
    formatted = dates.format_release_date(DEFAULT_RULES.released_on())
    return _select_record_columns(
        spark, data_dir, "release_date", catalog_date=formatted
    )


def parse_size_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse RAM and storage sizes using the catalog's rules, which ignore units and fractions."""
    return clean_values(records(spark, data_dir)).select(
        "record_id", "minimum_ram_gb", "minimum_rom_gb"
    )


def drop_raw_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, unfiltered, with raw requirement text replaced by cleaned values."""
    return clean_values(records(spark, data_dir)).select(
        "record_id", *CATALOG_VALUE_COLUMNS
    )


def filter_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with a non-blank developer after cleaning."""
    return _filter_and_clean(
        spark, data_dir, DEFAULT_RULES.has_developer(), "developer"
    )


def filter_storage_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose storage requirement is parseable and within the limit."""
    return _filter_and_clean(
        spark, data_dir, DEFAULT_RULES.storage_fits(), "minimum_rom_gb"
    )


def filter_ram_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose RAM requirement is parseable and within the limit."""
    return _filter_and_clean(
        spark, data_dir, DEFAULT_RULES.ram_fits(), "minimum_ram_gb"
    )


def game_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable ``game_id`` of each valid record."""
    return build_catalog_rows(records(spark, data_dir)).select(
        "record_id", "name", "game_id"
    )


def publisher_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable ``publisher_id`` of each valid record. IDs are per record, not per publisher."""
    return build_catalog_rows(records(spark, data_dir)).select(
        "record_id", "publisher", "publisher_id"
    )


def table_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``games``, the catalog's parent table."""
    return split_tables(build_catalog_rows(records(spark, data_dir)))["games"]


def table_game_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog table of developers and publishers."""
    return split_tables(build_catalog_rows(records(spark, data_dir)))["game_companies"]


def table_game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog table of prices and review labels."""
    return split_tables(build_catalog_rows(records(spark, data_dir)))["game_details"]


def table_system_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog table of system requirements."""
    return split_tables(build_catalog_rows(records(spark, data_dir)))[
        "system_requirements"
    ]


def _extract_from_listings(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return extract_listing_values(
        inputs.listing_pages(spark, data_dir), ["page_id"], fields
    )


def _extract_from_details(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return extract_detail_values(
        inputs.detail_pages(spark, data_dir), ["page_id"], fields
    )


def _select_record_columns(
    spark: SparkSession, data_dir: str, *fields: str, **derived_columns: Column
) -> DataFrame:
    return (
        records(spark, data_dir)
        .select("record_id", *fields)
        .withColumns(derived_columns)
    )


def _filter_and_clean(
    spark: SparkSession, data_dir: str, condition: Column, field: str
) -> DataFrame:
    return clean_values(records(spark, data_dir).filter(condition)).select(
        "record_id", field
    )
