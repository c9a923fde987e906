"""Explicit schemas for all job inputs and outputs. No reader uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRICE_PAID = "final_price_number_discount"
LIST_PRICE = "final_price_number_original"
PRICE_FIELDS = (PRICE_PAID, LIST_PRICE)

# The fields scraped for one title. ``minimum_rom`` is disk space.
RECORD_SCHEMA = struct(
    name=TEXT,
    release_date=TEXT,
    final_price_number_discount=DOUBLE,
    final_price_number_original=DOUBLE,
    review_summary=TEXT,
    developer=TEXT,
    publisher=TEXT,
    game_tag=TEXT,
    description=TEXT,
    minimum_ram=TEXT,
    minimum_rom=TEXT,
    minimum_cpu=TEXT,
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)

# A record as stored in the collection, with its ID and scrape metadata.
DOCUMENT_SCHEMA = StructType(
    struct(record_id=TEXT, crawl_id=LONG, scraped_at=TIME, source_key=TEXT).fields
    + RECORD_SCHEMA.fields
)
REJECTED_DOCUMENT_SCHEMA = StructType(
    DOCUMENT_SCHEMA.fields + struct(reason=TEXT).fields
)
# A document with its request's final URL and redirect count.
REDIRECTED_DOCUMENT_SCHEMA = StructType(
    DOCUMENT_SCHEMA.fields + struct(final_key=TEXT, hops=INT).fields
)

# The four catalog tables, parent first.
CATALOG_SCHEMAS = {
    "games": struct(
        game_id=TEXT, name=TEXT, game_tag=TEXT, release_date=TEXT, description=TEXT
    ),
    "game_companies": struct(
        game_id=TEXT, publisher_id=TEXT, developer=TEXT, publisher=TEXT
    ),
    "game_details": struct(
        game_id=TEXT,
        final_price_number_discount=DOUBLE,
        final_price_number_original=DOUBLE,
        review_summary=TEXT,
    ),
    "system_requirements": struct(
        game_id=TEXT, cleaned_cpu=TEXT, minimum_ram_gb=FLOAT, minimum_rom_gb=FLOAT
    ),
}
PARENT_TABLE, *CHILD_TABLES = CATALOG_SCHEMAS
PRIMARY_KEYS = {"games": "game_id", "game_companies": "publisher_id"}
CATALOG_KEY_COLUMNS = tuple(PRIMARY_KEYS.values())
CATALOG_VALUE_COLUMNS = tuple(
    name
    for schema in CATALOG_SCHEMAS.values()
    for name in schema.names
    if name not in CATALOG_KEY_COLUMNS
)

INPUT_SCHEMAS = {
    "crawl_runs": struct(
        crawl_id=LONG,
        started_at=TIME,
        finished_at=TIME,
        kept=TEXT,
        allowed_domains=ArrayType(TEXT),
    ),
    "robots_rules": struct(host=TEXT, prefix=TEXT, allow=BOOLEAN),
    "listing_templates": struct(
        template_id=LONG, url_template=TEXT, first_page=INT, last_page=INT
    ),
    "store_pages": struct(
        page_id=LONG,
        crawl_id=LONG,
        url=TEXT,
        fetched_at=TIME,
        status=INT,
        redirect_to=TEXT,
        html=TEXT,
    ),
    "listing_rows": struct(
        row_id=LONG,
        crawl_id=LONG,
        template_id=LONG,
        page_no=INT,
        page_url=TEXT,
        pos=INT,
        seen_at=TIME,
        name=TEXT,
        release_date=TEXT,
        original_price_text=TEXT,
        final_price_text=TEXT,
        href=TEXT,
    ),
    "game_records": DOCUMENT_SCHEMA,
    "dump_files": struct(file_id=LONG, crawl_id=LONG, layout=TEXT, body=TEXT),
    "pages": struct(page_id=LONG, url=TEXT, html=TEXT),
    **{f"loaded_{name}": schema for name, schema in CATALOG_SCHEMAS.items()},
}
