"""Queries for parsing prices, dates, sizes and CPUs, cleaning text and generating keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import dates, hardware
from ludex.functions.expressions import with_pushdown_barrier
from ludex.functions.prices import currency_of
from ludex.operators.cleaning import (
    CORRECTED_RULES,
    DEFAULT_RULES,
    TEXT_FIELDS,
    build_short_key_rows,
)
from ludex.operators.gates import with_prices
from ludex.queries.inputs import listing_rows, records
from ludex.schemas import CATALOG_KEY_COLUMNS, LIST_PRICE, PRICE_FIELDS, PRICE_PAID

PRICE_TEXT_COLUMNS = ("final_price_text", "original_price_text")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listing prices, treating dots as thousands separators and filling in missing list prices."""
    return with_prices(listing_rows(spark, data_dir, *PRICE_TEXT_COLUMNS)).select(
        "row_id", *PRICE_FIELDS
    )


def parse_prices_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each listing row's currency and parse its prices with that currency's separators; "Free" maps to zero."""
    return with_prices(
        listing_rows(spark, data_dir, *PRICE_TEXT_COLUMNS), by_currency=True
    ).select(
        "row_id",
        F.coalesce(
            *[currency_of(F.col(column)) for column in PRICE_TEXT_COLUMNS]
        ).alias("currency"),
        F.col(PRICE_PAID).alias("final_price"),
        F.col(LIST_PRICE).alias("original_price"),
    )


def cpu_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each record's CPU requirement and map it to one of four tiers."""
    cpu_text = hardware.clean_cpu_text(F.col("minimum_cpu"))
    cpu_text_df = records(spark, data_dir).select(
        "record_id", cpu_text.alias("cpu_text")
    )
    return cpu_text_df.withColumn("cleaned_cpu", hardware.cpu_tier(F.col("cpu_text")))


def format_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse day-first release dates and return each as both a date and a catalog-formatted string."""
    dates_df = records(spark, data_dir).select(
        "record_id", DEFAULT_RULES.released_on().alias("released_on")
    )
    return dates_df.withColumn(
        "release_date", dates.format_release_date(F.col("released_on"))
    )


def short_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the ten-character keys used by legacy databases from a deterministic row number."""
    required_columns = (
        "record_id",
        "name",
        "developer",
        "publisher",
        "minimum_ram",
        "minimum_rom",
    )
    return build_short_key_rows(
        records(spark, data_dir).select(*required_columns)
    ).select("record_id", *CATALOG_KEY_COLUMNS)


def clean_text_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean text fields, preserving Unicode letters; ``rescued`` flags records the default rules would drop."""
    valid_df = records(spark, data_dir).filter(CORRECTED_RULES.has_developer())
    cleaned_columns = [
        CORRECTED_RULES.clean_text(field).alias(field) for field in TEXT_FIELDS
    ]
    return valid_df.select(
        "record_id", *cleaned_columns, (~DEFAULT_RULES.has_developer()).alias("rescued")
    )


def parse_release_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release dates in any of the store's formats at day, month, quarter or year grain."""
    period = with_pushdown_barrier(
        period=dates.parse_release_period(F.col("release_date"))
    )
    return (
        records(spark, data_dir)
        .select("record_id", period)
        .select("record_id", "period.*")
    )


def parse_sizes_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's RAM and storage requirements to GB, handling units and decimals."""
    return records(spark, data_dir).select(
        "record_id",
        CORRECTED_RULES.gigabytes("minimum_ram").alias("ram_gb"),
        CORRECTED_RULES.gigabytes("minimum_rom").alias("rom_gb"),
        CORRECTED_RULES.sizes_fit().alias("within_bounds"),
    )
