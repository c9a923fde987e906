"""Apply defaults and validate records before they are stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.expressions import first_matching_label
from ludex.functions.prices import coalesce_list_price, parse_local_price, parse_price
from ludex.functions.reviews import review_or_default
from ludex.functions.text import is_filled
from ludex.schemas import LIST_PRICE, PRICE_FIELDS, PRICE_PAID

# Maps each required field to the rejection reason used when it is null or empty.
REQUIRED_FIELDS = {
    "review_summary": "no_review",
    "minimum_cpu": "no_cpu",
    "minimum_rom": "no_storage",
    "minimum_ram": "no_ram",
}


def with_displayed_prices(
    listing_rows: DataFrame, by_currency: bool = False
) -> DataFrame:
    """Add both price columns, parsed from the displayed text. A list price is only displayed during a sale.

    By default the decimal separator is always a comma and free titles have a null price.
    ``by_currency`` parses dollar amounts with a decimal point and free titles as zero.
    """
    parse = parse_local_price if by_currency else parse_price
    text_cols = {PRICE_PAID: "final_price_text", LIST_PRICE: "original_price_text"}
    return listing_rows.withColumns(
        {price_col: parse(F.col(text_col)) for price_col, text_col in text_cols.items()}
    )


def with_prices(listing_rows: DataFrame, by_currency: bool = False) -> DataFrame:
    """Apply ``with_displayed_prices`` and default a missing list price to the price paid."""
    list_price = coalesce_list_price(F.col(LIST_PRICE), F.col(PRICE_PAID))
    return with_displayed_prices(listing_rows, by_currency).withColumn(
        LIST_PRICE, list_price
    )


def with_defaults(records: DataFrame) -> DataFrame:
    """Fill in missing review labels and list prices."""
    return records.withColumns(
        {
            "review_summary": review_or_default(F.col("review_summary")),
            LIST_PRICE: coalesce_list_price(F.col(LIST_PRICE), F.col(PRICE_PAID)),
        }
    )


def missing_field_reason() -> Column:
    """Return the rejection reason for the first missing required field, or null for a complete record."""
    return first_matching_label(
        {reason: ~is_filled(F.col(field)) for field, reason in REQUIRED_FIELDS.items()}
    )


def has_price() -> Column:
    """Return whether either price is non-null. Zero is a valid price."""
    return F.coalesce(*PRICE_FIELDS).isNotNull()


def validate_records(records: DataFrame) -> DataFrame:
    """Apply defaults and add a rejection ``reason`` column, which is null for valid records."""
    return with_defaults(records).withColumn(
        "reason", F.coalesce(missing_field_reason(), F.when(~has_price(), "no_price"))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the ``reason`` column."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that have a rejection ``reason``."""
    return validated.filter(F.col("reason").isNotNull())
