"""Parsing of the price strings in listing rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.expressions import first_matching_label
from ludex.functions.text import DIGITS

# The store's currency codes, keyed by symbol, and its label for free titles.
CURRENCY_SYMBOLS = {"₫": "VND", "€": "EUR", "$": "USD"}
FREE_LABEL = "Free"


def parse_price(text: Column, decimal_separator: str = ",") -> Column:
    """Parse a price string, ignoring everything except digits and the decimal separator.

    ``1.250.000₫`` is 1250000 and ``19,99€`` is 19.99. No digits or multiple decimal separators give null.
    """
    if decimal_separator not in (",", "."):
        raise ValueError(
            f"The decimal mark must be a comma or a dot, not {decimal_separator!r}"
        )
    numeric_text = F.regexp_replace(text, f"[^{DIGITS}{decimal_separator}]", "")
    return F.replace(numeric_text, F.lit(decimal_separator), F.lit(".")).try_cast(
        "double"
    )


def free_as_zero(text: Column, price: Column) -> Column:
    """Return zero if ``text`` equals ``FREE_LABEL``, otherwise ``price``."""
    return F.when(text == FREE_LABEL, 0.0).otherwise(price)


def coalesce_list_price(list_price: Column, price_paid: Column) -> Column:
    """Return the list price, falling back to the price paid. The store only shows a list price during a sale."""
    return F.coalesce(list_price, price_paid)


def currency_of(text: Column) -> Column:
    """Return the code of the first currency symbol in a price string, or null if there is none."""
    first_symbol = F.regexp_extract(text, f"[{''.join(CURRENCY_SYMBOLS)}]", 0)
    return first_matching_label(
        {code: first_symbol == symbol for symbol, code in CURRENCY_SYMBOLS.items()}
    )


def parse_local_price(text: Column) -> Column:
    """Parse a price using its currency's decimal separator, so ``$19.99`` gives 19.99. Free titles give zero."""
    amount = F.when(currency_of(text) == "USD", parse_price(text, ".")).otherwise(
        parse_price(text, ",")
    )
    return free_as_zero(text, amount)


def discount_ratio(list_price: Column, price_paid: Column) -> Column:
    """Return the discount as a fraction of the list price, or null if the title is not on sale."""
    return F.when(
        price_paid < list_price, F.try_divide(list_price - price_paid, list_price)
    )


def discount_percent(list_price: Column, price_paid: Column) -> Column:
    """Return the discount as an integer percentage, rounded half up.

    Floating-point error is removed first; otherwise an exact 14.5 would evaluate to 14.4999… and round down.
    """
    return F.round(F.round(discount_ratio(list_price, price_paid) * 100, 9)).try_cast(
        "int"
    )
