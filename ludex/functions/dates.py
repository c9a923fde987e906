"""Release date parsing and formatting, independent of the session time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.expressions import let_bind
from ludex.functions.text import strip

MONTHS = "January February March April May June July August September October November December".split()

_MONTH_ABBR_PATTERN = "|".join(month[:3] for month in MONTHS)
_DAY = "([0-9]{1,2})"
_MONTH = f"({'|'.join(MONTHS)}|{_MONTH_ABBR_PATTERN})"
_YEAR = "([1-9][0-9]{3})"


def _extract_groups(text: Column, pattern: str, n_groups: int) -> list[Column]:
    """Return the capture groups of a case-insensitive full match, or empty strings if there is no match."""
    return [
        F.regexp_extract(text, rf"(?i)\A{pattern}\z", group + 1)
        for group in range(n_groups)
    ]


def _month_number(name: Column) -> Column:
    return F.array_position(
        F.lit([month[:3].lower() for month in MONTHS]), F.lower(F.substring(name, 1, 3))
    )


def _try_make_date(year: Column, month: Column | int, day: Column | int) -> Column:
    """Build a date from its parts, returning null where ``make_date`` would raise."""
    parts = [F.lit(part).cast("string") for part in (year, month, day)]
    return F.concat_ws("-", *parts).try_cast("date")


def parse_release_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``5 Mar, 2021``. Return null for other formats or invalid dates."""
    day, month, year = _extract_groups(
        text, rf"{_DAY} ({_MONTH_ABBR_PATTERN}), ((?!0000)[0-9]{{4}})", 3
    )
    return _try_make_date(year, _month_number(month), day)


def format_release_date(release_date: Column) -> Column:
    """Format a date as the catalog's ``dd/MM/yyyy`` string."""
    return F.array_join(F.reverse(F.split(release_date.cast("string"), "-")), "/")


def parse_catalog_date(text: Column) -> Column:
    """Parse a ``dd/MM/yyyy`` string; the inverse of ``format_release_date``."""
    return F.array_join(F.reverse(F.split(text, "/")), "-").try_cast("date")


def catalog_year(text: Column) -> Column:
    """Extract the year from a ``dd/MM/yyyy`` string, or return null for other formats."""
    return _extract_groups(text, "[0-9]{2}/[0-9]{2}/([0-9]{4})", 1)[0].try_cast("int")


def parse_release_period(text: Column) -> Column:
    """Parse any of the store's release date formats into a struct of ``released_on`` and ``grain``.

    The grain is ``day``, ``month``, ``quarter``, ``year`` or ``unknown``; the date is the first day
    of that period.
    """
    return let_bind(strip(text), _parse_period)


def _parse_period(text: Column) -> Column:
    def make_period(grain: str, start_date: Column) -> Column:
        return F.struct(start_date.alias("released_on"), F.lit(grain).alias("grain"))

    def try_make_period(grain: str, start_date: Column) -> Column:
        return let_bind(
            start_date, lambda date: F.when(date.isNotNull(), make_period(grain, date))
        )

    day, month, year = _extract_groups(text, f"{_DAY} {_MONTH},? {_YEAR}", 3)
    day_first = try_make_period("day", _try_make_date(year, _month_number(month), day))
    month, day, year = _extract_groups(text, f"{_MONTH} {_DAY},? {_YEAR}", 3)
    month_first = try_make_period(
        "day", _try_make_date(year, _month_number(month), day)
    )
    month, year = _extract_groups(text, f"{_MONTH} {_YEAR}", 2)
    month_period = try_make_period(
        "month", _try_make_date(year, _month_number(month), 1)
    )
    quarter, year = _extract_groups(text, f"Q([1-4]) {_YEAR}", 2)
    quarter_period = try_make_period(
        "quarter",
        _try_make_date(year, F.zeroifnull(quarter.try_cast("int")) * 3 - 2, 1),
    )
    year_period = try_make_period(
        "year", _try_make_date(_extract_groups(text, _YEAR, 1)[0], 1, 1)
    )
    unknown_period = make_period("unknown", F.lit(None).cast("date"))
    return F.coalesce(
        day_first,
        month_first,
        month_period,
        quarter_period,
        year_period,
        unknown_period,
    )
