"""Clean raw records into keyed catalog rows. With stable keys this needs no shuffle or Python UDF."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions import dates, hardware, text
from ludex.functions.expressions import first_matching_label
from ludex.functions.keys import short_key, stable_key
from ludex.functions.reviews import review_bucket
from ludex.operators.ordering import with_row_number

TEXT_FIELDS = ("name", "developer", "publisher", "description")
RAW_REQUIREMENTS = ("minimum_ram", "minimum_rom", "minimum_cpu")
# Maps each catalog key to the field that supplies its human-readable prefix.
KEY_LABELS = {"game_id": "name", "publisher_id": "publisher"}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning and filtering rules, expressed as column expressions over raw records.

    The three corrections are off by default for consistency with previously loaded tables:
    ``unicode_text`` keeps accented and non-Latin letters, ``release_periods`` parses all release
    date formats, and ``size_units`` parses sizes with their unit and fractional part.
    """

    unicode_text: bool = False
    release_periods: bool = False
    size_units: bool = False
    max_ram_gb: float = 16
    max_rom_gb: float = 500

    def clean_text(self, field: str) -> Column:
        """Remove symbols and punctuation from a text field."""
        return (
            text.keep_unicode_words if self.unicode_text else text.keep_ascii_words
        )(F.col(field))

    def released_on(self) -> Column:
        """Parse the release date, returning null if it is unparseable."""
        if self.release_periods:
            return dates.parse_release_period(F.col("release_date"))["released_on"]
        return dates.parse_release_date(F.col("release_date"))

    def gigabytes(self, field: str) -> Column:
        """Parse a size requirement as gigabytes, returning null if it is unparseable."""
        return (
            hardware.size_in_gigabytes if self.size_units else hardware.first_number
        )(F.col(field))

    def has_developer(self) -> Column:
        """Return whether the developer is non-blank after cleaning."""
        whitespace = text.WHITE_SPACE if self.unicode_text else " "
        return text.is_filled(text.strip(self.clean_text("developer"), whitespace))

    def storage_fits(self) -> Column:
        """Return whether the required storage is at most ``max_rom_gb``, or null if it is unparseable."""
        return self.gigabytes("minimum_rom") <= self.max_rom_gb

    def ram_fits(self) -> Column:
        """Return whether the required RAM is at most ``max_ram_gb``, or null if it is unparseable."""
        return self.gigabytes("minimum_ram") <= self.max_ram_gb

    def sizes_fit(self) -> Column:
        """Return whether storage and RAM are both parseable and within their limits."""
        return F.coalesce(self.storage_fits() & self.ram_fits(), F.lit(False))

    def keeps(self) -> Column:
        """Return whether a record passes all catalog filters."""
        return self.has_developer() & self.sizes_fit()

    def drop_conditions(self) -> dict[str, Column]:
        """Return the conditions that fail ``keeps``, keyed by drop reason, in evaluation order."""
        return {
            "no_developer": ~self.has_developer(),
            "no_storage": self.storage_fits().isNull(),
            "storage_over": ~self.storage_fits(),
            "no_ram": self.ram_fits().isNull(),
            "ram_over": ~self.ram_fits(),
        }

    def drop_reason(self) -> Column:
        """Return the first matching reason in ``drop_conditions``, or null for a valid record."""
        return first_matching_label(self.drop_conditions())


DEFAULT_RULES = CleaningRules()
CORRECTED_RULES = CleaningRules(
    unicode_text=True, release_periods=True, size_units=True
)


def clean_values(records: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Replace raw fields with cleaned catalog values, leaving other columns unchanged."""
    return records.withColumns(
        {
            **{field: rules.clean_text(field) for field in TEXT_FIELDS},
            "release_date": dates.format_release_date(rules.released_on()),
            "review_summary": review_bucket(F.col("review_summary")),
            "cleaned_cpu": hardware.cpu_tier(
                hardware.clean_cpu_text(F.col("minimum_cpu"))
            ),
            "minimum_ram_gb": rules.gigabytes("minimum_ram").cast("float"),
            "minimum_rom_gb": rules.gigabytes("minimum_rom").cast("float"),
        }
    ).drop(*RAW_REQUIREMENTS)


def clean_records(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter out invalid records and clean the rest."""
    return clean_values(records.filter(rules.keeps()), rules)


def build_catalog_rows(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``clean_records`` and add stable ``game_id`` and ``publisher_id`` keys derived from ``record_id``."""
    keys = {
        key: stable_key(F.col(field), F.col("record_id"))
        for key, field in KEY_LABELS.items()
    }
    return clean_records(records, rules).withColumns(keys)


def build_short_key_rows(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid records, uncleaned, with the ten-character keys used by legacy databases.

    Records with a developer are numbered in ``record_id`` order. The size filters are applied
    afterwards, so the row numbers have the same gaps as in those databases.
    """
    numbered = with_row_number(
        records.filter(rules.has_developer()), ["record_id"], "row_no"
    )
    keys = {
        key: short_key(rules.clean_text(field), F.col("row_no"))
        for key, field in KEY_LABELS.items()
    }
    return numbered.filter(rules.sizes_fit()).withColumns(keys).drop("row_no")
