"""Parsing of free-text system requirements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.expressions import first_matching_label
from ludex.functions.text import first_where, null_to_empty

# CPU tiers from lowest to highest, keyed by the token that identifies each, and the default tier
# for text that mentions none.
CPU_TIERS = {
    "i3": "Intel Core i3",
    "i5": "Intel Core i5",
    "i7": "Intel Core i7",
    "i9": "Intel Core i9",
}
DEFAULT_CPU_TIER = "Intel Core i5"
# Removed from CPU text before tier matching: parentheticals, "or" phrases and separators.
CPU_NOISE_PATTERN = r"\(.*?\)|or better|or over|or|,|/|\\"

GIGABYTES_PER_UNIT = {"MB": 1 / 1024, "GB": 1.0, "TB": 1024.0}
_SIZE_PATTERN = rf"(?i)(?<![0-9])([0-9]++(?:[.,][0-9]++)?)\p{{IsWhite_Space}}*+({'|'.join(GIGABYTES_PER_UNIT)})"


def ram_line(lines: Column) -> Column:
    """Return the first requirement line containing ``RAM``, even if it is a ``VRAM`` line."""
    return first_where(lines, lambda line: line.contains("RAM"))


def storage_line(lines: Column) -> Column:
    """Return the first requirement line that mentions disk space (case-insensitive)."""
    return first_where(lines, lambda line: line.rlike("(?i)storage|available space"))


def cpu_line(lines: Column) -> Column:
    """Return the first requirement line that mentions a ``Core i`` processor."""
    return first_where(lines, lambda line: line.contains("Core i"))


def clean_cpu_text(text: Column) -> Column:
    """Remove ``CPU_NOISE_PATTERN`` matches, including ``or`` inside words. The result is never null."""
    return F.trim(F.regexp_replace(null_to_empty(text), CPU_NOISE_PATTERN, ""))


def cpu_tier(cpu_text: Column) -> Column:
    """Return the lowest tier mentioned anywhere in cleaned CPU text (case-insensitive), or the default tier."""
    matched_tier = first_matching_label(
        {tier: cpu_text.rlike(f"(?i){token}") for token, tier in CPU_TIERS.items()}
    )
    return F.coalesce(matched_tier, F.lit(DEFAULT_CPU_TIER))


def cpu_level(tier: Column) -> Column:
    """Return the tier's rank, starting at 0 for the lowest, or null for an unknown tier."""
    position = F.array_position(F.lit(list(CPU_TIERS.values())), tier)
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def first_number(text: Column) -> Column:
    """Extract the first digit sequence, ignoring units and decimals: ``512 MB`` gives 512, ``1.5 GB`` gives 1."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("double")


def size_in_gigabytes(text: Column) -> Column:
    """Convert the first size with a unit to GB: ``512 MB`` gives 0.5 and ``DDR4 1,5GB`` gives 1.5."""
    amount = F.translate(F.regexp_extract(text, _SIZE_PATTERN, 1), ",", ".").try_cast(
        "double"
    )
    unit_factors = F.create_map(
        *[F.lit(item) for entry in GIGABYTES_PER_UNIT.items() for item in entry]
    )
    return unit_factors[F.upper(F.regexp_extract(text, _SIZE_PATTERN, 2))] * amount
