"""Trimming, cleaning and tokenizing text."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# For regex character classes. The JVM compiles explicitly listed characters into one lookup table, but
# multiple ranges into a chain of calls that is up to twenty times slower when many tasks run it.
LETTERS = string.ascii_letters
DIGITS = string.digits

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"
# Every character with the Unicode White_Space property.
WHITE_SPACE = ASCII_WHITE_SPACE + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
# Lowercase letters that change in an upper/lower round trip, mapped to the result. All are below U+2000.
_CASE_FOLD_VARIANTS = {
    letter: letter.upper().lower()
    for letter in map(chr, range(0x2000))
    if len(letter.upper()) == 1 and letter.upper().lower() != letter.lower()
}


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(characters))


def is_filled(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return F.coalesce(text != "", F.lit(False))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def stripped_texts(texts: Column) -> Column:
    """Strip each string in an array and drop the empty results."""
    return F.array_remove(F.transform(texts, lambda text: strip(text)), "")


def join_text_nodes(nodes: Column) -> Column:
    """Strip an array of text nodes and join the non-empty ones with single spaces."""
    return F.array_join(stripped_texts(nodes), " ")


def first_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies ``predicate``, or null if none does."""
    return F.get(F.filter(values, predicate), 0)


def keep_ascii_words(text: Column) -> Column:
    """Remove everything except ASCII letters, digits and whitespace: ``Café & Co.`` gives ``Caf  Co``."""
    return F.regexp_replace(text, f"[^{LETTERS}{DIGITS}{ASCII_WHITE_SPACE}]", "")


def keep_unicode_words(text: Column) -> Column:
    """Remove symbols and punctuation, keeping Unicode letters, marks, digits and whitespace."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}\p{Nd}\p{IsWhite_Space}]+", "")


def company_key(name: Column) -> Column:
    """Normalize a name to lowercase letters and digits so spelling variants match. Return null if it has none."""
    # With ``lower`` alone, capital sigma is context-sensitive and dotted capital I expands to two characters.
    return empty_to_null(
        F.lower(F.translate(F.regexp_replace(name, r"[^\p{L}\p{Nd}]+", ""), "Σİ", "σi"))
    )


def caseless_company_key(name: Column) -> Column:
    """Return a case-folded ``company_key``, so ``ς`` becomes ``σ`` and ``ı`` becomes ``i``."""
    return F.translate(
        company_key(name),
        "".join(_CASE_FOLD_VARIANTS),
        "".join(_CASE_FOLD_VARIANTS.values()),
    )


def words(text: Column) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens, in order. Null gives an empty array."""
    cleaned = F.regexp_replace(null_to_empty(text), f"[^{LETTERS}{DIGITS} ]", " ")
    return F.array_remove(F.split(F.lower(cleaned), " "), "")


def fingerprint(text: Column) -> Column:
    """Return a compact equality key for the text, to avoid shuffling long strings.

    Strings shorter than a SHA-256 hex digest are returned unhashed, so they cannot collide with one.
    """
    return F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256))
