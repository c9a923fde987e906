"""Surrogate key generation for the catalog."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.text import null_to_empty

PREFIX_LENGTH = 2
SHORT_KEY_LENGTH = 10
DIGEST_LENGTH = 32


def digest(natural_key: Column, length: int = DIGEST_LENGTH) -> Column:
    """Return the first ``length`` hex digits of the SHA-256 hash of ``natural_key``."""
    return F.substring(F.sha2(natural_key, 256), 1, length)


def stable_key(label: Column, natural_key: Column) -> Column:
    """Build a key from a readable prefix of ``label`` and a digest of ``natural_key``.

    The key needs no coordination between tasks and is deterministic across runs and retries.
    """
    return F.concat(
        F.substring(null_to_empty(label), 1, PREFIX_LENGTH), digest(natural_key)
    )


def short_key(label: Column, row_number: Column) -> Column:
    """Build the legacy database key: prefix plus row number, truncated to the last ten characters.

    The key is null for a null label and is not guaranteed to be unique.
    """
    full_key = F.concat(F.substring(label, 1, PREFIX_LENGTH), row_number.cast("string"))
    return F.right(full_key, F.lit(SHORT_KEY_LENGTH))
