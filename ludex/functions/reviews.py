"""Review label normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The crawler's label for titles without reviews, and the labels with too few reviews for a rating,
# which the catalog maps to the neutral label.
UNREVIEWED = "Mix"
TOO_FEW_REVIEWS = (UNREVIEWED, *(f"{count} user reviews" for count in range(1, 10)))
NEUTRAL = "Mixed"


def review_or_default(label: Column) -> Column:
    """Return the label, or ``UNREVIEWED`` if the page had none."""
    return F.coalesce(label, F.lit(UNREVIEWED))


def review_bucket(label: Column) -> Column:
    """Map labels with too few reviews to ``NEUTRAL`` and leave the rest unchanged."""
    return F.when(label.isin(*TOO_FEW_REVIEWS), NEUTRAL).otherwise(label)


def is_positive(label: Column) -> Column:
    """Return true for positive labels, false for neutral or negative labels, and null otherwise."""
    return F.when(label.endswith("Positive"), True).when(
        (label == NEUTRAL) | label.endswith("Negative"), False
    )
