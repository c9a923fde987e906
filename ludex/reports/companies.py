"""Developer and publisher reports: company dimension, name variants, partner networks and portfolios."""

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.dates import parse_catalog_date
from ludex.functions.expressions import with_pushdown_barrier
from ludex.functions.reviews import is_positive
from ludex.functions.text import (
    caseless_company_key,
    company_key,
    fingerprint,
    is_filled,
)
from ludex.operators.components import summarize_components
from ludex.operators.ordering import exact_quantiles
from ludex.operators.skew import find_skewed_keys, salted_join
from ludex.operators.titles import current_titles
from ludex.schemas import LIST_PRICE
from ludex.scratch import materialize
from ludex.session import MAX_GROUP_ROWS, get_size_threshold

ROLES = ("developer", "publisher")
MIN_VARIANT_LENGTH = 6


def _most_frequent(value_column: str, count_column: str) -> Column:
    """Return the value with the highest count, breaking ties in ascending code point order."""
    return F.min_by(value_column, F.struct(-F.col(count_column), value_column))


def mentions(
    records: DataFrame, key_func: Callable[[Column], Column] = company_key
) -> DataFrame:
    """Unpivot to one row per record and role with ``spelling`` and ``company_key``, dropping null keys."""
    unpivoted = records.unpivot(
        ["record_id", "source_key"], list(ROLES), "role", "spelling"
    )
    return unpivoted.select(
        "*", with_pushdown_barrier(company_key=key_func(F.col("spelling")))
    ).dropna(subset="company_key")


def build_company_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Build the ``companies`` dimension and the ``company_links`` bridge table from records to companies."""
    company_mentions = mentions(records, caseless_company_key)
    names = (
        company_mentions.groupBy("company_key", "spelling")
        .count()
        .groupBy("company_key")
        .agg(
            _most_frequent("spelling", "count").alias("display_name"),
            F.count("*").alias("n_spellings"),
        )
    )
    title_counts = (
        company_mentions.dropna(subset="source_key")
        .groupBy("company_key", "source_key")
        .agg(*[F.bool_or(F.col("role") == role).alias(role) for role in ROLES])
        .groupBy("company_key")
        .agg(
            F.count_if("developer").alias("n_developed"),
            F.count_if("publisher").alias("n_published"),
        )
    )
    return {
        "companies": names.join(title_counts, "company_key", "left").fillna(0),
        "company_links": company_mentions.select("record_id", "role", "company_key"),
    }


def company_name_variants(records: DataFrame) -> DataFrame:
    """Find all pairs of company keys with a Levenshtein distance of 1.

    Each key is expanded into wildcard patterns by substituting or inserting a ``*`` at each position.
    Distinct keys match on a pattern only if they are one edit apart, so every joined pair is a result.
    """
    key = F.col("company_key")
    companies = materialize(
        mentions(records)
        .filter(F.length(key) >= MIN_VARIANT_LENGTH)
        .groupBy(key)
        .agg(F.count("*").alias("mentions"))
    ).withColumn("id", fingerprint(key))

    def build_wildcard_patterns(n_masked: int) -> DataFrame:
        positions = companies.withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length(key) - n_masked))
        )
        pattern = F.concat(
            F.left(key, "at"), F.lit("*"), F.substr(key, F.col("at") + 1 + n_masked)
        )
        return positions.select("id", F.xxhash64(pattern).alias("pattern"))

    # Join output is quadratic in the number of keys per pattern, so use the square root of the row limit.
    substitutions = build_wildcard_patterns(n_masked=1)
    skewed_keys = find_skewed_keys(
        substitutions,
        ["pattern"],
        limit=isqrt(get_size_threshold(records.sparkSession, MAX_GROUP_ROWS)),
    )
    other_patterns = substitutions.withColumnRenamed("id", "other")
    matches = salted_join(
        other_patterns,
        substitutions.union(build_wildcard_patterns(n_masked=0)),
        ["pattern"],
        "inner",
        skewed_keys,
    )
    pairs = (
        matches.filter(F.col("id") != F.col("other"))
        .select(
            F.least("id", "other").alias("left"),
            F.greatest("id", "other").alias("right"),
        )
        .distinct()
    )
    for side in ("left", "right"):
        company_lookup = companies.select(
            F.col("id").alias(side), F.struct(key, "mentions").alias(f"{side}_company")
        )
        pairs = pairs.join(company_lookup, side)
    company_a = F.least("left_company", "right_company")
    company_b = F.greatest("left_company", "right_company")
    return pairs.select(
        company_a["company_key"].alias("key_a"),
        company_b["company_key"].alias("key_b"),
        company_a["mentions"].alias("mentions_a"),
        company_b["mentions"].alias("mentions_b"),
    ).filter(F.levenshtein("key_a", "key_b", 1) == 1)


def company_groups(records: DataFrame) -> DataFrame:
    """Return each company's connected component and direct partner count in the developer-publisher graph."""
    keys = records.select(
        with_pushdown_barrier(**{role: company_key(F.col(role)) for role in ROLES})
    )
    # A record with a single company produces a self-loop.
    edges = materialize(
        keys.select(F.least(*ROLES).alias("a"), F.greatest(*ROLES).alias("b"))
        .dropna()
        .distinct()
    )
    companies = (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.count_if(F.col("a") != F.col("b")).alias("n_partners"))
    )
    components = summarize_components(
        companies,
        edges,
        F.min("node").alias("group_key"),
        F.count("*").alias("group_size"),
    )
    return components.select(
        F.col("node").alias("company_key"), "group_key", "group_size", "n_partners"
    )


def publisher_portfolios(records: DataFrame) -> DataFrame:
    """Summarize each publisher's current catalog.

    Includes title and developer counts, median list price, positive review share, top tag and latest release date.
    """
    columns = (
        "publisher",
        "developer",
        LIST_PRICE,
        "review_summary",
        "game_tag",
        "release_date",
    )
    titles = materialize(
        current_titles(records, values=columns)
        .filter(is_filled(F.trim("publisher")))
        .select(*columns)
    )
    totals = titles.groupBy("publisher").agg(
        F.count("*").alias("n_titles"),
        F.count_distinct("developer").alias("n_developers"),
        (F.count_if(is_positive(F.col("review_summary"))) / F.count("*")).alias(
            "positive_share"
        ),
        F.max(parse_catalog_date(F.col("release_date"))).alias("latest_release"),
    )
    top_tags = (
        titles.filter(is_filled(F.col("game_tag")))
        .groupBy("publisher", "game_tag")
        .count()
        .groupBy("publisher")
        .agg(_most_frequent("game_tag", "count").alias("top_tag"))
    )
    medians = exact_quantiles(titles, ["publisher"], LIST_PRICE, median_price=0.5)
    return (
        totals.join(medians, "publisher", "left")
        .join(top_tags, "publisher", "left")
        .select(
            "publisher",
            "n_titles",
            "n_developers",
            "median_price",
            "positive_share",
            "top_tag",
            "latest_release",
        )
    )
