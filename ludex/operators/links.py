"""Resolve, deduplicate and filter listing page links to produce crawl requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.expressions import let_bind, with_pushdown_barrier
from ludex.functions.text import first_where, is_filled
from ludex.functions.urls import canonical_url, path_and_query, resolve_url, url_host
from ludex.operators.ordering import top_n_per_key
from ludex.operators.skew import (
    find_skewed_keys,
    first_per_key,
    fits_broadcast,
    isin_large_list,
    key_slot,
    lookup_join,
)
from ludex.scratch import materialize

REQUEST_KEY = ("crawl_id", "source_key")

# Up to this rule table size, each link's host rules are scanned linearly; larger tables are matched with joins.
_MAX_SCANNED_RULE_BYTES = 128 * 1024


def resolve_links(df: DataFrame, page_url_col: str) -> DataFrame:
    """Add ``link`` (``href`` as an absolute URL), its canonical ``source_key`` and its ``host``."""
    link = F.col("link")
    resolved = df.withColumn("link", resolve_url(F.col(page_url_col), F.col("href")))
    return resolved.select(
        "*", with_pushdown_barrier(source_key=canonical_url(link), host=url_host(link))
    )


def deduplicate_links(links: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first link by ``order_by`` for each crawl and URL, with the occurrence count in ``n_sightings``."""
    return first_per_key(
        links, REQUEST_KEY, order_by, F.count("*").alias("n_sightings")
    )


def first_distinct_occurrences(links: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Like ``deduplicate_links``, but count identical rows only once.

    Identical rows share a URL, so one shuffle by URL covers both deduplication and grouping.
    Only skewed URLs need two shuffles, the first of which spreads their rows across all tasks. The
    links are materialized first so that skew detection does not resolve them a second time.
    """
    links = materialize(links)
    skewed_keys = find_skewed_keys(links, REQUEST_KEY)
    with_slot = links.withColumn("_slot", key_slot(REQUEST_KEY))
    is_skewed = isin_large_list("_slot", skewed_keys)
    non_skewed = with_slot.filter(~is_skewed).drop("_slot").repartition(*REQUEST_KEY)
    # Unlike ``distinct``, this shares the aggregation's sort and needs no additional hash table.
    deduplicated = deduplicate_links(
        top_n_per_key(non_skewed, links.columns, order_by, 1).drop("place"), order_by
    )
    if not skewed_keys:
        return deduplicated
    return deduplicated.unionByName(
        deduplicate_links(
            with_slot.filter(is_skewed).drop("_slot").distinct(), order_by
        )
    )


class AllowedDomains:
    """Per-crawl domain allowlist that includes subdomains. An empty list allows all domains."""

    def __init__(self, runs: DataFrame):
        domains = F.transform(
            F.filter("allowed_domains", is_filled), lambda domain: F.lower(domain)
        )
        self._by_crawl = runs.select("crawl_id", domains.alias("domains"))
        self._small = fits_broadcast(self._by_crawl)

    def mark(self, links: DataFrame) -> DataFrame:
        """Add the ``on_domain`` flag, which is false for links with no host or an unknown crawl."""
        dotted_host = F.concat(F.lit("."), "host")
        in_allowlist = F.exists(
            "domains", lambda domain: dotted_host.endswith(F.concat(F.lit("."), domain))
        )
        on_domain = F.col("host").isNotNull() & (
            (F.array_size("domains") == 0) | in_allowlist
        )
        with_domains = lookup_join(
            links, self._by_crawl, ["crawl_id"], "left", self._small
        )
        return with_domains.withColumn(
            "on_domain", F.coalesce(on_domain, F.lit(False))
        ).drop("domains")


class RobotsRules:
    """Per-host robots.txt allow and disallow rules. The longest matching path prefix applies; allow wins ties."""

    def __init__(self, rules: DataFrame):
        self._few = fits_broadcast(rules, max_bytes=_MAX_SCANNED_RULE_BYTES)
        self._rules = (
            rules.filter(F.col("prefix") != "")
            .groupBy(F.lower("host").alias("host"), "prefix")
            .agg(
                F.struct(
                    F.length("prefix").alias("length"),
                    "prefix",
                    F.max("allow").alias("allow"),
                ).alias("rule")
            )
        )

    def mark(self, links: DataFrame) -> DataFrame:
        """Add ``robots_allow`` and the matched ``rule_prefix``. Links with no matching rule are allowed."""
        with_rule = (
            self._scan_rules(links)
            if self._few
            else self._join_rules(materialize(links))
        )
        result_cols = {
            "robots_allow": F.coalesce("rule.allow", F.lit(True)),
            "rule_prefix": F.col("rule.prefix"),
        }
        return with_rule.withColumns(result_cols).drop("rule")

    def _scan_rules(self, links: DataFrame) -> DataFrame:
        longest_first = F.sort_array(F.collect_list("rule"), asc=False).alias("rules")
        with_rules = lookup_join(
            links,
            self._rules.groupBy("host").agg(longest_first),
            ["host"],
            "left",
            small=True,
        )
        longest_match = let_bind(
            path_and_query(F.col("source_key")),
            lambda path: first_where(
                F.col("rules"), lambda rule: path.startswith(rule["prefix"])
            ),
        )
        return with_rules.select(
            *links.columns, with_pushdown_barrier(rule=longest_match)
        )

    def _join_rules(self, links: DataFrame) -> DataFrame:
        """Truncate each URL's path and query to every rule length for its host, then join on those prefixes."""
        lengths = self._rules.groupBy("host").agg(
            F.collect_set("rule.length").alias("lengths")
        )
        urls = links.select("host", "source_key").distinct()
        prefixes = materialize(
            lookup_join(urls, lengths, ["host"], "inner", fits_broadcast(lengths))
            .select("*", F.explode("lengths").alias("length"))
            .select(
                "host",
                "source_key",
                F.left(path_and_query(F.col("source_key")), "length").alias("prefix"),
            )
        )
        matches = lookup_join(
            prefixes,
            self._rules,
            ["host", "prefix"],
            "inner",
            fits_broadcast(self._rules),
        )
        longest_matches = matches.groupBy("source_key").agg(F.max("rule").alias("rule"))
        return lookup_join(links, longest_matches, ["source_key"], "left", small=False)


class LinkPolicy:
    """Combines the domain allowlist and robots.txt rules to decide which links to follow."""

    def __init__(self, runs: DataFrame, rules: DataFrame):
        self._domains = AllowedDomains(runs)
        self._robots = RobotsRules(rules)

    def mark(self, links: DataFrame) -> DataFrame:
        """Add ``host``, ``on_domain`` and ``followed``, which is true for on-domain links that robots.txt allows."""
        flagged = self._domains.mark(
            self._robots.mark(links.withColumn("host", url_host(F.col("source_key"))))
        )
        followed = F.col("on_domain") & F.col("robots_allow")
        return flagged.withColumn("followed", followed).drop(
            "robots_allow", "rule_prefix"
        )

    def followed(self, links: DataFrame) -> DataFrame:
        """Return the links that pass both checks, with their ``host``."""
        return self.mark(links).filter("followed").drop("on_domain", "followed")
