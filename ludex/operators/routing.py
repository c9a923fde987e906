"""Seed URL generation and classification of stored responses as listing, detail or unusable pages."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.expressions import with_pushdown_barrier
from ludex.functions.urls import canonical_url
from ludex.operators.extraction import Layout, extract_layouts
from ludex.operators.skew import fits_broadcast, lookup_join
from ludex.scratch import materialize

PAGE_PLACEHOLDER = "{page}"
LISTING = "listing"
DETAIL = "detail"
UNUSABLE = "unusable"
RESPONSE = "response"

_ROUTE_COLUMNS = ("source_key", "kind", "page_no")
_PAGES_PER_BLOCK = 10_000


def seed_urls(templates_df: DataFrame) -> DataFrame:
    """Return ``template_id, page_no, url`` for every page in each template's range.

    Ranges are split into blocks so that a very long range does not end up in a single array or task.
    """
    first_page = F.col("first_page").cast("long")
    last_page = F.col("last_page").cast("long")
    blocks_df = (
        templates_df.filter(first_page <= last_page)
        .withColumn(
            "block",
            F.explode(F.sequence(first_page, last_page, F.lit(_PAGES_PER_BLOCK))),
        )
        .repartition(
            templates_df.sparkSession.sparkContext.defaultParallelism,
            "template_id",
            "block",
        )
    )
    block_end = F.least(F.col("block") + (_PAGES_PER_BLOCK - 1), last_page)
    return blocks_df.withColumn(
        "page_no", F.explode(F.sequence("block", block_end))
    ).select(
        "template_id",
        F.col("page_no").cast("int"),
        F.replace(
            "url_template", F.lit(PAGE_PLACEHOLDER), F.col("page_no").cast("string")
        ).alias("url"),
    )


def is_usable_response() -> Column:
    """Return whether a stored response has a 2xx status and a non-empty body."""
    return (
        F.col("status").between(200, 299)
        & F.col("html").isNotNull()
        & (F.col("html") != "")
    )


def with_source_key(pages_df: DataFrame) -> DataFrame:
    """Add the canonical form of ``url`` as ``source_key``."""
    return pages_df.select(
        "*", with_pushdown_barrier(source_key=canonical_url(F.col("url")))
    )


def _url_pattern() -> Column:
    return F.translate("source_key", "0123456789", "").alias("shape")


class PageRouter:
    """Classifies pages as listing pages (seed URLs) or detail pages without shuffling their HTML.

    Seed URLs are broadcast if they fit. Otherwise their patterns (URLs with digits removed) are
    broadcast, if those fit. A page that may match a seed URL is then parsed as both kinds, and
    the exact lookup runs on the extracted rows.
    """

    def __init__(self, templates_df: DataFrame):
        n_pages = F.greatest(
            F.col("last_page").cast("long") - F.col("first_page") + 1, F.lit(0)
        )
        self._few_seeds = fits_broadcast(templates_df, copies=n_pages)
        urls_df = with_source_key(seed_urls(templates_df))
        self.seeds = urls_df.groupBy("source_key").agg(
            F.min("page_no").alias("page_no")
        )
        if not self._few_seeds:
            self.seeds = materialize(self.seeds)
            self._shapes = materialize(
                self.seeds.select(
                    _url_pattern(), F.lit(True).alias("seed_like")
                ).distinct()
            )
            self._few_shapes = fits_broadcast(self._shapes)

    def route(self, pages_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``source_key`` and ``kind`` for every page, plus ``page_no`` for listing pages."""
        return self._settle(self._guess(pages_df).select(*keep_cols, *_ROUTE_COLUMNS))

    def listing_pages(self, pages_df: DataFrame) -> "PagesOfKind":
        """Return the usable pages that match a seed URL."""
        return PagesOfKind(self, pages_df, LISTING)

    def detail_pages(self, pages_df: DataFrame) -> "PagesOfKind":
        """Return the usable pages that do not match a seed URL."""
        return PagesOfKind(self, pages_df, DETAIL)

    def extract(
        self,
        pages_df: DataFrame,
        keep_cols: Sequence[str],
        layouts: Mapping[str, Layout],
    ) -> DataFrame:
        """Run ``extract_layouts`` in one scan, using the layout for each page's kind.

        ``keep_cols`` may include the columns added by ``route``. A layout keyed by ``RESPONSE``
        applies to every page, usable or not.
        """
        kind = F.col("kind")
        kinds = [name for name in layouts if name != RESPONSE]
        layout_names = F.array_compact(
            F.array(*[F.when(kind.isNull() | (kind == name), name) for name in kinds])
        )
        if RESPONSE in layouts:
            preclassified_df = self._guess(pages_df)
            layout_names = F.array_append(layout_names, RESPONSE)
        else:
            preclassified_df = self._guess(
                pages_df.filter(is_usable_response())
            ).filter(kind.isNull() | kind.isin(kinds))
        if self._few_seeds:
            return extract_layouts(preclassified_df, keep_cols, layout_names, layouts)
        temp_cols = [name for name in _ROUTE_COLUMNS if name not in keep_cols]
        resolved_df = self._settle(
            extract_layouts(
                preclassified_df, [*keep_cols, *temp_cols], layout_names, layouts
            )
        )
        return resolved_df.filter(F.col("layout").isin(kind, RESPONSE)).drop(*temp_cols)

    def _guess(self, pages_df: DataFrame) -> DataFrame:
        """Classify pages using only broadcast lookups, leaving ``kind`` null where it is unresolved."""
        pages_df = with_source_key(pages_df)
        if self._few_seeds:
            pages_df = lookup_join(
                pages_df, self.seeds, ["source_key"], "left", small=True
            )
            kind = _kind_by_page_no()
            page_no = F.when(is_usable_response(), F.col("page_no"))
        else:
            kind = F.lit(None)
            page_no = F.lit(None).cast("int")
            if self._few_shapes:
                pages_df = lookup_join(
                    pages_df.select("*", _url_pattern()),
                    self._shapes,
                    ["shape"],
                    "left",
                    small=True,
                )
                kind = F.when(F.col("seed_like").isNull(), DETAIL)
        return pages_df.withColumns(
            {
                "kind": F.when(is_usable_response(), kind).otherwise(UNUSABLE),
                "page_no": page_no,
            }
        )

    def _settle(self, preclassified_df: DataFrame) -> DataFrame:
        if self._few_seeds:
            return preclassified_df
        preclassified_df = materialize(preclassified_df)
        unresolved_df = preclassified_df.filter(F.col("kind").isNull()).drop("page_no")
        joined_df = lookup_join(
            unresolved_df, self.seeds, ["source_key"], "left", small=False
        )
        return preclassified_df.filter(F.col("kind").isNotNull()).unionByName(
            joined_df.withColumn("kind", _kind_by_page_no())
        )


class PagesOfKind(NamedTuple):
    """A lazy selection of the listing or detail pages in ``pages`` for field extraction."""

    router: PageRouter
    pages: DataFrame
    kind: str

    def extract(self, keep_cols: Sequence[str], layout: Layout) -> DataFrame:
        """Return ``keep_cols``, ``pos`` and the matches for each field in ``layout``."""
        return self.router.extract(self.pages, keep_cols, {self.kind: layout}).drop(
            "layout"
        )


def _kind_by_page_no() -> Column:
    return F.when(F.col("page_no").isNotNull(), LISTING).otherwise(DETAIL)
