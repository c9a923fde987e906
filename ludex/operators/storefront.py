"""CSS selectors and field parsers for the store's listing and detail pages."""

from collections.abc import Mapping, Sequence
from itertools import chain
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.hardware import cpu_line, ram_line, storage_line
from ludex.functions.text import join_text_nodes, null_to_empty, strip, stripped_texts
from ludex.operators.extraction import Layout
from ludex.operators.markup import Field
from ludex.operators.routing import LISTING, PageRouter, PagesOfKind

# Selectors for a listing row, its fields, and the fields of a detail page.
LISTING_ROW_SELECTOR = "a.search_result_row"
LISTING_FIELD_SPECS = {
    "name": Field("div.search_name span.title"),
    "release_date": Field("div.search_released"),
    "original_price_text": Field("div.discount_original_price"),
    "final_price_text": Field("div.discount_final_price"),
    "href": Field(LISTING_ROW_SELECTOR, "@href"),
}
DETAIL_FIELD_SPECS = {
    "description": Field("div#game_area_description", "all_text"),
    "review_summary": Field("div.summary.column span.game_review_summary"),
    "developer": Field("div#developers_list a"),
    "publisher": Field("div.summary.column a"),
    "game_tag": Field("div.glance_tags_ctn.popular_tags_ctn a.app_tag"),
    "lines": Field("div.game_area_sys_req_leftCol ul.bb_ul li"),
    "developers": Field("div#developers_list a", "leading_text"),
    "publishers": Field(
        "div.summary.column a", "leading_text", outside="div#developers_list"
    ),
    "tags": Field("div.glance_tags_ctn.popular_tags_ctn a.app_tag", "leading_text"),
}

LISTING_COLUMNS = tuple(LISTING_FIELD_SPECS)
OVERVIEW_COLUMNS = (
    "description",
    "review_summary",
    "developer",
    "publisher",
    "game_tag",
)
REQUIREMENT_COLUMNS = ("minimum_ram", "minimum_rom", "minimum_cpu")
DETAIL_COLUMNS = OVERVIEW_COLUMNS + REQUIREMENT_COLUMNS
CREDIT_LISTS = {"developer": "developers", "publisher": "publishers", "tag": "tags"}

# Selector overrides by field name. They are tried in order, and the first with any matches is used.
Selectors = Mapping[str, Sequence[str]]
NO_SELECTORS: Selectors = MappingProxyType({})
# Overrides for the store's newer layouts, which have a simpler tag block and single-column requirements.
NEWER_LAYOUT_SELECTORS: Selectors = {
    "game_tag": ["div.glance_tags_ctn a.app_tag"],
    "lines": [
        DETAIL_FIELD_SPECS["lines"].selector,
        "div.game_area_sys_req_full ul.bb_ul li",
    ],
}

_FIELD_SPECS = LISTING_FIELD_SPECS | DETAIL_FIELD_SPECS


def _first_match(matches: Column) -> Column:
    return F.get(matches, 0)


# Parsers that convert selector matches to a value. Fields not listed here use the first match.
_FIELD_PARSERS = {
    "release_date": lambda matches: strip(null_to_empty(_first_match(matches))),
    "description": join_text_nodes,
    "game_tag": lambda matches: strip(_first_match(matches)),
    "lines": lambda matches: matches,
    "minimum_ram": ram_line,
    "minimum_rom": storage_line,
    "minimum_cpu": cpu_line,
    **dict.fromkeys(CREDIT_LISTS.values(), stripped_texts),
}


def _source_field(column: str) -> str:
    return "lines" if column in REQUIREMENT_COLUMNS else column


def _parse_fields(
    columns: Sequence[str], selectors: Selectors = NO_SELECTORS
) -> list[Column]:
    def get_matches(column: str) -> Column:
        *preferred, fallback = _candidate_field_specs(_source_field(column), selectors)
        return F.coalesce(
            *[F.when(F.array_size(name) > 0, F.col(name)) for name in preferred],
            fallback,
        )

    return [
        _FIELD_PARSERS.get(column, _first_match)(get_matches(column)).alias(column)
        for column in columns
    ]


def _candidate_field_specs(name: str, selectors: Selectors) -> dict[str, Field]:
    default_spec = _FIELD_SPECS[name]
    candidates = selectors.get(name, [default_spec.selector])
    return {
        f"{name}_{index}": default_spec._replace(selector=selector)
        for index, selector in enumerate(candidates)
    }


def _fields(
    columns: Sequence[str], selectors: Selectors = NO_SELECTORS
) -> dict[str, Field]:
    if unknown := selectors.keys() - _FIELD_SPECS.keys():
        raise ValueError(
            f"No selector is needed for {sorted(unknown)}; the names are {', '.join(_FIELD_SPECS)}."
        )
    return {
        name: field
        for column in columns
        for name, field in _candidate_field_specs(
            _source_field(column), selectors
        ).items()
    }


def extract_listing_values(
    pages: PagesOfKind,
    keep_cols: Sequence[str],
    columns: Sequence[str] = LISTING_COLUMNS,
) -> DataFrame:
    """Return one row per search result in the listing ``pages``, with ``keep_cols``, ``pos`` and ``columns``."""
    return pages.extract(
        keep_cols, Layout(_fields(columns), LISTING_ROW_SELECTOR)
    ).select(*keep_cols, "pos", *_parse_fields(columns))


def extract_detail_values(
    pages: PagesOfKind,
    keep_cols: Sequence[str],
    columns: Sequence[str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Return one row per detail page with ``keep_cols`` and ``columns``, evaluating only the selectors needed.

    ``publisher`` is the first company link of any summary block, which on some layouts is the
    developer's; ``publishers`` lists the links outside the developer block.
    """
    return pages.extract(keep_cols, Layout(_fields(columns))).select(
        *keep_cols, *_parse_fields(columns)
    )


def extract_page_values(
    pages_df: DataFrame,
    router: PageRouter,
    keep_cols: Sequence[str],
    columns_by_layout: Mapping[str, Sequence[str]],
    selectors: Selectors = NO_SELECTORS,
) -> DataFrame:
    """Extract the listing and detail values specified in ``columns_by_layout`` in a single scan."""
    layouts = {
        kind: Layout(
            _fields(columns, selectors),
            LISTING_ROW_SELECTOR if kind == LISTING else None,
        )
        for kind, columns in columns_by_layout.items()
    }
    parsed_cols = _parse_fields(
        list(chain.from_iterable(columns_by_layout.values())), selectors
    )
    return router.extract(pages_df, keep_cols, layouts).select(
        *keep_cols, "layout", "pos", *parsed_cols
    )


def extract_credits(pages: PagesOfKind) -> DataFrame:
    """Return every developer, publisher and tag on each detail page as ``page_id, role, pos, value``."""
    credits_df = extract_detail_values(pages, ["page_id"], tuple(CREDIT_LISTS.values()))
    by_role_df = credits_df.unpivot(
        "page_id",
        [F.col(column).alias(role) for role, column in CREDIT_LISTS.items()],
        "role",
        "names",
    )
    return by_role_df.select(
        "page_id", "role", F.posexplode("names").alias("pos", "value")
    )
