"""DuckDB SQL equivalents of the ``pages`` queries that need no HTML parsing."""

from ludex.queries.links_sql import with_canonical_form

SEED_URLS = """
SELECT template_id, page_no::INTEGER AS page_no, replace(url_template, '{page}', page_no::VARCHAR) AS url
FROM (SELECT *, unnest(generate_series(first_page, last_page)) AS page_no FROM listing_templates)"""

ROUTE_PAGES = f"""
WITH seeds AS ({with_canonical_form(f"({SEED_URLS})", "url")}),
stored AS ({with_canonical_form("store_pages", "url")}),
matched AS (
    SELECT *, status BETWEEN 200 AND 299 AND coalesce(html, '') <> '' AS usable,
           (SELECT min(page_no) FROM seeds WHERE seeds.source_key = stored.source_key) AS seed_no
    FROM stored
)
SELECT page_id, crawl_id, source_key,
       CASE WHEN NOT usable THEN 'unusable' WHEN seed_no IS NULL THEN 'detail' ELSE 'listing' END AS kind,
       CASE WHEN usable THEN seed_no END AS page_no
FROM matched"""
