"""DuckDB SQL equivalents of the ``links`` queries."""

_URL_PARTS = (
    r"'(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$', "
    "['scheme', 'authority', 'path', 'query', 'fragment']"
)
_AUTHORITY_PARTS = (
    r"'(?s)^(//(?:.*@)?)(\[[^\]]*\]|[^:]*)(.*)$', ['lead', 'host', 'port']"
)


def with_canonical_form(relation: str, url_column: str) -> str:
    """Build a query that adds ``source_key``, ``host`` and ``request_path`` to ``relation`` from ``url_column``."""
    return f"""
    SELECT * EXCLUDE (u, a, sorted_query),
           lower(u.scheme) || a.lead || lower(a.host) || a.port || u.path || sorted_query AS source_key,
           nullif(lower(a.host), '') AS host,
           coalesce(nullif(u.path, ''), '/') || sorted_query AS request_path
    FROM (SELECT *, regexp_extract(u.authority, {_AUTHORITY_PARTS}) AS a,
                 coalesce('?' || nullif(array_to_string(
                     list_sort(regexp_extract_all(substr(u.query, 2), '[^&]+')), '&'), ''), '') AS sorted_query
          FROM (SELECT *, regexp_extract({url_column}, {_URL_PARTS}) AS u FROM {relation}))"""


LINKS = rf"""
written AS (
    SELECT DISTINCT *, regexp_replace(coalesce(href, ''), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS target
    FROM listing_rows
),
parts AS (
    SELECT *, regexp_extract(page_url, {_URL_PARTS}) AS b, regexp_extract(target, {_URL_PARTS}) AS r
    FROM written
),
merged AS (
    SELECT *, r.scheme || r.authority || r.path = '' AS same_path,
           CASE WHEN r.scheme <> '' THEN r.scheme || r.authority
                WHEN r.authority <> '' THEN b.scheme || r.authority
                ELSE b.scheme || b.authority END AS origin,
           CASE WHEN r.scheme || r.authority <> '' OR r.path LIKE '/%' THEN r.path
                ELSE coalesce(nullif(regexp_extract(b.path, '^.*/'), ''), '/') || r.path END AS dotted
    FROM parts
),
absolute AS (
    SELECT * EXCLUDE (target, b, r, same_path, origin, dotted),
           CASE WHEN target = '' THEN page_url
                WHEN same_path THEN origin || b.path || coalesce(nullif(r.query, ''), b.query) || r.fragment
                ELSE origin || list_reduce(
                    [''] || regexp_extract_all(regexp_replace(dotted, '/\.\.?$', '\0/'), '/[^/]*|[^/]+'),
                    lambda path, segment: CASE segment WHEN '/.' THEN path
                                                       WHEN '/..' THEN regexp_replace(path, '/?[^/]*$', '')
                                                       ELSE path || segment END
                ) || r.query || r.fragment END AS link
    FROM merged
),
links AS ({with_canonical_form("absolute", "link")})"""

RESOLVE_LINKS = f"WITH {LINKS} SELECT row_id, link, source_key, host FROM links"

FILTER_ALLOWED_DOMAINS = f"""
WITH {LINKS},
domains AS (SELECT crawl_id, lower(unnest(allowed_domains)) AS domain FROM crawl_runs)
SELECT row_id, crawl_id, host, source_key
FROM links JOIN crawl_runs USING (crawl_id)
WHERE host IS NOT NULL AND coalesce((
    SELECT bool_or(host = domain OR ends_with(host, '.' || domain))
    FROM domains WHERE domains.crawl_id = links.crawl_id AND domain <> ''), true)"""

FILTER_ROBOTS_RULES = f"""
WITH {LINKS}
SELECT row_id, source_key, prefix AS rule_prefix
FROM links LEFT JOIN robots_rules rules
    ON lower(rules.host) = links.host AND prefix <> '' AND starts_with(request_path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(prefix) DESC, allow DESC) = 1
    AND coalesce(allow, true)"""

DEDUP_LINKS = f"""
WITH {LINKS}
SELECT crawl_id, source_key, row_id, name, release_date, original_price_text, final_price_text,
       count(*) OVER (PARTITION BY crawl_id, source_key) AS n_sightings
FROM links
QUALIFY row_number() OVER (PARTITION BY crawl_id, source_key ORDER BY seen_at, row_id) = 1"""

RESOLVE_REDIRECTS = """
WITH RECURSIVE responses AS (
    SELECT page_id, crawl_id, url, CASE WHEN status IN (301, 302, 303, 307, 308) THEN redirect_to END AS target
    FROM store_pages
),
newest AS (
    SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY page_id DESC) = 1
),
walk AS (
    SELECT page_id, crawl_id, 0 AS hops, page_id AS reached, url, target FROM responses WHERE target IS NOT NULL
    UNION ALL
    SELECT walk.page_id, walk.crawl_id, hops + 1, newest.page_id, newest.url, newest.target
    FROM walk JOIN newest ON newest.crawl_id = walk.crawl_id AND newest.url = walk.target
    WHERE hops < 20
)
SELECT page_id, crawl_id,
       CASE WHEN target IS NULL THEN 'resolved' WHEN walk.hops = 20 THEN 'too_long' ELSE 'missing' END AS outcome,
       CASE WHEN target IS NULL THEN reached END AS final_page_id,
       CASE WHEN target IS NULL THEN url END AS final_url,
       CASE WHEN target IS NULL THEN walk.hops END AS hops
FROM walk
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY walk.hops DESC) = 1"""
