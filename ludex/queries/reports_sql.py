"""DuckDB SQL equivalents of the ``reports`` queries that return exact results."""

from ludex.queries.catalog_sql import REPAIR_LOADED_TABLES, UPSERT_CATALOG
from ludex.queries.cleaning_sql import (
    CLEANED,
    PARSE_PRICES,
    PARSE_PRICES_BY_CURRENCY,
    price,
)
from ludex.schemas import RECORD_FIELDS


def _app_no_sql(url_expr: str) -> str:
    return f"nullif(regexp_extract({url_expr}, '/app/([0-9]+)', 1), '')"


def _company_key_sql(name_expr: str) -> str:
    return rf"nullif(lower(regexp_replace({name_expr}, '[^\p{{L}}\p{{Nd}}]', '', 'g')), '')"


def _mentions_cte(name_expr: str = "spelling") -> str:
    return f"""
mentions AS (
    SELECT *, {_company_key_sql(name_expr)} AS company_key
    FROM (SELECT source_key, 'developer' AS role, developer AS spelling FROM game_records
          UNION ALL SELECT source_key, 'publisher', publisher FROM game_records)
    WHERE company_key IS NOT NULL
)"""


_ORDER_BY_LATEST = "ORDER BY scraped_at DESC, record_id DESC"
_CPU_TIERS = "['Intel Core i3', 'Intel Core i5', 'Intel Core i7', 'Intel Core i9']"

TITLES_BY_CPU_AND_REVIEW = f"""
WITH {CLEANED}
SELECT cleaned_cpu, review_summary, count(*) AS n_records, count(DISTINCT source_key) AS n_titles
FROM kept
GROUP BY cleaned_cpu, review_summary"""

PLAYABLE_TITLES = f"""
WITH machines AS (
    SELECT * FROM unnest({_CPU_TIERS}) a(cpu), unnest([2, 4, 8, 16]) b(ram_gb), unnest([10, 50, 100, 500]) c(disk_gb)
),
verdicts AS (
    SELECT cpu, ram_gb, disk_gb, game_id,
           bool_and(coalesce(list_position({_CPU_TIERS}, cleaned_cpu) <= list_position({_CPU_TIERS}, cpu)
                             AND minimum_ram_gb <= ram_gb AND minimum_rom_gb <= disk_gb, false)) AS playable
    FROM machines LEFT JOIN loaded_system_requirements ON game_id IS NOT NULL
    GROUP BY ALL
)
SELECT cpu, ram_gb, disk_gb, count(*) FILTER (playable) AS n_titles, n_titles / nullif(count(game_id), 0) AS share
FROM verdicts
GROUP BY cpu, ram_gb, disk_gb"""

REQUIREMENTS_BY_YEAR = f"""
WITH years AS (
    SELECT right(release_date, 4)::INTEGER AS release_year, count(*) AS n_titles,
           quantile_cont(minimum_ram_gb::DOUBLE, 0.5) AS median_ram_gb,
           quantile_cont(minimum_rom_gb::DOUBLE, 0.5) AS median_rom_gb,
           quantile_cont(minimum_rom_gb::DOUBLE, 0.9) AS p90_rom_gb,
           avg((cleaned_cpu IN ('Intel Core i7', 'Intel Core i9'))::INTEGER) AS high_cpu_share
    FROM ({REPAIR_LOADED_TABLES})
    WHERE regexp_full_match(release_date, '[0-9][0-9]/[0-9][0-9]/[0-9]{{4}}')
    GROUP BY release_year
)
SELECT years.*, earlier.median_rom_gb AS previous_median_rom_gb
FROM years LEFT JOIN years earlier ON earlier.release_year = years.release_year - 1"""

TAG_REVIEW_PRICE_CUBE = f"""
SELECT grouping(game_tag, review_summary, cleaned_cpu)::INTEGER AS level, game_tag, review_summary, cleaned_cpu,
       count(*) AS n_titles,
       count(*) FILTER (final_price_number_discount < final_price_number_original) AS n_discounted,
       min(final_price_number_discount) AS min_price, avg(final_price_number_discount) AS mean_price,
       max(final_price_number_discount) AS max_price
FROM ({REPAIR_LOADED_TABLES})
GROUP BY CUBE (game_tag, review_summary, cleaned_cpu)
HAVING count(*) > 0"""

TOP_DISCOUNTS_PER_TAG = f"""
WITH titles AS (
    SELECT * FROM game_records WHERE source_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_key {_ORDER_BY_LATEST}) = 1
),
on_sale AS (
    SELECT *, floor(100.5 + 1e-10 - 100 * final_price_number_discount / final_price_number_original)::INTEGER
              AS discount_pct
    FROM titles WHERE game_tag <> '' AND final_price_number_discount < final_price_number_original
)
SELECT game_tag,
       (row_number() OVER (PARTITION BY game_tag
            ORDER BY discount_pct DESC, final_price_number_original DESC, source_key))::INTEGER AS place,
       source_key, name, final_price_number_discount, final_price_number_original, discount_pct
FROM on_sale
QUALIFY place <= 10"""

DISCOUNT_SPELLS = f"""
WITH sightings AS (
    SELECT {_app_no_sql("href")} AS app_no, seen_at, row_id,
           {price("final_price_text")} AS paid, {price("original_price_text")} AS listed
    FROM listing_rows WHERE app_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_no, crawl_id ORDER BY seen_at, row_id) = 1
),
islands AS (
    SELECT *, lead(seen_at) OVER timeline AS next_seen_at,
           count(*) FILTER ((paid < listed) IS NOT TRUE) OVER timeline AS breaks
    FROM sightings WINDOW timeline AS (PARTITION BY app_no ORDER BY seen_at, row_id)
)
SELECT app_no, (row_number() OVER (PARTITION BY app_no ORDER BY breaks))::INTEGER AS spell_no,
       min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at,
       last(next_seen_at ORDER BY seen_at, row_id) AS ended_at, count(*) AS n_crawls,
       max((listed - paid) / listed) AS deepest_cut
FROM islands WHERE paid < listed
GROUP BY app_no, breaks"""

LISTED_PRICE_AS_OF = f"""
WITH quotes AS (
    SELECT {_app_no_sql("href")} AS app_no, row_id, seen_at, {price("final_price_text")} AS listed_price
    FROM listing_rows WHERE listed_price IS NOT NULL
)
SELECT record_id, final_price_number_discount AS recorded_price, row_id, seen_at, listed_price
FROM game_records LEFT JOIN quotes ON app_no = {_app_no_sql("source_key")} AND seen_at <= scraped_at
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seen_at DESC, row_id DESC) = 1"""

CHART_RANK_MOVES = f"""
WITH slots AS (
    SELECT template_id, crawl_id, started_at, {_app_no_sql("href")} AS app_no, page_no, pos
    FROM listing_rows JOIN crawl_runs USING (crawl_id) WHERE app_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY template_id, crawl_id, app_no ORDER BY page_no, pos) = 1
),
ranks AS (
    SELECT template_id, crawl_id, app_no,
           (row_number() OVER (PARTITION BY template_id, crawl_id ORDER BY page_no, pos, app_no))::INTEGER
               AS chart_rank,
           dense_rank() OVER (PARTITION BY template_id ORDER BY started_at, crawl_id) AS edition
    FROM slots
)
SELECT ranks.* EXCLUDE (edition), earlier.chart_rank AS previous_rank,
       earlier.chart_rank - ranks.chart_rank AS places_gained
FROM ranks LEFT JOIN ranks earlier
    ON earlier.template_id = ranks.template_id AND earlier.app_no = ranks.app_no
    AND earlier.edition = ranks.edition - 1"""

SALE_RANK_EFFECT = f"""
WITH offers AS (
    SELECT template_id, crawl_id, {_app_no_sql("href")} AS app_no,
           final_price_number_discount AS paid, final_price_number_original AS listed,
           dense_rank() OVER (PARTITION BY template_id ORDER BY started_at, crawl_id) AS edition
    FROM listing_rows JOIN crawl_runs USING (crawl_id) JOIN ({PARSE_PRICES}) USING (row_id) WHERE app_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY template_id, crawl_id, app_no ORDER BY page_no, pos, row_id) = 1
),
cuts AS (
    SELECT *, if(paid < listed, round(round(100 * (listed - paid) / listed, 9))::INTEGER // 25 * 25, NULL) AS band
    FROM offers WHERE paid IS NOT NULL
)
SELECT CASE WHEN earlier.band IS NULL THEN if(later.band IS NULL, 'none', 'started')
            ELSE if(later.band IS NULL, 'ended', 'continued') END AS sale_change,
       coalesce(later.band, earlier.band, 0) AS cut_band, count(*) AS n_moves,
       count(*) FILTER (places_gained > 0) / count(*) AS share_up, avg(places_gained) AS mean_gain,
       median(places_gained) AS median_gain
FROM ({CHART_RANK_MOVES}) JOIN cuts later USING (template_id, crawl_id, app_no)
JOIN cuts earlier
    ON earlier.template_id = later.template_id AND earlier.app_no = later.app_no AND earlier.edition = later.edition - 1
GROUP BY ALL"""

PRICE_INDEX = f"""
WITH prices AS (
    SELECT currency, crawl_id, {_app_no_sql("href")} AS app_no, final_price,
           dense_rank() OVER (PARTITION BY currency ORDER BY started_at, crawl_id) AS edition
    FROM listing_rows JOIN crawl_runs USING (crawl_id) JOIN ({PARSE_PRICES_BY_CURRENCY}) USING (row_id)
    WHERE app_no IS NOT NULL AND currency IS NOT NULL AND final_price > 0
    QUALIFY row_number() OVER (PARTITION BY currency, crawl_id, app_no ORDER BY seen_at, row_id) = 1
),
steps AS (
    SELECT later.currency, later.crawl_id, later.edition, count(*) AS n_titles, count(earlier.app_no) AS n_matched,
           geomean(later.final_price / earlier.final_price) AS price_ratio
    FROM prices later LEFT JOIN prices earlier
        ON earlier.currency = later.currency AND earlier.app_no = later.app_no AND earlier.edition = later.edition - 1
    GROUP BY ALL
)
SELECT * EXCLUDE (edition),
       100 * product(coalesce(price_ratio, 1)) OVER (PARTITION BY currency ORDER BY edition) AS index_value
FROM steps"""

PUBLISHER_PORTFOLIOS = f"""
SELECT publisher, count(*) AS n_titles, count(DISTINCT developer) AS n_developers,
       median(final_price_number_original) AS median_price,
       count(*) FILTER (review_summary LIKE '%Positive') / count(*) AS positive_share,
       first(game_tag ORDER BY n_with_tag DESC, game_tag) FILTER (game_tag <> '') AS top_tag,
       max(strptime(release_date, '%d/%m/%Y'))::DATE AS latest_release
FROM (SELECT *, count(*) OVER (PARTITION BY publisher, game_tag) AS n_with_tag FROM ({UPSERT_CATALOG}))
WHERE trim(publisher, ' ') <> ''
GROUP BY publisher"""

COMPANY_DIMENSION = f"""
WITH {_mentions_cte("upper(spelling)")}
SELECT company_key, first(spelling ORDER BY n_mentions DESC, spelling) AS display_name,
       count(DISTINCT spelling) AS n_spellings,
       count(DISTINCT source_key) FILTER (role = 'developer') AS n_developed,
       count(DISTINCT source_key) FILTER (role = 'publisher') AS n_published
FROM (SELECT *, count(*) OVER (PARTITION BY spelling) AS n_mentions FROM mentions)
GROUP BY company_key"""

COMPANY_NAME_VARIANTS = f"""
WITH {_mentions_cte()},
companies AS (SELECT company_key AS text, count(*) AS n FROM mentions WHERE length(company_key) >= 6 GROUP BY ALL),
shortened AS (
    SELECT text, place, left(text, place) || substr(text, place + 2) AS rest
    FROM (SELECT text, unnest(range(length(text))) AS place FROM companies)
),
pairs AS (
    SELECT a.text AS key_a, b.text AS key_b FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.text < b.text
    UNION SELECT least(text, rest), greatest(text, rest) FROM shortened
)
SELECT key_a, key_b, a.n AS mentions_a, b.n AS mentions_b
FROM pairs JOIN companies a ON a.text = key_a JOIN companies b ON b.text = key_b"""

COMPANY_GROUPS = f"""
WITH RECURSIVE {_mentions_cte()},
credits AS (SELECT {_company_key_sql("developer")} AS a, {_company_key_sql("publisher")} AS b FROM game_records),
partners AS (SELECT a, b FROM credits WHERE a <> b UNION SELECT b, a FROM credits WHERE a <> b),
reached AS (
    SELECT DISTINCT company_key, company_key AS origin FROM mentions
    UNION SELECT b, origin FROM reached JOIN partners ON a = company_key WHERE origin < b
)
SELECT company_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size,
       (SELECT count(*) FROM partners WHERE a = company_key) AS n_partners
FROM (SELECT company_key, min(origin) AS group_key FROM reached GROUP BY company_key)"""

TITLE_HISTORY = """
WITH sightings AS (
    SELECT *, row(name, final_price_number_discount, final_price_number_original, review_summary) AS state
    FROM game_records WHERE source_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_key, scraped_at ORDER BY record_id DESC) = 1
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER timeline AS starts, row_number() OVER timeline AS place,
           count(*) OVER (PARTITION BY source_key) AS n_all
    FROM sightings WINDOW timeline AS (PARTITION BY source_key ORDER BY scraped_at)
)
SELECT source_key, (row_number() OVER versions)::INTEGER AS version_no, name, final_price_number_discount,
       final_price_number_original, review_summary, scraped_at AS valid_from,
       lead(scraped_at) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, n_all + 1) - place AS n_sightings
FROM marked WHERE starts
WINDOW versions AS (PARTITION BY source_key ORDER BY scraped_at)"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN older.{name} IS DISTINCT FROM newer.{name} THEN '{name}' END"
    for name in RECORD_FIELDS
)

CRAWL_DIFF = f"""
WITH steps AS (
    SELECT crawl_id AS later, lag(crawl_id) OVER (ORDER BY started_at, crawl_id) AS earlier
    FROM crawl_runs WHERE kept = 'records' AND finished_at IS NOT NULL
    QUALIFY earlier IS NOT NULL
),
states AS (
    SELECT * FROM game_records WHERE source_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, source_key {_ORDER_BY_LATEST}) = 1
)
SELECT later AS crawl_id, source_key, earlier AS previous_crawl_id,
       CASE WHEN older.record_id IS NULL THEN 'added' WHEN newer.record_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN list_sort(list_distinct([{_CHANGED_FIELDS}])) ELSE [] END
           AS changed_fields
FROM (SELECT * FROM steps JOIN states ON crawl_id = earlier) older
FULL JOIN (SELECT * FROM steps JOIN states ON crawl_id = later) newer USING (later, earlier, source_key)
WHERE change <> 'changed' OR len(changed_fields) > 0"""

TITLE_IDENTITY = """
WITH RECURSIVE ties AS (
    SELECT record_id AS a, min(record_id) OVER (PARTITION BY source_key) AS b
    FROM game_records WHERE source_key IS NOT NULL
    UNION SELECT record_id, min(record_id) OVER (PARTITION BY name, developer)
    FROM game_records WHERE name <> '' AND developer <> ''
),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached AS (
    SELECT record_id, record_id AS origin FROM game_records
    UNION SELECT b, origin FROM reached JOIN links ON a = record_id WHERE origin < b
)
SELECT record_id, title_id, count(*) OVER (PARTITION BY title_id) AS n_records,
       count(DISTINCT source_key) OVER (PARTITION BY title_id) AS n_addresses
FROM (SELECT record_id, min(origin) AS title_id FROM reached GROUP BY record_id)
JOIN game_records USING (record_id)"""
