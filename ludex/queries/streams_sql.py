"""DuckDB SQL equivalents of the ``streams`` queries whose final results are deterministic."""

from ludex.queries.catalog_sql import UPSERT_CATALOG

STREAM_CATALOG_UPSERT = f"SELECT * EXCLUDE (first_seen_at) FROM ({UPSERT_CATALOG})"

STREAM_FETCH_HEALTH = """
SELECT crawl_id, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS n_pages,
       count(*) FILTER (status BETWEEN 200 AND 299) AS n_ok,
       count(*) FILTER (status BETWEEN 300 AND 399) AS n_redirected,
       count(*) FILTER (status = 429) AS n_throttled,
       n_pages - n_ok - n_redirected - n_throttled AS n_failed,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM store_pages
GROUP BY crawl_id, window_start"""

STREAM_PRICE_DROPS = """
WITH fresh AS (
    SELECT record_id, source_key, scraped_at, final_price_number_discount AS new_price
    FROM game_records this
    WHERE source_key IS NOT NULL AND final_price_number_discount IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM game_records other
        WHERE other.source_key = this.source_key AND other.final_price_number_discount IS NOT NULL
          AND other.record_id < this.record_id AND other.scraped_at >= this.scraped_at)
)
SELECT record_id, source_key, scraped_at, last(new_price) OVER earlier AS old_price, new_price,
       new_price < min(new_price) OVER earlier AS all_time_low
FROM fresh
WINDOW earlier AS (PARTITION BY source_key ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY new_price < old_price"""
