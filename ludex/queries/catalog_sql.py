"""DuckDB SQL reference implementations of the ``catalog`` queries."""

from ludex.queries.cleaning_sql import (
    CLEAN_TEXT_UNICODE,
    CLEANED,
    PARSE_RELEASE_PERIODS,
    PARSE_SIZES_WITH_UNITS,
    SHORT_KEYS,
)

_VALUE_COLUMNS = """name, game_tag, release_date, description, developer, publisher, final_price_number_discount,
       final_price_number_original, review_summary, cleaned_cpu, minimum_ram_gb, minimum_rom_gb"""

RECORDS_TO_TABLES = f"""
WITH {CLEANED}
SELECT record_id, concat(left(name, 2), left(sha256(record_id), 32)) AS game_id,
       concat(left(publisher, 2), left(sha256(record_id), 32)) AS publisher_id, {_VALUE_COLUMNS}
FROM kept"""

RECORDS_TO_DATABASE = f"SELECT * EXCLUDE (record_id) FROM ({RECORDS_TO_TABLES})"

CORRECTED_CATALOG = f"""
WITH {CLEANED}
SELECT record_id, texts.name, game_tag, strftime(periods.released_on, '%d/%m/%Y') AS release_date,
       texts.description, texts.developer, texts.publisher, final_price_number_discount,
       final_price_number_original, review_summary, cleaned_cpu,
       ram_gb::FLOAT AS minimum_ram_gb, rom_gb::FLOAT AS minimum_rom_gb,
       record_id NOT IN (SELECT record_id FROM kept) AS gained
FROM cleaned
JOIN ({CLEAN_TEXT_UNICODE}) texts USING (record_id)
JOIN ({PARSE_RELEASE_PERIODS}) periods USING (record_id)
JOIN ({PARSE_SIZES_WITH_UNITS}) sizes USING (record_id)
WHERE within_bounds"""

UPSERT_CATALOG = f"""
WITH {CLEANED}
SELECT source_key, 'g-' || left(sha256(source_key), 32) AS game_id,
       'p-' || left(sha256(source_key), 32) AS publisher_id, record_id,
       min(scraped_at) OVER (PARTITION BY source_key) AS first_seen_at, scraped_at AS last_seen_at, {_VALUE_COLUMNS}
FROM kept
WHERE source_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY scraped_at DESC, record_id DESC) = 1"""

_CHILD_KEYS = """
    SELECT 'loaded_game_companies' AS table_name, game_id FROM loaded_game_companies
    UNION ALL SELECT 'loaded_game_details', game_id FROM loaded_game_details
    UNION ALL SELECT 'loaded_system_requirements', game_id FROM loaded_system_requirements"""

APPEND_TO_LOADED_TABLES = f"""
SELECT record_id, game_id, publisher_id,
       CASE WHEN game_id IS NULL OR publisher_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY game_id) > 1
                 OR count(*) OVER (PARTITION BY publisher_id) > 1 THEN 'repeated'
            WHEN game_id IN (SELECT game_id FROM loaded_games UNION SELECT game_id FROM ({_CHILD_KEYS}))
                 OR publisher_id IN (SELECT publisher_id FROM loaded_game_companies) THEN 'taken'
            ELSE 'appended' END AS outcome
FROM ({SHORT_KEYS})"""

REPAIR_LOADED_TABLES = f"""
WITH companies AS (SELECT DISTINCT * FROM loaded_game_companies)
SELECT game_id, publisher_id, {_VALUE_COLUMNS}
FROM (SELECT DISTINCT * FROM loaded_games)
JOIN companies USING (game_id)
JOIN (SELECT DISTINCT * FROM loaded_game_details) USING (game_id)
JOIN (SELECT DISTINCT * FROM loaded_system_requirements) USING (game_id)
QUALIFY count(*) OVER (PARTITION BY game_id) = 1
    AND publisher_id IN (SELECT publisher_id FROM companies GROUP BY publisher_id HAVING count(*) = 1)"""

CHECK_PRIMARY_KEYS = """
SELECT table_name, key_value, count(*) AS n_rows
FROM (SELECT 'loaded_games' AS table_name, game_id AS key_value FROM loaded_games
      UNION ALL SELECT 'loaded_game_companies', publisher_id FROM loaded_game_companies)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEYS = f"""
SELECT table_name, game_id, count(*) AS n_rows
FROM ({_CHILD_KEYS}) ANTI JOIN loaded_games USING (game_id)
WHERE game_id IS NOT NULL
GROUP BY table_name, game_id"""
