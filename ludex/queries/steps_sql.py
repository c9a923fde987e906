"""DuckDB SQL equivalents of the ``steps`` queries that do not require HTML parsing."""

from ludex.queries.catalog_sql import RECORDS_TO_TABLES
from ludex.queries.cleaning_sql import CLEANED, CPU_TIER, price
from ludex.queries.crawl_sql import ROUTE_REJECTS
from ludex.queries.links_sql import LINKS
from ludex.queries.pages_sql import ROUTE_PAGES
from ludex.schemas import CATALOG_VALUE_COLUMNS


def _select_from_cleaned(columns: str, condition: str = "true") -> str:
    return f"WITH {CLEANED} SELECT record_id, {columns} FROM cleaned WHERE {condition}"


def _select_raw_and_cleaned(field: str, cleaned_expr: str) -> str:
    return f"WITH {CLEANED} SELECT record_id, raw.{field}, {cleaned_expr} FROM game_records raw JOIN cleaned USING (record_id)"


def _select_from_catalog(columns: str) -> str:
    return f"SELECT {columns} FROM ({RECORDS_TO_TABLES})"


SCAN_PAGES = f"SELECT page_id, url, html, kind FROM store_pages JOIN ({ROUTE_PAGES}) USING (page_id)"
SCAN_COLLECTION = "SELECT * FROM game_records"
SINK_COLLECTION = "SELECT * FROM game_records"
FAN_OUT = """
SELECT unnest(['jsonl', 'csv', 'collection', 'csv_feed', 'json_feed']) AS output, count(*) AS n_records
FROM game_records"""

RESOLVE_URL = f"WITH {LINKS} SELECT row_id, page_url, href, link FROM links"
PARSE_PRICE = f"SELECT DISTINCT row_id, final_price_text, {price('final_price_text')} AS price FROM listing_rows"
FREE_PRICE_TO_ZERO = f"SELECT * REPLACE (if(final_price_text = 'Free', 0, price) AS price) FROM ({PARSE_PRICE})"

FILL_ORIGINAL_PRICE = """
SELECT record_id, final_price_number_discount,
       coalesce(final_price_number_original, final_price_number_discount) AS final_price_number_original
FROM game_records"""
DEFAULT_REVIEW = "SELECT record_id, coalesce(review_summary, 'Mix') AS review_summary FROM game_records"
FILTER_COMPLETE = f"""
SELECT record_id, verdicts.review_summary, minimum_cpu, minimum_rom, minimum_ram
FROM game_records JOIN ({ROUTE_REJECTS}) verdicts USING (record_id)
WHERE accepted OR reason = 'no_price'"""
FILTER_HAS_PRICE = """
SELECT record_id, final_price_number_discount, final_price_number_original FROM game_records
WHERE final_price_number_discount IS NOT NULL OR final_price_number_original IS NOT NULL"""

STRIP_SPECIAL_CHARS = _select_from_cleaned("name, developer, publisher, description")
CLEAN_CPU_TEXT = f"SELECT record_id, minimum_cpu, cpu_text FROM game_records JOIN ({CPU_TIER}) USING (record_id)"
REVIEW_BUCKET = _select_raw_and_cleaned(
    "review_summary", "cleaned.review_summary AS bucket"
)
PARSE_RELEASE_DATE = _select_raw_and_cleaned("release_date", "released_on")
FORMAT_RELEASE_DATE = _select_raw_and_cleaned(
    "release_date", "cleaned.release_date AS catalog_date"
)
PARSE_SIZE_GB = _select_from_cleaned("minimum_ram_gb, minimum_rom_gb")
DROP_RAW_SIZES = _select_from_cleaned(", ".join(CATALOG_VALUE_COLUMNS))
FILTER_NON_BLANK = _select_from_cleaned("developer", "has_developer")
FILTER_STORAGE_BOUND = _select_from_cleaned("minimum_rom_gb", "minimum_rom_gb <= 500")
FILTER_RAM_BOUND = _select_from_cleaned("minimum_ram_gb", "minimum_ram_gb <= 16")

GAME_KEY = _select_from_catalog("record_id, name, game_id")
PUBLISHER_KEY = _select_from_catalog("record_id, publisher, publisher_id")
TABLE_GAMES = _select_from_catalog("game_id, name, game_tag, release_date, description")
TABLE_GAME_COMPANIES = _select_from_catalog(
    "game_id, publisher_id, developer, publisher"
)
TABLE_GAME_DETAILS = _select_from_catalog(
    "game_id, final_price_number_discount, final_price_number_original, review_summary"
)
TABLE_SYSTEM_REQUIREMENTS = _select_from_catalog(
    "game_id, cleaned_cpu, minimum_ram_gb, minimum_rom_gb"
)
