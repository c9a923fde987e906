"""DuckDB SQL equivalents of the ``quality`` queries that need no HTML or dump parsing."""

from ludex.queries.cleaning_sql import CLEANED
from ludex.schemas import PRICE_FIELDS, RECORD_FIELDS

CLEANING_FUNNEL = f"""
WITH {CLEANED},
staged AS (SELECT *, has_developer AND minimum_rom_gb <= 500 AS storage_passed FROM cleaned)
SELECT crawl_id, count(*) AS n_records,
       count(*) FILTER (NOT has_developer) AS n_no_developer,
       count(*) FILTER (has_developer AND minimum_rom_gb IS NULL) AS n_no_storage,
       count(*) FILTER (has_developer AND minimum_rom_gb > 500) AS n_storage_over,
       count(*) FILTER (storage_passed AND minimum_ram_gb IS NULL) AS n_no_ram,
       count(*) FILTER (storage_passed AND minimum_ram_gb > 16) AS n_ram_over,
       count(*) FILTER (storage_passed AND minimum_ram_gb <= 16) AS n_kept,
       count(*) FILTER (storage_passed AND minimum_ram_gb <= 16 AND released_on IS NULL) AS n_kept_undated
FROM staged
GROUP BY crawl_id"""


def _profile_field_sql(field: str) -> str:
    length_sql = "NULL" if field in PRICE_FIELDS else f"length({field})"
    return f"""
    SELECT crawl_id, '{field}' AS field, count(*) AS n_rows, count(*) - count({field}) AS n_null,
           count(*) FILTER ({length_sql} = 0) AS n_empty, count(DISTINCT {field}) AS n_distinct,
           max({length_sql})::INTEGER AS max_length
    FROM game_records GROUP BY crawl_id"""


PROFILE_RECORD_FIELDS = " UNION ALL ".join(map(_profile_field_sql, RECORD_FIELDS))
