"""DuckDB SQL equivalents of the ``cleaning`` queries."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def price(column: str, decimal_separator: str = ",") -> str:
    """Build a SQL expression that extracts the numeric amount from a price string."""
    return f"try_cast(replace(regexp_replace({column}, '[^0-9{decimal_separator}]', '', 'g'), ',', '.') AS DOUBLE)"


def _currency_sql(column: str) -> str:
    return f"CASE regexp_extract({column}, '[₫€$]') WHEN '₫' THEN 'VND' WHEN '€' THEN 'EUR' WHEN '$' THEN 'USD' END"


def _local_price_sql(column: str) -> str:
    return f"""CASE WHEN {column} = 'Free' THEN 0 WHEN {_currency_sql(column)} = 'USD' THEN {price(column, ".")}
                    ELSE {price(column)} END"""


def _strip_pattern_sql(pattern: str) -> str:
    fields = ("name", "developer", "publisher", "description")
    return ", ".join(
        f"regexp_replace({field}, '{pattern}', '', 'g') AS {field}" for field in fields
    )


def _size_gb_sql(column: str) -> str:
    regexp_args = (
        f"{column}, '(?i)([0-9]+(?:[.,][0-9]+)?)[{_WHITESPACE_CHARS}]*([MGT])B'"
    )
    return f"""try_cast(replace(regexp_extract({regexp_args}, 1), ',', '.') AS DOUBLE)
               * pow(1024, instr('MGT', upper(regexp_extract({regexp_args}, 2))) - 2)"""


_ASCII_TEXTS = _strip_pattern_sql(r"[^A-Za-z0-9 \t-\r]")
_UNICODE_TEXTS = _strip_pattern_sql(rf"[^\p{{L}}\p{{M}}\p{{Nd}}{_WHITESPACE_CHARS}]")

PARSE_PRICES = f"""
SELECT DISTINCT row_id, {price("final_price_text")} AS final_price_number_discount,
       coalesce({price("original_price_text")}, final_price_number_discount) AS final_price_number_original
FROM listing_rows"""

PARSE_PRICES_BY_CURRENCY = f"""
SELECT DISTINCT row_id,
       coalesce({_currency_sql("final_price_text")}, {_currency_sql("original_price_text")}) AS currency,
       {_local_price_sql("final_price_text")} AS final_price,
       coalesce({_local_price_sql("original_price_text")}, final_price) AS original_price
FROM listing_rows"""

CPU_TIER = r"""
SELECT record_id,
       trim(regexp_replace(coalesce(minimum_cpu, ''),
            '\([^)\n\r\x{85}\x{2028}\x{2029}]*\)|or better|or over|or|,|/|\\', '', 'g'), ' ') AS cpu_text,
       'Intel Core ' || coalesce(list_min(regexp_extract_all(lower(cpu_text), 'i[3579]')), 'i5') AS cleaned_cpu
FROM game_records"""

FORMAT_RELEASE_DATES = """
SELECT record_id, released_on, strftime(released_on, '%d/%m/%Y') AS release_date
FROM (SELECT record_id,
             CASE WHEN regexp_full_match(release_date, '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}')
                       AND release_date NOT LIKE '% 0000'
                  THEN try_strptime(release_date, '%d %b, %Y')::DATE END AS released_on
      FROM game_records)"""

# CTEs with each record's cleaned values and rule results; ``kept`` contains the records that pass every rule.
CLEANED = f"""
cleaned_values AS (
    SELECT record_id, crawl_id, scraped_at, source_key, {_ASCII_TEXTS}, game_tag,
           dates.release_date, dates.released_on, final_price_number_discount, final_price_number_original,
           CASE WHEN regexp_full_match(review_summary, 'Mix|[1-9] user reviews') THEN 'Mixed'
                ELSE review_summary END AS review_summary,
           cleaned_cpu,
           try_cast(regexp_extract(minimum_ram, '[0-9]+') AS FLOAT) AS minimum_ram_gb,
           try_cast(regexp_extract(minimum_rom, '[0-9]+') AS FLOAT) AS minimum_rom_gb
    FROM game_records
    JOIN ({CPU_TIER}) tiers USING (record_id)
    JOIN ({FORMAT_RELEASE_DATES}) dates USING (record_id)
),
cleaned AS (SELECT *, trim(coalesce(developer, ''), ' ') <> '' AS has_developer FROM cleaned_values),
kept AS (SELECT * FROM cleaned WHERE has_developer AND minimum_ram_gb <= 16 AND minimum_rom_gb <= 500)"""

SHORT_KEYS = f"""
WITH {CLEANED}
SELECT record_id, right(left(name, 2) || number, 10) AS game_id,
       right(left(publisher, 2) || number, 10) AS publisher_id
FROM (SELECT *, row_number() OVER (ORDER BY record_id) - 1 AS number FROM cleaned WHERE has_developer)
WHERE record_id IN (SELECT record_id FROM kept)"""

CLEAN_TEXT_UNICODE = rf"""
SELECT * FROM (
    SELECT record_id, {_UNICODE_TEXTS}, NOT regexp_matches(raw.developer, '[A-Za-z0-9\t-\r]') AS rescued
    FROM game_records raw)
WHERE regexp_matches(developer, '[^{_WHITESPACE_CHARS}]')"""

PARSE_RELEASE_PERIODS = f"""
WITH texts AS (
    SELECT record_id, regexp_replace(release_date, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS text FROM game_records
),
forms AS (
    SELECT *, CASE WHEN NOT regexp_matches(text, '(^| )[1-9][0-9]{{3}}$') THEN NULL
                   WHEN regexp_full_match(text, '([0-9][0-9]? [A-Za-z]+|[A-Za-z]+ [0-9][0-9]?),? ....') THEN 'day'
                   WHEN regexp_full_match(text, '[A-Za-z]+ ....') THEN 'month'
                   WHEN regexp_full_match(text, '[Qq][1-4] ....') THEN 'quarter'
                   WHEN length(text) = 4 THEN 'year' END AS form
    FROM texts
)
SELECT record_id,
       (CASE form
           WHEN 'day' THEN try_strptime(replace(text, ',', ''), ['%d %b %Y', '%d %B %Y', '%b %d %Y', '%B %d %Y'])
           WHEN 'month' THEN try_strptime(text, ['%b %Y', '%B %Y'])
           WHEN 'quarter' THEN make_date(try_cast(right(text, 4) AS INT), try_cast(text[2] AS INT) * 3 - 2, 1)
           WHEN 'year' THEN make_date(try_cast(text AS INT), 1, 1) END)::DATE AS released_on,
       CASE WHEN released_on IS NULL THEN 'unknown' ELSE form END AS grain
FROM forms"""

PARSE_SIZES_WITH_UNITS = f"""
SELECT record_id, {_size_gb_sql("minimum_ram")} AS ram_gb, {_size_gb_sql("minimum_rom")} AS rom_gb,
       coalesce(ram_gb <= 16 AND rom_gb <= 500, false) AS within_bounds
FROM game_records"""
