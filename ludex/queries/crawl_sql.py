"""DuckDB SQL equivalents of the ``crawl`` queries that need no HTML parsing."""

ROUTE_REJECTS = """
SELECT record_id, reason IS NULL AS accepted, reason, coalesce(review_summary, 'Mix') AS review_summary,
       coalesce(final_price_number_original, final_price_number_discount) AS final_price_number_original
FROM (SELECT *, CASE WHEN review_summary = '' THEN 'no_review'
                     WHEN coalesce(minimum_cpu, '') = '' THEN 'no_cpu'
                     WHEN coalesce(minimum_rom, '') = '' THEN 'no_storage'
                     WHEN coalesce(minimum_ram, '') = '' THEN 'no_ram'
                     WHEN final_price_number_original IS NULL
                          AND final_price_number_discount IS NULL THEN 'no_price' END AS reason
      FROM game_records)"""
