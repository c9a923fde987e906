"""DuckDB reference queries used in tests, covering those in ``ludex.llm.queries`` that SQL can express."""

WEB_ARCHIVE = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM originals
"""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_inner_product(asked.vector, offered.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""
