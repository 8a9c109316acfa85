"""DuckDB reference SQL for the expected result of the archive round trip."""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    responses AS (
        SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id)
                      AS response_id
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(response_id = page_id, 'response', 'revisit') AS record_type,
           nullif(response_id, page_id) AS refers_to
    FROM responses"""
