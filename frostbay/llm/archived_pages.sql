WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), firsts AS (
    SELECT *,
        if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS first_id
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM firsts
