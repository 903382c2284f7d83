-- Each page's payload, and the first page with the same one if it has 100 bytes or more.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), matched AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER equal, page_id), NULL) AS refers_to
    FROM payloads WINDOW equal AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM matched
