-- What each page's archive record must say. Five hexadecimal digits of a digest make four of base 32.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex, min(page_id) OVER (PARTITION BY payload) AS first
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ((('0x' || substr(hex, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)]
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first, 'response', 'revisit') AS record_type,
    nullif(first, page_id) AS refers_to
FROM payloads
