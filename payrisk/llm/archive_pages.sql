WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        row_number() OVER alike AS copy,
        first_value(page_id) OVER alike AS first_page
    FROM pages
    WINDOW alike AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, start, 5))::INT + 1]
            FOR start IN range(1, 160, 5)
        ],
        ''
    ) AS payload_digest,
    if(copy = 1, 'response', 'revisit') AS record_type,
    if(copy = 1, NULL, first_page) AS refers_to
FROM payloads
