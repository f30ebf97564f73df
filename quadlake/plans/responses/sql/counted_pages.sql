-- The earliest usable response to each page.
-- uses: attempts
SELECT *
FROM attempts
WHERE usable
QUALIFY row_number() OVER (PARTITION BY source, request_key, page ORDER BY response_id) = 1
