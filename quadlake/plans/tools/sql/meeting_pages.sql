-- The meeting pages of the courses whose first page tells how many to expect.
-- uses: counted_pages
WITH results AS (
    SELECT request_key, page, body -> '$.result.list[*]' AS items,
           (body ->> '$.result.total')::BIGINT AS total,
           (body ->> '$.result.pageSize')::BIGINT AS page_size
    FROM counted_pages
    WHERE source = 'meetings' AND json_type(body, '$.result') = 'OBJECT'
)
SELECT request_key, p.page, p.items, one.total,
       ceil(one.total / one.page_size)::BIGINT AS expected_pages,
       p.page BETWEEN 1 AND expected_pages AS expected
FROM results p JOIN results one USING (request_key)
WHERE one.page = 1 AND one.total >= 0 AND one.page_size > 0
