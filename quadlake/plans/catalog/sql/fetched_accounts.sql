-- The latest object of each account.
-- uses: counted_pages
SELECT (body ->> 'id')::BIGINT AS account_id, body ->> 'name' AS name,
       body ->> 'sis_account_id' AS sis_id, (body ->> 'parent_account_id')::BIGINT AS parent_id
FROM counted_pages
WHERE source = 'accounts' AND (body ->> 'id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY response_id DESC) = 1
