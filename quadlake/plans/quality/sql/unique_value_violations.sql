-- uses: term_parse, referenced_accounts
SELECT *, count(*) OVER same AS sharing_rows, min(row_id) OVER same AS first_row_id
FROM (SELECT 'term' AS table_name, 'name' AS column_name, term_id AS row_id, name AS value
      FROM term_parse
      UNION ALL SELECT 'account', 'name', account_id, name FROM referenced_accounts
      UNION ALL SELECT 'account', 'sis_id', account_id, sis_id FROM referenced_accounts)
WHERE value IS NOT NULL
WINDOW same AS (PARTITION BY table_name, column_name, value)
QUALIFY sharing_rows > 1
