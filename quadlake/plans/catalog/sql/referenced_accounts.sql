-- uses: fetched_accounts, course_listing
SELECT account_id, name, sis_id
FROM fetched_accounts
WHERE account_id IN (SELECT account_id FROM course_listing)
