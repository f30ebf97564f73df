-- uses: published_backfill, written_terms, written_accounts
SELECT c.*, p.published_at, t.name AS term_name, a.name AS account_name
FROM course_listing c
JOIN published_backfill p USING (course_id)
JOIN written_terms t USING (term_id)
JOIN written_accounts a USING (account_id)
WHERE length(c.name) <= 256 AND coalesce(length(c.sis_id), 0) <= 256
  AND length(c.workflow_state) <= 25
