-- uses: term_parse
SELECT *
FROM term_parse
WHERE length(name) <= 100 AND sis_id IS NOT NULL AND start_at IS NOT NULL AND end_at IS NOT NULL
