-- uses: section_enrich
SELECT * FROM section_enrich WHERE length(name) <= 200 AND coalesce(length(sis_id), 0) <= 256
