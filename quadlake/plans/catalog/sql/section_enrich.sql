-- uses: enrollment_records
SELECT section_id, last(section_name ORDER BY response_id, place) AS name,
       (SELECT max(sis_source_id) FROM section_dim d WHERE d.section_id = r.section_id) AS sis_id
FROM enrollment_records r
WHERE section_id IS NOT NULL
GROUP BY section_id
