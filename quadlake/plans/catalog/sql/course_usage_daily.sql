-- uses: usage_records
SELECT DISTINCT * FROM usage_records WHERE course_id IS NOT NULL
