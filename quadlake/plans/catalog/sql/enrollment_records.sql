-- The nodes of the enrollment pages that count.
-- uses: enrollment_versions, counted_pages
SELECT *
FROM enrollment_versions
WHERE response_id IN (SELECT response_id FROM counted_pages)
