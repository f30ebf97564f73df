-- The enrollment pages that hold a course.
-- uses: counted_pages
SELECT request_key, page, requested_at,
       coalesce(json_array_length(body, '$.data.course.enrollmentsConnection.nodes'), 0) AS nodes,
       body ->> '$.data.course.enrollmentsConnection.nodes[*]._id' AS ids,
       body ->> '$.data.course.enrollmentsConnection.pageInfo.endCursor' AS end_cursor,
       (body ->> '$.data.course.enrollmentsConnection.pageInfo.hasNextPage')::BOOLEAN AS has_next
FROM counted_pages
WHERE source = 'enrollments' AND json_type(body, '$.data.course') = 'OBJECT'
