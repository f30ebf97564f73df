-- uses: tool_placements, meeting_pages
SELECT row_number() OVER (ORDER BY placement_id, page, place) - 1 AS id, placement_id,
       item ->> 'meetingId' AS meeting_id, item ->> 'hostId' AS host_id,
       CASE WHEN (item ->> 'startTime') SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
            THEN try_strptime(item ->> 'startTime', '%Y-%m-%d %H:%M:%S') END AS start_time,
       (item ->> 'status')::INT AS status
FROM (SELECT placement_id, page, unnest(items) AS item, generate_subscripts(items, 1) AS place
      FROM tool_placements JOIN meeting_pages ON request_key = course_id::VARCHAR
      WHERE upper(label) = 'ZOOM' AND expected)
