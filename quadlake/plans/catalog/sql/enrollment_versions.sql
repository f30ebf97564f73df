-- Every node of every usable enrollment response.
-- uses: attempts
SELECT response_id, place, ids[1] AS enrollment_id, ids[2] AS user_id, ids[3] AS course_id,
       ids[4] AS section_id, node ->> 'type' AS role_type, node ->> 'state' AS workflow_state,
       node ->> '$.section.name' AS section_name
FROM (SELECT *, [CASE WHEN id SIMILAR TO '[0-9]{1,18}' THEN id::BIGINT END
                 FOR id IN node ->> ['$._id', '$.user._id', '$.course._id', '$.section._id']] AS ids
      FROM (SELECT response_id, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place
            FROM (SELECT *, body -> '$.data.course.enrollmentsConnection.nodes[*]' AS nodes
                  FROM attempts
                  WHERE source = 'enrollments' AND usable)))
