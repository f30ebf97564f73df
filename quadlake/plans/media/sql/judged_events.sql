-- Every event with the first test that it fails on the way to being a start; null if none.
SELECT *,
       CASE WHEN course_text SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(course_text AS BIGINT) END
           AS course_id,
       event_time > '2020-03-01' AND event_time < '2020-04-30' AS in_period,
       CASE WHEN (ed_app IN ('https://video.campus.example/app',
                             'https://player.mediahost.example/app')) IS NOT TRUE THEN 'other_app'
            WHEN (type = 'MediaEvent' AND action = 'Started') IS NOT TRUE THEN 'other_action'
            WHEN parsed IS NULL THEN 'bad_json'
            WHEN course_text IS NULL THEN 'no_course'
            WHEN course_id IS NULL THEN 'bad_course' END AS fault
FROM (SELECT *, parsed ->> '$.object.extensions."kaf:course_id"' AS course_text,
             parsed ->> '$.actor.id' AS viewer
      FROM (SELECT *, CASE WHEN json_valid(event) THEN event END AS parsed FROM media_events))
