-- uses: course_listing, course_usage_daily
WITH by_week AS (
    SELECT account_id, date_trunc('week', usage_date)::DATE AS week_start,
           count(DISTINCT course_id) FILTER (views > 0) AS active_courses,
           coalesce(sum(views), 0)::BIGINT AS views,
           coalesce(sum(participations), 0)::BIGINT AS participations
    FROM course_usage_daily JOIN course_listing USING (course_id)
    WHERE usage_date IS NOT NULL AND workflow_state = 'available' AND account_id IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, (w.views - earlier.views) / nullif(earlier.views, 0) AS views_change
FROM by_week w
LEFT JOIN by_week earlier
    ON earlier.account_id = w.account_id AND earlier.week_start = w.week_start - 7
