-- uses: media_started_hourly, course_listing
SELECT *, starts / sum(starts) OVER (PARTITION BY term_id) AS start_share
FROM (SELECT term_id, isodow(event_hour_utc[:10]::DATE)::INT AS weekday,
             event_hour_utc[12:]::INT AS hour_of_day,
             sum(in_hour)::BIGINT AS starts, max(in_hour)::BIGINT AS peak_starts
      FROM (SELECT term_id, event_hour_utc, sum(event_count) AS in_hour
            FROM media_started_hourly JOIN course_listing USING (course_id)
            WHERE term_id IS NOT NULL
            GROUP BY ALL)
      GROUP BY ALL)
