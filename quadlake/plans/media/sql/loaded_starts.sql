-- The starts that each of three high-water loads counts.
-- uses: video_starts
WITH after_first AS (
    SELECT 1 AS run, * FROM video_starts
    WHERE stored_at <= '2020-03-20 06:00:00' AND event_time < '2020-03-20'
      AND event_time > '2020-03-01'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT 2, * FROM video_starts
    WHERE stored_at <= '2020-04-10 06:00:00' AND event_time < '2020-04-10'
      AND event_time > (SELECT coalesce(max(event_time), '2020-03-01') FROM after_first)
)
SELECT * FROM after_second
UNION ALL
SELECT 3, * FROM video_starts
WHERE stored_at <= '2020-04-30 06:00:00' AND event_time < '2020-04-30'
  AND event_time > (SELECT coalesce(max(event_time), '2020-03-01') FROM after_second)
