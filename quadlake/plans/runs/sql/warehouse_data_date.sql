SELECT min(stated) AS data_updated_at, count(*) AS key_rows,
       count(*) - count(stated) AS unreadable_rows
FROM (SELECT CASE WHEN value SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}[+-]\d\d[0-5]\d'
                       AND value[-4:] <= '1800'
                  THEN try_strptime(value[:-6], '%Y-%m-%d %H:%M:%S.%f')
                       - to_minutes((value[-5] || '1')::INT
                                    * (value[-4:-3]::INT * 60 + value[-2:]::INT)) END AS stated
      FROM warehouse_metadata
      WHERE key = 'canvasdatadate')
