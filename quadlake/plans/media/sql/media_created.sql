SELECT media_id, make_timestamp(created_epoch * 1000000) AS created_at, name, duration,
       count(*) OVER (PARTITION BY media_id) AS deliveries
FROM media_entries
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY delivery_id) = 1
