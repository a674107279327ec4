WITH c AS (SELECT DISTINCT ON (change_id) * FROM registration_changes),
w AS (
  SELECT make_timestamp((epoch_us(effective_at) // 3600000000) * 3600000000) AS window_start,
         change_kind,
         epoch_us(received_at) <= ((epoch_us(effective_at) // 3600000000) + 25) * 3600000000 AS on_time
  FROM c
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, change_kind,
       CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS on_time_changes,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_changes
FROM w
GROUP BY 1, 2, 3
