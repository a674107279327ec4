WITH c AS (SELECT DISTINCT ON (change_id) * FROM registration_changes)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
       CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(effective_at) > 86400000000) AS BIGINT) AS late_changes,
       CAST(max((epoch_us(received_at) - epoch_us(effective_at)) // 1000000) AS BIGINT) AS max_lag_seconds
FROM c
GROUP BY 1
