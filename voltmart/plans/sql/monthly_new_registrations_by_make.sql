WITH c AS (SELECT DISTINCT ON (change_id) * FROM registration_changes)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', effective_at) AS DATE)) AS DATE) AS Month,
       trim(make, ' ') AS Make,
       CAST(count(*) AS BIGINT) AS NewRegistrations,
       avg(CASE WHEN coalesce(contains(lower(ev_type), 'battery'), false) THEN 1.0 ELSE 0.0 END) AS BEVShare
FROM c
WHERE change_kind = 'new'
GROUP BY 1, 2
