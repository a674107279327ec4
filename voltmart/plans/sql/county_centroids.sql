WITH kept AS (
  SELECT trim(nullif(county, ''), ' ') AS County, trim(nullif(state, ''), ' ') AS State, vehicle_location
  FROM ev_registrations
  WHERE model_year BETWEEN 2000 AND 2023
    AND nullif(make, '') IS NOT NULL AND trim(make, ' ') <> ''
    AND nullif(model, '') IS NOT NULL AND trim(model, ' ') <> ''
    AND nullif(county, '') IS NOT NULL AND trim(county, ' ') <> ''
    AND nullif(city, '') IS NOT NULL AND trim(city, ' ') <> ''
    AND nullif(state, '') IS NOT NULL
    AND (contains(lower(nullif(ev_type, '')), 'battery') OR contains(lower(nullif(ev_type, '')), 'plug-in'))
),
pts AS (
  SELECT County, State,
         CASE WHEN regexp_full_match(vehicle_location, 'POINT \(([-+]?(?:\d+\.?\d*|\.\d+)) ([-+]?(?:\d+\.?\d*|\.\d+))\)')
              THEN CAST(regexp_extract(vehicle_location, '^POINT \(([^ ]+) ', 1) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(vehicle_location, 'POINT \(([-+]?(?:\d+\.?\d*|\.\d+)) ([-+]?(?:\d+\.?\d*|\.\d+))\)')
              THEN CAST(regexp_extract(vehicle_location, ' ([^ ]+)\)$', 1) AS DOUBLE) END AS lat
  FROM kept
)
SELECT County, State, CAST(count(lon) AS BIGINT) AS Points, CAST(count(*) - count(lon) AS BIGINT) AS RowsWithoutPoint,
       avg(lon) AS MeanLongitude, avg(lat) AS MeanLatitude
FROM pts GROUP BY County, State
