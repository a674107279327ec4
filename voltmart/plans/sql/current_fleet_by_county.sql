WITH c AS (SELECT DISTINCT ON (change_id) * FROM registration_changes),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY effective_at DESC, change_id DESC) AS rn FROM c
  ) WHERE rn = 1
),
base AS (
  SELECT DISTINCT dol_vehicle_id, vin, county, city, state, postal_code, model_year, make, model, ev_type,
         cafv_eligibility, electric_range, base_msrp, legislative_district, electric_utility
  FROM ev_registrations
),
cur AS (
  SELECT dol_vehicle_id, county, state, ev_type FROM base WHERE dol_vehicle_id NOT IN (SELECT dol_vehicle_id FROM last)
  UNION ALL
  SELECT dol_vehicle_id, county, state, ev_type FROM last WHERE change_kind <> 'retire'
)
SELECT county, state,
       CAST(count(DISTINCT dol_vehicle_id) AS BIGINT) AS Vehicles,
       CAST(count(*) AS BIGINT) AS Rows,
       CAST(count(DISTINCT dol_vehicle_id) FILTER (WHERE coalesce(contains(lower(ev_type), 'battery'), false)) AS BIGINT) AS BEVVehicles
FROM cur
GROUP BY county, state
