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
)
SELECT b.*, CAST(NULL AS BIGINT) AS last_change_id, CAST(NULL AS TIMESTAMPTZ) AS last_effective_at
FROM base b WHERE b.dol_vehicle_id NOT IN (SELECT dol_vehicle_id FROM last)
UNION ALL
SELECT dol_vehicle_id, vin, county, city, state, postal_code, model_year, make, model, ev_type,
       cafv_eligibility, electric_range, base_msrp, legislative_district, electric_utility,
       change_id AS last_change_id, effective_at AS last_effective_at
FROM last WHERE change_kind <> 'retire'
