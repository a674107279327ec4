WITH c AS (SELECT DISTINCT ON (change_id) * FROM registration_changes),
seq AS (
  SELECT *,
         lag(change_kind) OVER v AS prev_kind,
         lag(city) OVER v AS prev_city, lag(county) OVER v AS prev_county,
         lag(state) OVER v AS prev_state, lag(postal_code) OVER v AS prev_postal
  FROM c
  WINDOW v AS (PARTITION BY dol_vehicle_id ORDER BY effective_at, change_id)
),
marked AS (
  SELECT *,
         change_kind IN ('new', 'update') AND (
           prev_kind IS NULL OR prev_kind = 'retire'
           OR city IS DISTINCT FROM prev_city OR county IS DISTINCT FROM prev_county
           OR state IS DISTINCT FROM prev_state OR postal_code IS DISTINCT FROM prev_postal) AS opens
  FROM seq
),
bounds AS (
  SELECT *, lead(effective_at) OVER (PARTITION BY dol_vehicle_id ORDER BY effective_at, change_id) AS valid_to
  FROM marked WHERE opens OR change_kind = 'retire'
)
SELECT dol_vehicle_id, city, county, state, postal_code, effective_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM bounds
WHERE opens AND (valid_to IS NULL OR valid_to > effective_at)
