WITH v AS (
  SELECT dol_vehicle_id, count(*) AS copies
  FROM ev_registrations
  GROUP BY vin, county, city, state, postal_code, model_year, make, model, ev_type, cafv_eligibility, electric_range, base_msrp, legislative_district, dol_vehicle_id, vehicle_location, electric_utility, census_tract
)
SELECT dol_vehicle_id, CAST(sum(copies) AS BIGINT) AS Rows, CAST(count(*) AS BIGINT) AS DistinctVersions,
       CAST(sum(copies) - count(*) AS BIGINT) AS ExactRepeats
FROM v GROUP BY dol_vehicle_id HAVING sum(copies) > 1
