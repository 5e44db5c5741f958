-- Summary partitions after the refresh, marking years of the new summary.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
)
SELECT 'model_year=' || CAST(y AS VARCHAR) AS partition, bool_or(fresh) AS from_new FROM (
  SELECT DISTINCT model_year AS y, true AS fresh FROM kept
  UNION ALL SELECT DISTINCT model_year, false FROM ev_summary_stored
) GROUP BY y
