-- Stored summary after replacing only the years of the new summary.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
)
, fresh AS (
  SELECT state, electric_vehicle_type, count(*) AS total_vehicles,
         avg(electric_range) AS avg_electric_range, model_year
  FROM kept GROUP BY state, electric_vehicle_type, model_year
)
SELECT * FROM fresh
UNION ALL
SELECT state, electric_vehicle_type, total_vehicles, avg_electric_range, model_year
FROM ev_summary_stored WHERE model_year NOT IN (SELECT model_year FROM fresh)
