-- Interpolated quartiles of positive ranges per type label and year.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
)
SELECT electric_vehicle_type, model_year, count(*) AS vehicles,
       quantile_cont(electric_range, 0.25) AS p25, quantile_cont(electric_range, 0.5) AS median,
       quantile_cont(electric_range, 0.75) AS p75
FROM kept WHERE electric_range > 0 GROUP BY electric_vehicle_type, model_year
