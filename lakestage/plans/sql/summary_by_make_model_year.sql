-- Vehicles and range statistics per make, model and year.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
)
SELECT make, model, model_year, count(*) AS total_vehicles, avg(electric_range) AS avg_electric_range,
       min(electric_range) AS min_electric_range, max(electric_range) AS max_electric_range
FROM kept GROUP BY make, model, model_year
