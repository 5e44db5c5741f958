-- Running total of vehicles per state by model year.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
)
, c AS (SELECT state, model_year, count(*) AS vehicles FROM kept GROUP BY state, model_year)
SELECT state, model_year, vehicles,
       CAST(sum(vehicles) OVER (PARTITION BY state ORDER BY model_year) AS BIGINT) AS cumulative_vehicles
FROM c
