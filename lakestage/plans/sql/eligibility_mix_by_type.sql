-- Share of each eligibility label within each type label.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
)
SELECT electric_vehicle_type, cafv_eligibility, count(*) AS vehicles,
       count(*) / sum(count(*)) OVER (PARTITION BY electric_vehicle_type) AS share
FROM kept GROUP BY electric_vehicle_type, cafv_eligibility
