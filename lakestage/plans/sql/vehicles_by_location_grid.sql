-- Vehicles and mean range per 0.1-degree cell of the location point.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
)
, pts AS (
  SELECT CAST(regexp_extract(vehicle_location, '^POINT \((-?[0-9]+(\.[0-9]+)?) (-?[0-9]+(\.[0-9]+)?)\)$', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(vehicle_location, '^POINT \((-?[0-9]+(\.[0-9]+)?) (-?[0-9]+(\.[0-9]+)?)\)$', 3) AS DOUBLE) AS lat,
         electric_range
  FROM kept
  WHERE regexp_full_match(vehicle_location, '^POINT \((-?[0-9]+(\.[0-9]+)?) (-?[0-9]+(\.[0-9]+)?)\)$')
)
SELECT floor(lon * 10) / 10 AS cell_lon, floor(lat * 10) / 10 AS cell_lat, count(*) AS vehicles,
       avg(electric_range) AS avg_electric_range
FROM pts GROUP BY cell_lon, cell_lat
