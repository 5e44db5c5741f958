-- Battery, hybrid and other vehicles per model year with the battery share.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
)
, t AS (
  SELECT model_year,
         coalesce(ends_with(upper(trim(electric_vehicle_type, ' ')), '(BEV)'), false) AS bev,
         coalesce(ends_with(upper(trim(electric_vehicle_type, ' ')), '(PHEV)'), false) AS phev
  FROM kept
)
SELECT model_year, count(*) FILTER (WHERE bev) AS bev_vehicles,
       count(*) FILTER (WHERE NOT bev AND phev) AS phev_vehicles,
       count(*) FILTER (WHERE NOT bev AND NOT phev) AS other_vehicles,
       count(*) FILTER (WHERE bev) / count(*) AS bev_share
FROM t GROUP BY model_year
