-- Vehicles and mean range per single electric utility.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
)
, pieces AS (
  SELECT DISTINCT k.rid, trim(p.piece, ' ') AS utility, k.electric_range
  FROM (SELECT row_number() OVER () AS rid, * FROM kept WHERE electric_utility IS NOT NULL) k,
       unnest(regexp_split_to_array(k.electric_utility, '\|+')) AS p(piece)
  WHERE trim(p.piece, ' ') <> ''
)
SELECT utility, count(*) AS total_vehicles, avg(electric_range) AS avg_electric_range
FROM (SELECT utility, electric_range FROM pieces
      UNION ALL SELECT NULL, electric_range FROM kept WHERE electric_utility IS NULL)
GROUP BY utility
