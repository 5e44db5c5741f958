-- Curated rows; a range of 0 takes the mean of the nearest model year of the same model.
WITH kept AS (
  SELECT trim(vin, ' ') AS vin, upper(trim(county, ' ')) AS county, upper(trim(city, ' ')) AS city,
         upper(trim(state, ' ')) AS state, postal_code, model_year,
         upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model,
         electric_vehicle_type, cafv_eligibility, electric_range, legislative_district,
         dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
), curated AS (
  SELECT vin, county, city, state, postal_code, make, model, electric_vehicle_type, cafv_eligibility,
         electric_range, CAST(legislative_district AS VARCHAR) AS legislative_district,
         CAST(dol_vehicle_id AS VARCHAR) AS dol_vehicle_id, vehicle_location, electric_utility,
         census_tract_2020, model_year
  FROM kept
), known AS (
  SELECT make, model, upper(trim(electric_vehicle_type, ' ')) AS type, model_year AS year,
         avg(electric_range) AS mean
  FROM curated WHERE electric_range > 0 GROUP BY ALL
), wanted AS (
  SELECT DISTINCT make, model, upper(trim(electric_vehicle_type, ' ')) AS type, model_year
  FROM curated WHERE electric_range = 0
), nearest AS (
  SELECT w.*, k.year, k.mean
  FROM wanted w JOIN known k USING (make, model, type)
  QUALIFY row_number() OVER (PARTITION BY w.make, w.model, w.type, w.model_year
                             ORDER BY abs(k.year - w.model_year), k.year) = 1
)
SELECT c.*, CASE WHEN c.electric_range > 0 THEN c.electric_range ELSE n.mean END AS estimated_range,
       CASE WHEN c.electric_range > 0 THEN c.model_year ELSE n.year END AS range_year
FROM curated c
LEFT JOIN nearest n ON n.make = c.make AND n.model = c.model AND n.model_year = c.model_year
  AND n.type = upper(trim(c.electric_vehicle_type, ' '))
