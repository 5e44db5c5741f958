-- Groups added, removed or changed against the stored summary.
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
  SELECT state, electric_vehicle_type, model_year, count(*) AS total_vehicles,
         avg(electric_range) AS avg_electric_range
  FROM kept GROUP BY state, electric_vehicle_type, model_year
), old AS (
  SELECT state, electric_vehicle_type, model_year,
         max({'t': total_vehicles, 'a': avg_electric_range}) AS b
  FROM ev_summary_stored GROUP BY state, electric_vehicle_type, model_year
), j AS (
  SELECT coalesce(n.state, o.state) AS state,
         coalesce(n.electric_vehicle_type, o.electric_vehicle_type) AS electric_vehicle_type,
         coalesce(n.model_year, o.model_year) AS model_year,
         o.b.t AS old_total, n.total_vehicles AS new_total, o.b.a AS old_avg, n.avg_electric_range AS new_avg
  FROM fresh n FULL OUTER JOIN old o
    ON n.state IS NOT DISTINCT FROM o.state
   AND n.electric_vehicle_type IS NOT DISTINCT FROM o.electric_vehicle_type
   AND n.model_year IS NOT DISTINCT FROM o.model_year
)
SELECT state, electric_vehicle_type, model_year,
       CASE WHEN new_total IS NULL THEN 'removed' WHEN old_total IS NULL THEN 'added' ELSE 'changed' END AS change,
       old_total, new_total, old_avg, new_avg
FROM j
WHERE old_total IS NULL OR new_total IS NULL OR old_total <> new_total
   OR abs(old_avg - new_avg) > 1e-9 * greatest(abs(old_avg), abs(new_avg))
