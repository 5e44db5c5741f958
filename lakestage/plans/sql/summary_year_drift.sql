-- Per model year, stored against freshly computed vehicles and groups.
WITH kept AS (
  SELECT upper(trim(state, ' ')) AS state, electric_vehicle_type, model_year
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
), fresh AS (
  SELECT model_year, count(*) AS n FROM kept GROUP BY state, electric_vehicle_type, model_year
), f AS (SELECT model_year, sum(n) AS v, count(*) AS g FROM fresh GROUP BY model_year),
s AS (SELECT model_year, sum(total_vehicles) AS v, count(*) AS g FROM ev_summary_stored GROUP BY model_year)
SELECT coalesce(s.model_year, f.model_year) AS model_year,
       CAST(coalesce(s.v, 0) AS BIGINT) AS stored_vehicles, CAST(coalesce(s.g, 0) AS BIGINT) AS stored_groups,
       CAST(coalesce(f.v, 0) AS BIGINT) AS new_vehicles, CAST(coalesce(f.g, 0) AS BIGINT) AS new_groups,
       CAST(coalesce(f.v, 0) - coalesce(s.v, 0) AS BIGINT) AS vehicle_change
FROM s FULL OUTER JOIN f ON s.model_year IS NOT DISTINCT FROM f.model_year
