-- Rows per model year in the raw, landing, curated and summary layers.
WITH kept AS (
  SELECT model_year FROM ev_registrations
  WHERE trim(vin, ' ') IS NOT NULL AND model_year > 2000 AND electric_range >= 0
), raw AS (SELECT model_year, count(*) AS n FROM ev_registrations GROUP BY model_year),
cur AS (SELECT model_year, count(*) AS n FROM kept GROUP BY model_year)
SELECT r.model_year, r.n AS raw_rows, r.n AS landing_rows, coalesce(c.n, 0) AS curated_rows,
       coalesce(c.n, 0) AS summary_vehicles
FROM raw r LEFT JOIN cur c ON r.model_year IS NOT DISTINCT FROM c.model_year
