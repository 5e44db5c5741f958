-- Rows breaking each quality rule, blank VINs that pass, and rows kept.
WITH r AS (
  SELECT trim(vin, ' ') AS v, model_year AS y, electric_range AS e FROM ev_registrations
)
SELECT * FROM (VALUES
  ('vin_null', (SELECT count(*) FROM r WHERE v IS NULL)),
  ('model_year_null', (SELECT count(*) FROM r WHERE y IS NULL)),
  ('model_year_not_after_2000', (SELECT count(*) FROM r WHERE y <= 2000)),
  ('electric_range_null', (SELECT count(*) FROM r WHERE e IS NULL)),
  ('electric_range_negative', (SELECT count(*) FROM r WHERE e < 0)),
  ('vin_blank', (SELECT count(*) FROM r WHERE v = '')),
  ('kept', (SELECT count(*) FROM r WHERE v IS NOT NULL AND y > 2000 AND e >= 0))
) AS t(rule, failing_rows)
