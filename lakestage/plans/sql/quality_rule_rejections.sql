-- Raw rows the quality rules discard, with the first rule each breaks.
SELECT * FROM (
  SELECT *, CASE WHEN trim(vin, ' ') IS NULL THEN 'vin_null'
                 WHEN model_year IS NULL THEN 'model_year_null'
                 WHEN model_year <= 2000 THEN 'model_year_not_after_2000'
                 WHEN electric_range IS NULL THEN 'electric_range_null'
                 WHEN electric_range < 0 THEN 'electric_range_negative' END AS reason
  FROM ev_registrations
) WHERE reason IS NOT NULL
