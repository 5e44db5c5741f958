-- Stored schema of each layer table after a staged load.
SELECT * FROM (VALUES
  ('raw', 1, 'vin', 'STRING', true),
  ('raw', 2, 'county', 'STRING', true),
  ('raw', 3, 'city', 'STRING', true),
  ('raw', 4, 'state', 'STRING', true),
  ('raw', 5, 'postal_code', 'STRING', true),
  ('raw', 6, 'model_year', 'INT', true),
  ('raw', 7, 'make', 'STRING', true),
  ('raw', 8, 'model', 'STRING', true),
  ('raw', 9, 'electric_vehicle_type', 'STRING', true),
  ('raw', 10, 'cafv_eligibility', 'STRING', true),
  ('raw', 11, 'electric_range', 'INT', true),
  ('raw', 12, 'legislative_district', 'INT', true),
  ('raw', 13, 'dol_vehicle_id', 'BIGINT', true),
  ('raw', 14, 'vehicle_location', 'STRING', true),
  ('raw', 15, 'electric_utility', 'STRING', true),
  ('raw', 16, 'census_tract_2020', 'STRING', true),
  ('landing', 1, 'vin', 'STRING', true),
  ('landing', 2, 'county', 'STRING', true),
  ('landing', 3, 'city', 'STRING', true),
  ('landing', 4, 'state', 'STRING', true),
  ('landing', 5, 'postal_code', 'STRING', true),
  ('landing', 6, 'model_year', 'INT', true),
  ('landing', 7, 'make', 'STRING', true),
  ('landing', 8, 'model', 'STRING', true),
  ('landing', 9, 'electric_vehicle_type', 'STRING', true),
  ('landing', 10, 'cafv_eligibility', 'STRING', true),
  ('landing', 11, 'electric_range', 'INT', true),
  ('landing', 12, 'legislative_district', 'INT', true),
  ('landing', 13, 'dol_vehicle_id', 'BIGINT', true),
  ('landing', 14, 'vehicle_location', 'STRING', true),
  ('landing', 15, 'electric_utility', 'STRING', true),
  ('landing', 16, 'census_tract_2020', 'STRING', true),
  ('curated', 1, 'vin', 'STRING', true),
  ('curated', 2, 'county', 'STRING', true),
  ('curated', 3, 'city', 'STRING', true),
  ('curated', 4, 'state', 'STRING', true),
  ('curated', 5, 'postal_code', 'STRING', true),
  ('curated', 6, 'make', 'STRING', true),
  ('curated', 7, 'model', 'STRING', true),
  ('curated', 8, 'electric_vehicle_type', 'STRING', true),
  ('curated', 9, 'cafv_eligibility', 'STRING', true),
  ('curated', 10, 'electric_range', 'INT', true),
  ('curated', 11, 'legislative_district', 'STRING', true),
  ('curated', 12, 'dol_vehicle_id', 'STRING', true),
  ('curated', 13, 'vehicle_location', 'STRING', true),
  ('curated', 14, 'electric_utility', 'STRING', true),
  ('curated', 15, 'census_tract_2020', 'STRING', true),
  ('curated', 16, 'model_year', 'INT', true),
  ('summary', 1, 'state', 'STRING', true),
  ('summary', 2, 'electric_vehicle_type', 'STRING', true),
  ('summary', 3, 'total_vehicles', 'BIGINT', true),
  ('summary', 4, 'avg_electric_range', 'DOUBLE', true),
  ('summary', 5, 'model_year', 'INT', true)
) AS t(layer, position, column_name, data_type, nullable)
