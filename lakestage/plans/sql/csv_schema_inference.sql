-- Inferred columns of the exported summary file.
SELECT * FROM (VALUES (1, 'state', 'STRING'), (2, 'electric_vehicle_type', 'STRING'),
                      (3, 'total_vehicles', 'INT'), (4, 'avg_electric_range', 'DOUBLE'),
                      (5, 'model_year', 'INT')) AS t(position, column_name, data_type)
