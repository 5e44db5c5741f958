-- Tables of the four layer namespaces after a staged load.
SELECT * FROM (VALUES ('evlake_workload', 'electric_vehicle'), ('evlake_landing', 'electric_vehicle'),
                      ('evlake_curated', 'electric_vehicle'), ('evlake_functional', 'vehicle_resumen_estatal'))
  AS t(namespace, table_name)
