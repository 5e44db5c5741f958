-- Raw state and type spellings with the cleaned key each maps to.
SELECT 'state' AS column_name, state AS raw_value, upper(trim(state, ' ')) AS cleaned_value, count(*) AS rows
FROM ev_registrations GROUP BY state
UNION ALL
SELECT 'electric_vehicle_type', electric_vehicle_type, upper(trim(electric_vehicle_type, ' ')), count(*)
FROM ev_registrations GROUP BY electric_vehicle_type
