-- Nulls, blank text and distinct values of every registration column.
SELECT 'vin' AS column_name, count(*) - count(vin) AS null_rows, CAST(count(*) FILTER (WHERE trim(vin, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT vin) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'county' AS column_name, count(*) - count(county) AS null_rows, CAST(count(*) FILTER (WHERE trim(county, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT county) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'city' AS column_name, count(*) - count(city) AS null_rows, CAST(count(*) FILTER (WHERE trim(city, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT city) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'state' AS column_name, count(*) - count(state) AS null_rows, CAST(count(*) FILTER (WHERE trim(state, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT state) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'postal_code' AS column_name, count(*) - count(postal_code) AS null_rows, CAST(count(*) FILTER (WHERE trim(postal_code, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT postal_code) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'model_year' AS column_name, count(*) - count(model_year) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, count(DISTINCT model_year) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'make' AS column_name, count(*) - count(make) AS null_rows, CAST(count(*) FILTER (WHERE trim(make, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT make) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'model' AS column_name, count(*) - count(model) AS null_rows, CAST(count(*) FILTER (WHERE trim(model, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT model) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'electric_vehicle_type' AS column_name, count(*) - count(electric_vehicle_type) AS null_rows, CAST(count(*) FILTER (WHERE trim(electric_vehicle_type, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT electric_vehicle_type) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'cafv_eligibility' AS column_name, count(*) - count(cafv_eligibility) AS null_rows, CAST(count(*) FILTER (WHERE trim(cafv_eligibility, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT cafv_eligibility) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'electric_range' AS column_name, count(*) - count(electric_range) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, count(DISTINCT electric_range) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'legislative_district' AS column_name, count(*) - count(legislative_district) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, count(DISTINCT legislative_district) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'dol_vehicle_id' AS column_name, count(*) - count(dol_vehicle_id) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, count(DISTINCT dol_vehicle_id) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'vehicle_location' AS column_name, count(*) - count(vehicle_location) AS null_rows, CAST(count(*) FILTER (WHERE trim(vehicle_location, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT vehicle_location) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'electric_utility' AS column_name, count(*) - count(electric_utility) AS null_rows, CAST(count(*) FILTER (WHERE trim(electric_utility, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT electric_utility) AS distinct_values FROM ev_registrations
UNION ALL
SELECT 'census_tract_2020' AS column_name, count(*) - count(census_tract_2020) AS null_rows, CAST(count(*) FILTER (WHERE trim(census_tract_2020, ' ') = '') AS BIGINT) AS blank_rows, count(DISTINCT census_tract_2020) AS distinct_values FROM ev_registrations
