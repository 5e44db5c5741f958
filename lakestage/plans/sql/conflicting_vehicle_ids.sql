-- Vehicle ids with at least two distinct records.
WITH g AS (
  SELECT dol_vehicle_id, count(*) AS n FROM ev_registrations
  WHERE dol_vehicle_id IS NOT NULL
  GROUP BY vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type,
           cafv_eligibility, electric_range, legislative_district, dol_vehicle_id, vehicle_location,
           electric_utility, census_tract_2020
)
SELECT dol_vehicle_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM g GROUP BY dol_vehicle_id HAVING count(*) >= 2
