-- Rows identical in all 16 columns occurring more than once, with their copies.
SELECT *, count(*) AS copies FROM ev_registrations GROUP BY ALL HAVING count(*) > 1
