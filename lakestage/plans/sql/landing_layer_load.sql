-- The landing table holds exactly the input rows.
SELECT * FROM ev_registrations
