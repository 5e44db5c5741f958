-- The text table read back holds exactly the input rows.
SELECT * FROM ev_registrations
