-- Files that arrived after a file of a later extract had arrived.
WITH f AS (
  SELECT file_name, min(extract_date) AS extract_date, min(arrived_at) AS arrived_at
  FROM ev_csv_lines GROUP BY file_name
), n AS (
  SELECT a.file_name, a.extract_date, a.arrived_at,
         (SELECT max(b.extract_date) FROM f b WHERE b.arrived_at < a.arrived_at) AS newer_extract_date
  FROM f a
)
SELECT * FROM n WHERE newer_extract_date > extract_date
