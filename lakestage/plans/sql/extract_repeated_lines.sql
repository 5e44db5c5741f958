-- Data lines repeated within one delivered file, with copies and first line number.
WITH b AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM ev_csv_lines WHERE line_no > 1
)
SELECT file_name, text, count(*) AS copies, min(line_no) AS first_line_no
FROM b WHERE text <> '' GROUP BY file_name, text HAVING count(*) > 1
