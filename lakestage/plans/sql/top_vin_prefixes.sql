-- Ten most frequent trimmed, upper-cased VIN prefixes over all rows, with their share.
WITH v AS (
  SELECT upper(trim(vin, ' ')) AS vin FROM ev_registrations
  WHERE vin IS NOT NULL AND upper(trim(vin, ' ')) <> ''
), c AS (SELECT vin, count(*) AS rows FROM v GROUP BY vin)
SELECT vin, rows, rows / (SELECT count(*) FROM v) AS share, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank FROM c
) WHERE rank <= 10
