-- Share of each single electric utility among a state's kept vehicles.
WITH kept AS (
  SELECT row_number() OVER () AS rid, upper(trim(state, ' ')) AS state, electric_utility
  FROM ev_registrations
  WHERE vin IS NOT NULL AND model_year > 2000 AND electric_range >= 0
), pieces AS (
  SELECT DISTINCT k.rid, k.state, trim(p.piece, ' ') AS utility
  FROM kept k, unnest(regexp_split_to_array(k.electric_utility, '\|+')) AS p(piece)
  WHERE k.electric_utility IS NOT NULL AND trim(p.piece, ' ') <> ''
), per_row AS (
  SELECT state, utility FROM pieces
  UNION ALL SELECT state, NULL FROM kept WHERE electric_utility IS NULL
), totals AS (SELECT state, count(*) AS n FROM kept GROUP BY state)
SELECT p.state, p.utility, count(*) AS vehicles, count(*) / any_value(t.n) AS share
FROM per_row p JOIN totals t ON p.state IS NOT DISTINCT FROM t.state
GROUP BY p.state, p.utility
