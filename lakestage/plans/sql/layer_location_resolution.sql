-- Database name and location per run and layer under the lower-case rule.
WITH c AS (
  SELECT DISTINCT run_id, lower(trim(stage, ' ')) AS layer, lower(trim(env, ' ')) AS env,
         lower(trim(username, ' ')) AS username, regexp_replace(trim(base_path, ' '), '/+$', '') AS base
  FROM stage_runs
  WHERE lower(trim(stage, ' ')) IN ('workload', 'landing', 'curated', 'functional')
), v AS (
  SELECT *, coalesce(regexp_full_match(env, '[a-z][a-z0-9_]*')
                     AND regexp_full_match(username, '[a-z][a-z0-9_]*') AND base <> '', false) AS valid
  FROM c
)
SELECT run_id, layer, valid,
       CASE WHEN valid THEN env || '_' || layer END AS database,
       CASE WHEN valid THEN base || '/' || username || '/datalake/' || env || '_' || layer END AS location
FROM v
