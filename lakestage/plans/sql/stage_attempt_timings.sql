-- Attempts, failures, stops and run times per stage from the stage log.
WITH r AS (
  SELECT DISTINCT * FROM stage_runs
), s AS (
  SELECT lower(trim(stage, ' ')) AS stage, outcome, finished_at IS NULL AS stopped,
         (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS secs
  FROM r
)
SELECT stage, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'failed') AS failures,
       count(*) FILTER (WHERE stopped) AS stopped, median(secs) AS median_seconds, max(secs) AS max_seconds
FROM s
WHERE stage IN ('workload', 'landing', 'curated', 'functional', 'export_csv', 'export_documents')
GROUP BY stage
