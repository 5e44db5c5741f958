-- For each unfinished run, the first stage from its first logged stage that never succeeded.
WITH stages(stage, idx) AS (VALUES ('workload', 0), ('landing', 1), ('curated', 2), ('functional', 3),
                                   ('export_csv', 4), ('export_documents', 5)),
log AS (
  SELECT r.*, s.idx FROM stage_runs r JOIN stages s ON lower(trim(r.stage, ' ')) = s.stage
), first AS (SELECT run_id, min(idx) AS first_idx FROM log GROUP BY run_id),
done AS (SELECT DISTINCT run_id, idx FROM log WHERE outcome = 'succeeded'),
nxt AS (
  SELECT f.run_id, min(s.idx) AS next_idx FROM first f JOIN stages s ON s.idx >= f.first_idx
  WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.run_id = f.run_id AND d.idx = s.idx)
  GROUP BY f.run_id
), latest AS (SELECT run_id, max(started_at) AS ts FROM stage_runs GROUP BY run_id)
SELECT n.run_id, s.stage AS next_stage,
       CAST((SELECT count(DISTINCT attempt) FROM log l WHERE l.run_id = n.run_id AND l.idx = n.next_idx) AS INTEGER) AS attempts_so_far,
       coalesce((SELECT bool_or(finished_at IS NULL) FROM stage_runs r JOIN latest t USING (run_id)
                 WHERE r.run_id = n.run_id AND r.started_at = t.ts), false) AS was_stopped
FROM nxt n JOIN stages s ON s.idx = n.next_idx
