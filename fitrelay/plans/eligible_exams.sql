-- Examinations that count for the report, over all companies.
SELECT id AS examination_id, assumption_id, start_date, result
FROM examinations
WHERE deleted_at IS NULL AND no_show = 0 AND result IS NOT NULL AND result <> ''
  AND release_date IS NOT NULL
