-- Every exam with the collated list of extra tests done (no deleted details, no basic tests).
WITH per_fold AS (
    SELECT ed.examination_id, rtrim(lower(strip_accents(t.description)), ' ') AS folded,
           min(t.description) AS label
    FROM examination_details ed JOIN tests t ON t.id = ed.test_id
    WHERE ed.deleted_at IS NULL AND ed.test_id NOT BETWEEN 101 AND 109 AND ed.test_id <> 113
    GROUP BY 1, 2
), lists AS (
    SELECT examination_id, string_agg(label, ', ' ORDER BY folded) AS integrative_tests
    FROM per_fold GROUP BY 1
)
SELECT e.id AS examination_id, l.integrative_tests
FROM examinations e LEFT JOIN lists l ON l.examination_id = e.id
