-- Per duty office (NULL is a group), the collated, distinct list of duty labels.
WITH groups AS (SELECT DISTINCT office_id FROM duties),
per_fold AS (
    SELECT office_id, rtrim(lower(strip_accents(description)), ' ') AS folded,
           min(description) AS label
    FROM duties WHERE description IS NOT NULL GROUP BY 1, 2
), lists AS (
    SELECT office_id, string_agg(label, ', ' ORDER BY folded) AS labels FROM per_fold GROUP BY 1
)
SELECT g.office_id, l.labels
FROM groups g LEFT JOIN lists l ON l.office_id IS NOT DISTINCT FROM g.office_id
