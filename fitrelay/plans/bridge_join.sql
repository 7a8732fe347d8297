-- Every duty with the collated, distinct list of its linked risk labels.
WITH per_fold AS (
    SELECT dr.duty_id, rtrim(lower(strip_accents(r.description)), ' ') AS folded,
           min(r.description) AS label
    FROM duty_has_risk dr JOIN risks r ON r.id = dr.risk_id
    GROUP BY 1, 2
)
SELECT d.id AS duty_id,
       (SELECT string_agg(label, ', ' ORDER BY folded) FROM per_fold p WHERE p.duty_id = d.id)
           AS risk_factors
FROM duties d
