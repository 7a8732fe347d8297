-- Patient records that share a normalised fiscal code, each compared with all others of the code.
WITH people AS (
    SELECT p.id, upper(trim(p.fiscal_code, ' ')) AS code, rtrim(lower(strip_accents(p.name)), ' ') AS name,
           rtrim(lower(strip_accents(p.surname)), ' ') AS surname, max(e.start_date) AS visit
    FROM patients p
    LEFT JOIN assumptions a ON a.patient_id = p.id
    LEFT JOIN {eligible_exams} e ON e.assumption_id = a.id
    WHERE trim(p.fiscal_code, ' ') <> ''
    GROUP BY ALL
)
SELECT p.id AS patient_id, least(p.id, min(q.id)) AS person_id, count(*) + 1 AS records,
       bool_and(q.name = p.name AND q.surname = p.surname) AS same_name,
       bool_or(q.visit IS NOT NULL AND (p.visit IS NULL OR q.visit > p.visit)) AS newer_visit_elsewhere
FROM people p JOIN people q ON q.code = p.code AND q.id <> p.id
GROUP BY p.id
