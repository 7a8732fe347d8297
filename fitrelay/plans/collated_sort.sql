-- Report rows of company 189 ordered by folded surname, then patient id.
WITH report AS (
    SELECT p.id AS patient_id, p.surname FROM (
        SELECT a.patient_id, a.end_date,
               row_number() OVER (PARTITION BY a.patient_id ORDER BY e.start_date DESC, e.id DESC) AS rn
        FROM examinations e
        JOIN assumptions a ON a.id = e.assumption_id
        JOIN offices o ON o.id = a.office_id
        WHERE o.company_id = 189 AND e.deleted_at IS NULL AND e.no_show = 0
          AND e.result IS NOT NULL AND e.result <> '' AND e.release_date IS NOT NULL
    ) l JOIN patients p ON p.id = l.patient_id
    WHERE l.rn = 1 AND l.end_date IS NULL
)
SELECT patient_id, surname AS last_name,
       CAST(row_number() OVER (ORDER BY rtrim(lower(strip_accents(surname)), ' '), patient_id) AS INTEGER)
           AS position
FROM report
