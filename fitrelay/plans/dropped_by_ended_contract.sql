-- Employees of company 189 whose latest eligible exam lies on an ended contract.
WITH latest AS (
    SELECT * FROM (
        SELECT a.patient_id, e.id AS examination_id, a.end_date,
               row_number() OVER (PARTITION BY a.patient_id ORDER BY e.start_date DESC, e.id DESC) AS rn
        FROM examinations e
        JOIN assumptions a ON a.id = e.assumption_id
        JOIN offices o ON o.id = a.office_id
        WHERE o.company_id = 189 AND e.deleted_at IS NULL AND e.no_show = 0
          AND e.result IS NOT NULL AND e.result <> '' AND e.release_date IS NOT NULL
    ) WHERE rn = 1
)
SELECT l.patient_id, l.examination_id, l.end_date,
       EXISTS (SELECT 1 FROM assumptions a2 JOIN offices o2 ON o2.id = a2.office_id
               WHERE a2.patient_id = l.patient_id AND o2.company_id = 189
                 AND a2.end_date IS NULL) AS rehired
FROM latest l WHERE l.end_date IS NOT NULL
