-- Each patient's latest eligible exam at company 189, with whether its contract is active.
SELECT patient_id, examination_id, start_date, end_date IS NULL AS contract_active FROM (
    SELECT a.patient_id, e.id AS examination_id, e.start_date, a.end_date,
           row_number() OVER (PARTITION BY a.patient_id ORDER BY e.start_date DESC, e.id DESC) AS rn
    FROM examinations e
    JOIN assumptions a ON a.id = e.assumption_id
    JOIN offices o ON o.id = a.office_id
    WHERE o.company_id = 189 AND e.deleted_at IS NULL AND e.no_show = 0
      AND e.result IS NOT NULL AND e.result <> '' AND e.release_date IS NOT NULL
) WHERE rn = 1
