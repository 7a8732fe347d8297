-- Latest eligible exam per patient over all companies, kept only on an active contract.
SELECT patient_id, examination_id, assumption_id FROM (
    SELECT a.patient_id, e.id AS examination_id, e.assumption_id, a.end_date,
           row_number() OVER (PARTITION BY a.patient_id ORDER BY e.start_date DESC, e.id DESC) AS rn
    FROM examinations e JOIN assumptions a ON a.id = e.assumption_id
    WHERE e.deleted_at IS NULL AND e.no_show = 0 AND e.result IS NOT NULL AND e.result <> ''
      AND e.release_date IS NOT NULL
) WHERE rn = 1 AND end_date IS NULL
